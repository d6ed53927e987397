"""Remove passages that occur in earlier documents using prefix-partitioned suffix trees.

Suffixes are word sequences, partitioned by the shortest prefix that keeps a group within memory.
Each task builds the subtrees for its prefixes, and their deep internal nodes are the repeats.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from toxledger.llm import arrays
from toxledger.llm.repeats import fragments, spans
from toxledger.llm.repeats.exchange import FAN_OUT, GROUP_BYTES, with_repeat_spans
from toxledger.llm.repeats.fragments import SuffixNodes, SuffixIndex
from toxledger.llm.words import Words
from toxledger.llm.workers import with_computed_columns

_ANCHOR_WORDS = 8


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    group_bytes: int = GROUP_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are matched against the original input. The
    result has ``doc_id``, ``n_words``, the maximal ``removed`` word spans and the ``kept`` words
    joined by spaces. ``group_bytes`` and ``fan_out`` control task size and do not affect the result.

    Null text is treated as empty. Rows are deduplicated by id, keeping the greatest text, and rows
    with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    index = SuffixTree(min_words, min(min_words, _ANCHOR_WORDS))
    annotated_df = with_repeat_spans(docs, index, group_bytes, fan_out)
    schema = f"n_words long, removed {spans.SPAN_LIST_TYPE}, kept binary"
    cleaned_df = with_computed_columns(
        annotated_df, [col("text"), col("span_ends")], _remove_word_spans, schema
    )
    return cleaned_df.select("doc_id", "n_words", "removed", col("kept").cast("string"))


class SuffixTree(SuffixIndex):
    """Word-level index. Every word is space-terminated, including in the reversed left context."""

    within_documents = False

    def fragments(
        self, doc_ids: np.ndarray, texts: list[bytes]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        words = Words(texts)
        (data, offsets), word_hashes = words.spaced(), words.hashes()
        reversed_data = data[-2::-1] + b" "
        anchor_hashes = arrays.window_hashes(word_hashes, self.anchor)
        word_positions = np.arange(self.anchor)

        ranges = self.anchored_ranges(
            lambda start, stop: anchor_hashes[start:stop], words.bounds
        )
        for text_indices, starts, anchors, ends in ranges:
            batch = fragments.build_fragment_batch(
                doc_ids[text_indices],
                anchors - words.bounds[text_indices],
                fragments.slice_ranges(
                    reversed_data,
                    len(data) - offsets[anchors],
                    len(data) - offsets[starts],
                ),
                fragments.slice_ranges(data, offsets[anchors], offsets[ends]),
            )
            positional_hashes = word_hashes[
                anchors[:, None] + word_positions
            ] + word_positions.view(np.uint64)
            yield batch, arrays.mix64(positional_hashes).cumsum(axis=1)

    def symbols(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        ranges = zip(starts.tolist(), (starts + lengths).tolist())
        return np.array(
            [data.count(b" ", start, end) for start, end in ranges], np.int64
        )

    def windows(self, before: bytes, suffix: bytes) -> Iterator[tuple[int, bytes]]:
        left_words = before[::-1].split()
        words = left_words + suffix.split()
        for start in range(len(words) - self.window + 1):
            yield start - len(left_words), b" ".join(
                words[start : start + self.window]
            ) + b" "

    def deep_nodes(self, group: pa.RecordBatch) -> SuffixNodes:
        data, offsets = arrays.unpack_binary_array(group["suffix"])
        suffixes = fragments.slice_ranges(data, offsets[:-1], offsets[1:])
        nodes = iter_internal_nodes(suffixes, group["doc_id"].to_numpy().tolist())
        repeat_nodes = [
            (depth, leaves) for depth, leaves in nodes if depth >= self.anchor
        ]
        node_ids = arrays.offsets_to_segment_ids(
            arrays.lengths_to_offsets([len(leaves) for _, leaves in repeat_nodes])
        )
        leaf_ids = np.fromiter(
            chain.from_iterable(leaves for _, leaves in repeat_nodes), np.int64
        )
        return SuffixNodes(
            node_ids,
            leaf_ids,
            np.array([depth for depth, _ in repeat_nodes], np.int64)[node_ids],
        )


def iter_internal_nodes(
    suffixes: Sequence[bytes], doc_ids: Sequence[int]
) -> Iterator[tuple[int, list[int]]]:
    """Yield the depth in words and the leaves of each branching node that spans several documents.

    The tree is built lazily, top-down (Giegerich, Kurtz and Stoye, 2003): each edge extends over
    the common prefix of the suffixes below it, which are then grouped by their next word.
    """
    unexpanded = [(0, 0, list(range(len(suffixes))))]
    while unexpanded:
        offset, depth, leaves = unexpanded.pop()
        if all(doc_ids[leaf] == doc_ids[leaves[0]] for leaf in leaves):
            continue
        node_suffixes = [suffixes[leaf] for leaf in leaves]
        for word, other_word in zip(
            min(node_suffixes)[offset:].split(), max(node_suffixes)[offset:].split()
        ):
            if word != other_word:
                break
            offset, depth = offset + len(word) + 1, depth + 1
        yield depth, leaves

        children = defaultdict(list)
        for leaf, suffix in zip(leaves, node_suffixes):
            children[suffix[offset : suffix.find(b" ", offset) + 1]].append(leaf)
        for word, child_leaves in children.items():
            if word and len(child_leaves) > 1:
                unexpanded.append((offset + len(word), depth + 1, child_leaves))


def _remove_word_spans(texts: list[bytes], span_ends: list[np.ndarray]) -> dict:
    word_lists = [text.split() for text in texts]
    removed_spans = [spans.merge_span_endpoints(endpoints) for endpoints in span_ends]
    cleaned_texts = [
        b" ".join(chain(*spans.iter_uncovered_slices(words, doc_spans)))
        for words, doc_spans in zip(word_lists, removed_spans)
    ]
    return {
        "n_words": [len(words) for words in word_lists],
        "removed": removed_spans,
        "kept": cleaned_texts,
    }
