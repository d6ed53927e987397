"""Remove repeated byte sequences using a suffix array built by distributed merge sort.

Tasks sort their suffixes into runs and front-code them for the shuffle. Each group merges its runs
with a loser tree, producing its part of the suffix array and the longest common prefix (LCP) array
(Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from toxledger.llm import arrays
from toxledger.llm.repeats import fragments, spans
from toxledger.llm.repeats.exchange import FAN_OUT, GROUP_BYTES, with_repeat_spans
from toxledger.llm.repeats.fragments import FRAGMENT_SCHEMA, SuffixNodes, SuffixIndex
from toxledger.llm.repeats.loser_tree import merge_runs
from toxledger.llm.workers import with_computed_columns

_ANCHOR_BYTES = 16
_SUFFIX_FIELD_INDEX = FRAGMENT_SCHEMA.get_field_index("suffix")


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    group_bytes: int = GROUP_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a lower offset in
    the same document. Occurrences may overlap and are matched against the original input.
    ``min_bytes`` must be at least 16. The result has ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans and the ``kept`` bytes, which may not be valid UTF-8. ``group_bytes`` and
    ``fan_out`` control task size and do not affect the result.

    Null text is treated as empty. Rows are deduplicated by id, keeping the greatest text, and rows
    with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    annotated_df = with_repeat_spans(
        docs, SuffixArray(min_bytes, _ANCHOR_BYTES), group_bytes, fan_out
    )
    schema = f"removed {spans.SPAN_LIST_TYPE}, kept binary"
    cleaned_df = with_computed_columns(
        annotated_df, [col("text"), col("span_ends")], _remove_byte_spans, schema
    )
    n_bytes = length("text").cast("long").alias("n_bytes")
    return cleaned_df.select("doc_id", n_bytes, "removed", "kept")


class SuffixArray(SuffixIndex):
    """Byte-level index over sorted runs of suffixes, with LCP lengths in the ``shared`` column."""

    within_documents = True

    def fragments(
        self, doc_ids: np.ndarray, texts: list[bytes]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        data = b"".join(texts)
        reversed_data = data[::-1]
        uint64_view = arrays.sliding_uint64_view(data)
        offsets = arrays.lengths_to_offsets([len(text) for text in texts])

        def get_hashes(start: int, stop: int) -> np.ndarray:
            return _compute_anchor_hashes(
                uint64_view[start:stop], uint64_view[start + 8 : stop + 8]
            )

        for text_indices, starts, anchors, ends in self.anchored_ranges(
            get_hashes, offsets
        ):
            batch = fragments.build_fragment_batch(
                doc_ids[text_indices],
                anchors - offsets[text_indices],
                fragments.slice_ranges(
                    reversed_data, len(data) - anchors, len(data) - starts
                ),
                fragments.slice_ranges(data, anchors, ends),
            )
            yield batch, _compute_anchor_hashes(
                uint64_view[anchors], uint64_view[anchors + 8]
            )[:, None]

    def symbols(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return lengths

    def windows(self, before: bytes, suffix: bytes) -> Iterator[tuple[int, bytes]]:
        text = before[::-1] + suffix
        for start in range(len(text) - self.window + 1):
            yield start - len(before), text[start : start + self.window]

    def sort(self, run: pa.RecordBatch) -> pa.RecordBatch:
        return run.sort_by("suffix")

    def encode(self, run: pa.RecordBatch, block_starts: np.ndarray) -> pa.RecordBatch:
        """Front-code the run: strip each suffix's LCP with the previous suffix in its block."""
        data, offsets = arrays.unpack_binary_array(run["suffix"])
        lcp_lengths = fragments.compute_lcp_lengths(data, offsets, np.arange(len(run)))
        lcp_lengths[block_starts] = 0
        tails = pa.array(
            fragments.slice_ranges(data, offsets[:-1] + lcp_lengths, offsets[1:]),
            pa.binary(),
        )
        return _with_lcp_lengths(
            run.set_column(_SUFFIX_FIELD_INDEX, "suffix", tails), lcp_lengths
        )

    def merge(self, blocks: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        encoded = pa.concat_batches(blocks)
        lcp_lengths = encoded["shared"].to_numpy().tolist()
        data, offsets = arrays.unpack_binary_array(encoded["suffix"])
        suffixes, suffix = [], b""
        for lcp, start, end in zip(
            lcp_lengths, offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            suffix = suffix[:lcp] + data[start:end]
            suffixes.append(suffix)

        run_offsets = arrays.lengths_to_offsets(
            [len(block) for block in blocks]
        ).tolist()
        order, lcp_lengths = map(
            np.array, merge_runs(suffixes, lcp_lengths, run_offsets)
        )
        decoded = encoded.set_column(
            _SUFFIX_FIELD_INDEX, "suffix", pa.array(suffixes, pa.binary())
        )
        return _with_lcp_lengths(decoded.take(order), lcp_lengths)

    def deep_nodes(self, group: pa.RecordBatch) -> SuffixNodes:
        """Return the LCP intervals of the suffix array whose minimum LCP is at least ``anchor``."""
        lcp_lengths = group["shared"].to_numpy()
        rows = np.arange(len(group))
        node_arrays = [np.empty((3, 0), np.int64)]
        for depth in np.flatnonzero(
            np.bincount(lcp_lengths[lcp_lengths >= self.anchor])
        ):
            matches_prev = lcp_lengths[rows] >= depth
            in_interval = matches_prev | np.roll(matches_prev, -1)
            rows = rows[in_interval]
            interval_ids = np.cumsum(~matches_prev[in_interval])
            is_branching = np.isin(
                interval_ids, interval_ids[lcp_lengths[rows] == depth], kind="table"
            )
            node_ids = interval_ids[is_branching] + depth * len(group)
            node_arrays.append(
                np.stack([node_ids, rows[is_branching], np.full_like(node_ids, depth)])
            )
        return SuffixNodes(*np.concatenate(node_arrays, axis=1))


def _compute_anchor_hashes(
    first_half: np.ndarray, second_half: np.ndarray
) -> np.ndarray:
    hashes = first_half * arrays.GOLDEN_GAMMA
    hashes ^= hashes >> 32
    hashes += second_half
    hashes *= arrays.GOLDEN_GAMMA
    return hashes


def _with_lcp_lengths(run: pa.RecordBatch, lcp_lengths: np.ndarray) -> pa.RecordBatch:
    other_columns = [name for name in run.column_names if name != "shared"]
    return run.select(other_columns).append_column(
        "shared", pa.array(lcp_lengths.astype(np.int32))
    )


def _remove_byte_spans(texts: list[bytes], span_ends: list[np.ndarray]) -> dict:
    removed_spans = [spans.merge_span_endpoints(endpoints) for endpoints in span_ends]
    cleaned_texts = [
        b"".join(spans.iter_uncovered_slices(text, doc_spans))
        for text, doc_spans in zip(texts, removed_spans)
    ]
    return {"removed": removed_spans, "kept": cleaned_texts}
