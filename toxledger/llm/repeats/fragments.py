"""Split texts into anchored fragments and find repeated spans from their common substrings."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from toxledger.llm import arrays
from toxledger.llm.repeats.spans import merge_span_arrays

# ``anchors`` lists the positions in a document where ``suffix`` follows the left context
# ``before``, which is stored reversed.
FRAGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "anchors": pa.list_(pa.int32()),
        "before": pa.binary(),
        "suffix": pa.binary(),
    }
)

# Anchors are selected in chunks of this many windows, regardless of text length.
_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_BITS = 20


class SuffixNodes(NamedTuple):
    """Parallel arrays: fragment ``leaf`` shares ``depth`` symbols with all leaves of ``node``."""

    node: np.ndarray
    leaf: np.ndarray
    depth: np.ndarray


@dataclass(frozen=True)
class SuffixIndex(ABC):
    """Base class for finding repeats of ``window`` symbols using anchors of ``anchor`` symbols."""

    window: int
    anchor: int

    # Whether an earlier occurrence in the same document counts as a repeat.
    within_documents: ClassVar[bool]

    def __post_init__(self) -> None:
        if not 0 < self.anchor <= self.window <= _WINDOWS_PER_CHUNK:
            raise ValueError(f"Need 0 < anchor <= window <= {_WINDOWS_PER_CHUNK}")

    @abstractmethod
    def fragments(
        self, doc_ids: np.ndarray, texts: list[bytes]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield fragment batches with each fragment's anchor prefix hashes, shortest first."""

    @abstractmethod
    def symbols(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count the complete symbols in each byte range."""

    @abstractmethod
    def windows(self, before: bytes, suffix: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield each window of a fragment with its position relative to the anchor."""

    @abstractmethod
    def deep_nodes(self, group: pa.RecordBatch) -> SuffixNodes:
        """Return the sets of merged fragments whose suffixes share at least ``anchor`` symbols."""

    def sort(self, run: pa.RecordBatch) -> pa.RecordBatch:
        """Order newly generated fragments for the shuffle."""
        return run

    def encode(self, run: pa.RecordBatch, block_starts: np.ndarray) -> pa.RecordBatch:
        """Encode a run so that it can be split into blocks at the given rows."""
        return run

    def merge(self, blocks: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        """Decode the blocks that a group received and merge them into one run."""
        return pa.concat_batches(blocks)

    def anchored_ranges(
        self, get_hashes: Callable[[int, int], np.ndarray], offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text index, start, anchor and end of each fragment.

        ``offsets`` delimits the texts. ``get_hashes(start, stop)`` returns the hashes of the
        candidate anchors that begin in that range.
        """
        n_candidates = self.window - self.anchor + 1
        split_points = np.sort(np.concatenate([offsets, offsets - self.window + 1]))
        for low in range(0, offsets[-1] - self.window + 1, _WINDOWS_PER_CHUNK):
            high = min(low + _WINDOWS_PER_CHUNK, offsets[-1] - self.window + 1)
            minimizers = _find_minimizer_positions(
                get_hashes(low, high + n_candidates - 1), n_candidates
            )
            is_start = arrays.run_start_mask(minimizers)
            is_start[
                split_points[slice(*np.searchsorted(split_points, [low, high]))] - low
            ] = True
            first_windows = np.flatnonzero(is_start)
            starts = first_windows + low
            anchors = minimizers[first_windows] + low
            ends = np.append(starts[1:], high) + self.window - 1
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = ends <= offsets[text_indices + 1]
            yield text_indices[in_bounds], starts[in_bounds], anchors[in_bounds], ends[
                in_bounds
            ]


def build_fragment_batch(
    doc_ids: np.ndarray,
    positions: np.ndarray,
    before: list[bytes],
    suffixes: list[bytes],
) -> pa.RecordBatch:
    """Build a batch of fragments with one anchor position each."""
    anchors = arrays.to_list_array(
        positions.astype(np.int32), np.arange(len(positions) + 1)
    )
    return pa.record_batch([doc_ids, anchors, before, suffixes], schema=FRAGMENT_SCHEMA)


def slice_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return the slice of ``data`` for each start and end."""
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def compute_lcp_lengths(
    data: bytes, offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes of each of ``rows`` with the previous."""
    uint64_view = arrays.sliding_uint64_view(data)
    starts = offsets[rows]
    lengths = np.diff(offsets)[rows]
    max_lcp = np.minimum(lengths, np.append(0, lengths[:-1]))
    lcp = np.zeros(len(rows), np.int64)
    active_rows = np.flatnonzero(max_lcp)
    n_compared = 0
    while len(active_rows):
        diff = (
            uint64_view[starts[active_rows] + n_compared]
            ^ uint64_view[starts[active_rows - 1] + n_compared]
        )
        lcp[active_rows] += np.bitwise_count(~diff & (diff - 1)) // 8
        n_compared += 8
        active_rows = active_rows[(diff == 0) & (max_lcp[active_rows] > n_compared)]
    return np.minimum(lcp, max_lcp)


def deduplicate_fragments(
    index: SuffixIndex, run: pa.RecordBatch
) -> tuple[pa.RecordBatch, ...]:
    """Return the first occurrence of each fragment, in input order, and the duplicates' spans.

    Duplicates are repeats regardless of the rest of the corpus, so they never need to be shuffled.
    """
    before_codes, suffix_codes = (
        run[c].dictionary_encode().indices.to_numpy() for c in ("before", "suffix")
    )
    rows = pc.list_parent_indices(run["anchors"]).to_numpy()
    content_keys = (before_codes.astype(np.int64) * len(run) + suffix_codes)[rows]
    doc_ids = run["doc_id"].to_numpy()[rows]
    anchors = run["anchors"].flatten().to_numpy()
    order = np.lexsort((anchors, doc_ids, content_keys))
    rows, doc_ids, anchors = rows[order], doc_ids[order], anchors[order]

    is_first = arrays.run_start_mask(content_keys[order])
    first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    is_retained = (
        is_first if index.within_documents else doc_ids == doc_ids[first_indices]
    )
    canonical_rows = rows[first_indices[is_retained]]
    unique_rows, counts = np.unique(canonical_rows, return_counts=True)
    retained_anchors = anchors[is_retained][np.argsort(canonical_rows, kind="stable")]
    retained_anchors = arrays.to_list_array(
        retained_anchors, arrays.lengths_to_offsets(counts)
    )
    deduplicated = run.take(unique_rows).set_column(
        FRAGMENT_SCHEMA.get_field_index("anchors"), "anchors", retained_anchors
    )

    is_duplicate = ~is_retained
    left_lengths, right_lengths = (
        _lengths(index, run[c].take(rows[is_duplicate])) for c in ("before", "suffix")
    )
    return deduplicated, merge_span_arrays(
        doc_ids[is_duplicate],
        anchors[is_duplicate] - left_lengths,
        anchors[is_duplicate] + right_lengths,
    )


def find_maximal_repeats(index: SuffixIndex, group: pa.RecordBatch) -> pa.RecordBatch:
    """Find spans of at least one window that a group's fragments share with earlier fragments.

    Each node from ``deep_nodes`` is a right-maximal repeat. For each of its leaves, the repeat is
    extended left as far as any earlier leaf matches, found by sorting the leaves by left context.
    """
    node, leaf, depth = index.deep_nodes(group)
    data, offsets = arrays.unpack_binary_array(group["before"])
    candidates = np.flatnonzero(np.diff(offsets)[leaf] + depth >= index.window)
    unique_leaves, inverse = np.unique(leaf[candidates], return_inverse=True)
    context_ranks = pc.rank(group["before"].take(unique_leaves)).to_numpy()[inverse]
    order = candidates[np.lexsort((context_ranks, node[candidates]))]
    node = node[order]
    leaf = leaf[order]
    depth = depth[order]

    lcp = index.symbols(data, offsets[leaf], compute_lcp_lengths(data, offsets, leaf))
    lcp[arrays.run_start_mask(node) | (lcp + depth < index.window)] = -1
    has_match = np.maximum(lcp, np.roll(lcp, -1)) >= 0
    leaf = leaf[has_match]
    depth = depth[has_match]
    lcp = lcp[has_match]

    doc_ids = group["doc_id"].to_numpy()[leaf]
    anchors = group["anchors"].take(leaf)
    locations = doc_ids.tolist()
    if index.within_documents:
        locations = list(zip(locations, anchors.flatten().to_numpy().tolist()))
    prev_lcp = _compute_lcp_with_earlier(locations, lcp.tolist())
    next_lcp = _compute_lcp_with_earlier(
        locations[::-1], np.roll(lcp, -1)[::-1].tolist()
    )[::-1]
    left_lengths = np.maximum(prev_lcp, next_lcp)

    rows = pc.list_parent_indices(anchors).to_numpy()
    positions = anchors.flatten().to_numpy()
    rows, positions = rows[left_lengths[rows] >= 0], positions[left_lengths[rows] >= 0]
    return merge_span_arrays(
        doc_ids[rows], positions - left_lengths[rows], positions + depth[rows]
    )


def _compute_lcp_with_earlier(locations: list, lcp_lengths: list[int]) -> np.ndarray:
    """Return each sorted string's LCP with its nearest predecessor at an earlier location, or -1."""
    result, stack = [], []
    for location, lcp in zip(locations, lcp_lengths):
        while stack and stack[-1][0] >= location:
            lcp = min(lcp, stack.pop()[1])
        result.append(lcp)
        stack.append((location, lcp))
    return np.array(result, np.int64)


def _lengths(index: SuffixIndex, strings: pa.Array) -> np.ndarray:
    data, offsets = arrays.unpack_binary_array(strings)
    return index.symbols(data, offsets[:-1], np.diff(offsets))


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes."""
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minima = hashes & ~position_mask
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    minima &= position_mask
    return minima.view(np.int64)
