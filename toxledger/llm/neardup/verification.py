"""Verify candidate pairs on their full shingle sets, within a cell of bounded size."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from toxledger.llm import arrays


class VerificationCell:
    """Exact Jaccard verification of rows with ``component``, ``halves`` and ``shingles``.

    Each set is encoded as a bitset over the shingles that occur more than once in the cell, so one
    document can be intersected with many at once. A pair is tested only if it shares a table key
    and is not yet connected, so a group of near duplicates takes one test per document.
    """

    def __init__(self, rows: pa.Table, min_percent: int):
        self._min_percent = min_percent
        self._components = rows["component"].to_numpy()
        self._halves = (
            rows["halves"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        shingle_sets = rows["shingles"].combine_chunks()
        self._sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)

        codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes)
        is_repeated = counts[codes] > 1
        bit_indices = np.cumsum(counts > 1)[codes[is_repeated]]
        self._bits = np.zeros(
            (len(rows), bit_indices.max(initial=0) // 64 + 1), np.uint64
        )
        masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
        row_starts = (
            arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(self._sizes))[
                is_repeated
            ]
            * self._bits.shape[1]
        )
        np.add.at(self._bits.ravel(), row_starts + bit_indices // 64, masks)

    def links_within(self, labels: np.ndarray) -> pa.Table:
        """Return ``(component, merged)`` links among rows sharing a label. Labels must be sorted."""
        ends = np.searchsorted(labels, labels, side="right").tolist()
        return self._links(
            (row, row + 1, end) for row, end in enumerate(ends) if row + 1 < end
        )

    def links_across(self, split: int) -> pa.Table:
        """Return ``(component, merged)`` links between the rows before ``split`` and the rest."""
        return self._links((row, split, len(self._sizes)) for row in range(split))

    def _links(self, probe_ranges: Iterable[tuple[int, int, int]]) -> pa.Table:
        merged = self._components.copy()
        for probe, start, stop in probe_ranges:
            candidates = start + np.flatnonzero(merged[start:stop] != merged[probe])
            candidates = candidates[
                (self._halves[candidates] == self._halves[probe]).sum(axis=1) >= 2
            ]
            intersection = np.bitwise_count(
                self._bits[candidates] & self._bits[probe]
            ).sum(1, np.int64)
            union = self._sizes[candidates] + self._sizes[probe] - intersection
            matches = candidates[100 * intersection >= self._min_percent * union]
            if len(matches):
                components_to_merge = merged[np.append(matches, probe)]
                merged[np.isin(merged, components_to_merge)] = components_to_merge.min()
        links = pa.table({"component": self._components, "merged": merged})
        return links.filter(merged != self._components)
