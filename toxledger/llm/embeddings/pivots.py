"""Represent a vector by its nearest reference points, the *pivots*, ordered by distance.

Similar vectors have nearly the same nearest pivots (Chávez, Figueroa and Navarro,
2008; Tellez, Chávez and Navarro, 2011). Two vectors are candidates if they share two of their first
``NUM_INDEXED_PIVOTS`` pivots, under which they are indexed, and enough of their first
``NUM_NEAREST_PIVOTS``.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from toxledger.llm import arrays

NUM_NEAREST_PIVOTS = 32
NUM_INDEXED_PIVOTS = 10

# Maximum number of pairs of each kind (synthetic and real) used to calibrate the index.
CALIBRATION_PAIRS = 2_000

# Matrix products are computed in chunks of about this many elements.
_MAX_CHUNK_ELEMENTS = 1 << 21

# Tolerance well above the rounding error of a double-precision cosine.
_EPSILON = 1e-9


def to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or pad them to ``dim``. Nulls become zero vectors."""
    lengths = embeddings.value_lengths().fill_null(0).to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    # Scale by the largest component first so that squaring does not overflow or underflow.
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1][lengths > 0])
    values /= np.repeat(max_abs, lengths[lengths > 0])
    values /= np.repeat(np.sqrt(arrays.segment_sums(values**2, offsets)), lengths)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[arrays.ranges(0, lengths) < dim]
    return matrix


def count_shared_pivots(
    left: np.ndarray, right: np.ndarray, id_limit: int
) -> np.ndarray:
    """Count the shared pivot ids below ``id_limit`` for each pair of ``left`` and ``right`` rows."""
    inverted_index = np.zeros((id_limit + 1, len(right)), np.uint8)
    inverted_index[np.minimum(right, id_limit), np.arange(len(right))[:, None]] = 1
    inverted_index[id_limit] = 0
    return inverted_index[np.minimum(left, id_limit)].sum(axis=1, dtype=np.uint8)


@dataclass(frozen=True)
class PivotIndex:
    """Unit-length ``pivots``, one per row, and how many a ``min_cosine`` candidate must share."""

    pivots: np.ndarray
    min_cosine: float
    min_shared: int = 2

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_pivots: int, min_cosine: float, recall: float
    ) -> "PivotIndex":
        """Fit the most selective index of up to ``max_pivots`` that meets ``recall`` on ``sample``.

        Calibration uses synthetic pairs exactly at ``min_cosine`` and the sample's real links. If
        linked vectors are barely closer than their other neighbors, the number of pivots is halved
        until the target recall is met. With very few pivots, all pairs are candidates.
        """
        pivots = _choose_pivots(sample[: 2 * max_pivots], max_pivots, min_cosine)
        calibration_sample = sample[-CALIBRATION_PAIRS:]
        synthetic_pairs = _make_rotated_pairs(calibration_sample, min_cosine)
        while True:
            index = cls(
                np.resize(
                    pivots, (max(len(pivots), NUM_INDEXED_PIVOTS), sample.shape[1])
                ),
                min_cosine,
            )
            shared_counts = (
                index._agreement(*pairs)
                for pairs in (synthetic_pairs, index._real_links(calibration_sample))
            )
            min_shared = min(
                np.quantile(counts, 1 - recall, method="lower")
                for counts in shared_counts
                if len(counts)
            )
            if min_shared >= 2:
                return replace(index, min_shared=int(min_shared))
            pivots = pivots[: len(pivots) // 2]

    def describe(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest pivots in order, and whether it is in the first one's *core*.

        A core's angular radius is half the link threshold, so by the triangle inequality all its
        members are linked to each other.
        """
        k = min(NUM_NEAREST_PIVOTS, len(self.pivots))
        nearest = np.zeros((len(vectors), k), np.int32)
        max_cosine = np.zeros(len(vectors))
        for chunk in _parts(len(vectors), len(self.pivots)):
            distances = -(vectors[chunk] @ self.pivots.T)
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            top_k_distances = np.take_along_axis(distances, top_k, axis=1)
            nearest[chunk] = np.take_along_axis(
                top_k, np.lexsort((top_k, top_k_distances)), axis=1
            )
            max_cosine[chunk] = -top_k_distances.min(axis=1)
        return nearest, max_cosine >= math.sqrt((1 + self.min_cosine) / 2) + _EPSILON

    def _agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count each pair's shared pivots, or return 0 if they share under two indexed pivots."""
        matches = (
            self.describe(left)[0][:, :, None] == self.describe(right)[0][:, None, :]
        )
        return matches.sum(axis=(1, 2)) * (
            matches[:, :NUM_INDEXED_PIVOTS, :NUM_INDEXED_PIVOTS].sum(axis=(1, 2)) >= 2
        )

    def _real_links(self, sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample linked pairs that do not share a core, which only the posting lists can find."""
        sample = np.unique(sample, axis=0)
        nearest, in_core = self.describe(sample)
        core_ids = np.where(in_core, nearest[:, 0], -1 - np.arange(len(sample)))
        is_linked = (sample @ sample.T >= self.min_cosine) & (
            core_ids[:, None] < core_ids
        )
        pair_indices = np.random.default_rng(0).permutation(np.flatnonzero(is_linked))[
            :CALIBRATION_PAIRS
        ]
        return sample[pair_indices // len(sample)], sample[pair_indices % len(sample)]


def _choose_pivots(
    sample: np.ndarray, max_pivots: int, min_cosine: float
) -> np.ndarray:
    """Select the centers of large clusters, then add pivots by farthest-first traversal.

    This gives a cluster of near duplicates a single pivot. With several, its members would rank
    them by noise alone.
    """
    pivots = _find_cluster_centers(sample, max_pivots // 2, min_cosine) or [sample[0]]
    max_cosine = np.full(len(sample), -1.0)
    for pivot in pivots:
        max_cosine = np.maximum(max_cosine, sample @ pivot)
    while len(pivots) < max_pivots and max_cosine.min() < min_cosine - _EPSILON:
        pivots.append(sample[max_cosine.argmin()])
        max_cosine = np.maximum(max_cosine, sample @ pivots[-1])
    return np.array(pivots)


def _find_cluster_centers(
    sample: np.ndarray, max_centers: int, min_cosine: float
) -> list[np.ndarray]:
    chunks = _parts(len(sample), len(sample))
    neighbor_counts = np.concatenate(
        [(sample[chunk] @ sample.T >= min_cosine).sum(axis=1) for chunk in chunks]
    )
    centers = []
    while len(centers) < max_centers and neighbor_counts.max() > 1:
        is_member = sample @ sample[neighbor_counts.argmax()] >= min_cosine - _EPSILON
        centers.append(_l2_normalize(sample[is_member].sum(axis=0)))
        neighbor_counts[is_member] = 0
    return centers


def _make_rotated_pairs(
    sample: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to ``cosine`` in directions drawn from the data."""
    rng = np.random.default_rng(0)
    vectors, first, second = sample[
        rng.integers(len(sample), size=(3, CALIBRATION_PAIRS))
    ]
    directions = first - second + rng.normal(scale=1e-6, size=vectors.shape)
    directions -= vectors * (directions * vectors).sum(axis=1, keepdims=True)
    return vectors, _l2_normalize(
        cosine * vectors + math.sqrt(1 - cosine**2) * _l2_normalize(directions)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _parts(num_rows: int, num_columns: int) -> list[slice]:
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // num_columns)
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]
