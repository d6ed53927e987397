"""Score tiles of query items against tiles of documents using dense matrix multiplication.

BLAS only multiplies floats, and float64 represents every integer below 2^53 exactly. The inner
dimension and operand sizes of each product are limited so that no partial sum can reach that
bound, regardless of summation order. The products are therefore exact and are accumulated as int64.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Every impact is less than 2**IMPACT_BITS.
IMPACT_BITS = 20

_EXACT_BITS = 53


@dataclass(frozen=True)
class TileShape:
    """Maximum number of items, terms and documents per matrix product. Does not affect results."""

    items: int = 128
    terms: int = 2_048
    documents: int = 1_024

    @property
    def weight_bits(self) -> int:
        """The number of weight bits that one matrix product can handle exactly."""
        return _EXACT_BITS - IMPACT_BITS - (self.terms - 1).bit_length()


class Entries(NamedTuple):
    """A sparse matrix in COO format, with one row per item or document and one column per term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "Entries":
        """Return the entries selected by a mask, index array or slice."""
        return Entries(*(array[selector] for array in self))

    def dense(self, num_rows: int, vocabulary: np.ndarray, dtype: type) -> np.ndarray:
        """Return a dense matrix with one column per term in the sorted ``vocabulary``."""
        columns = np.full(vocabulary[-1] + 2, -1)
        columns[vocabulary] = np.arange(len(vocabulary))
        remapped = self._replace(terms=columns.take(self.terms, mode="clip"))
        rows, columns, values = remapped.where(remapped.terms >= 0)
        matrix = np.zeros((num_rows, len(vocabulary)), dtype)
        matrix[rows, columns] = values
        return matrix


class ItemTile:
    """Holds the term ``weights`` of ``size`` items and each item's running top ``k`` documents.

    Unfilled top-k slots have a score of 0.
    """

    def __init__(self, weights: Entries, size: int, k: int, shape: TileShape):
        self._weights, self._shape = weights, shape
        self._vocabulary = np.unique(weights.terms)
        self.scores, self.doc_ids = np.zeros((2, size, k), np.int64)

    def multiply(self, impacts: Entries, num_docs: int) -> np.ndarray:
        """Return the exact score matrix, with one row per item and one column per document."""
        scores = np.zeros((len(self.scores), num_docs), np.int64)
        bits = self._shape.weight_bits
        for start in range(0, len(self._vocabulary), self._shape.terms):
            terms = self._vocabulary[start : start + self._shape.terms]
            weights = self._weights.dense(len(scores), terms, np.int64)
            impact_matrix = impacts.dense(num_docs, terms, np.float64).T
            # Split weights that are too large for one exact product into base 2**bits digits.
            for shift in range(0, int(weights.max()).bit_length(), bits):
                digits = (weights >> shift & (1 << bits) - 1).astype(np.float64)
                scores += (digits @ impact_matrix).astype(np.int64) << shift
        return scores

    def meet(self, impacts: Entries, doc_ids: np.ndarray) -> None:
        """Score the given documents and update each item's top k.

        All documents tied at the cutoff remain candidates, so ties are broken by document id
        rather than by position in the tile.
        """
        scores, (size, k) = self.multiply(impacts, len(doc_ids)), self.scores.shape
        threshold = np.maximum(self.scores[:, -1], 1)
        if len(doc_ids) > k:
            threshold = np.maximum(threshold, np.partition(scores, -k, axis=1)[:, -k])
        item_idx, doc_idx = np.nonzero(scores >= threshold[:, None])

        all_scores = np.append(self.scores, scores[item_idx, doc_idx])
        all_ids = np.append(self.doc_ids, doc_ids[doc_idx])
        all_items = np.append(np.repeat(np.arange(size), k), item_idx)
        order = np.lexsort((all_ids, -all_scores, all_items))
        top_k = order[
            np.searchsorted(all_items[order], np.arange(size))[:, None] + np.arange(k)
        ]
        self.scores, self.doc_ids = all_scores[top_k], all_ids[top_k]
