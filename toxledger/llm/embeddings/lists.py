"""Retrieve candidate pairs from an inverted index of pivots and verify their cosine similarity.

A posting list holds the vectors of one scope that are indexed under a ``first`` pivot. An oversized
list is split by a ``second`` pivot, which is lossless because candidates share at least two. A pair
is handled only by the list of its lowest shared pivots, so every link is counted once. Postings
carry no embeddings; these are joined in only for postings that belong to a candidate pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sort_array

from toxledger.llm import arrays, meetings
from toxledger.llm.embeddings.pivots import (
    NUM_INDEXED_PIVOTS,
    PivotIndex,
    count_shared_pivots,
    to_unit_vectors,
)
from toxledger.operators.joins import lookup
from toxledger.sources.scratch import materialize

_POSTING_LIST_KEY = ("scope", "first", "second")


def compute_verified_links(
    points: DataFrame, embeddings: DataFrame, index: PivotIndex, block_size: int
) -> DataFrame:
    """Return verified links aggregated per block pair and ``vec_id``, rather than a row per link.

    ``links`` is the total weight of the point's neighbors in that block pair. These links connect
    its ``leader`` to the leader in ``reached``. Points with the same leader are not compared.
    """
    num_pivots = len(index.pivots)
    min_shared = index.min_shared
    min_cosine = index.min_cosine

    def retrieve_candidates(rows: pa.Table, num_left_rows: int) -> pa.Table:
        left, right = _find_candidate_pairs(rows, num_left_rows, num_pivots, min_shared)
        return rows.take(np.union1d(left, right)) if len(left) else rows[:0]

    def verify_candidates(rows: pa.Table, num_left_rows: int) -> pa.Table:
        left, right = _find_candidate_pairs(rows, num_left_rows, num_pivots, min_shared)
        vectors = to_unit_vectors(
            rows["embedding"].combine_chunks(), len(rows["embedding"][0])
        )
        is_linked = (vectors[:num_left_rows] @ vectors.T)[left, right] >= min_cosine
        return _summarize_links(rows, left[is_linked], right[is_linked])

    block_rows = meetings.invite(
        _build_postings(points, block_size), "vec_id", block_size
    ).drop("clique")
    candidates = materialize(
        meetings.compare_block_pairs(
            block_rows, _POSTING_LIST_KEY, retrieve_candidates, block_rows.schema
        )
    )
    schema = "vec_id long, links long, leader long, reached long"
    return meetings.compare_block_pairs(
        lookup(candidates, embeddings, "vec_id"),
        _POSTING_LIST_KEY,
        verify_candidates,
        schema,
    )


def _build_postings(points: DataFrame, block_size: int) -> DataFrame:
    """Build all postings with their list sizes, dropping long lists that hold a single clique.

    A list that fits in one block defaults to ``block_size``, so only long lists need a size lookup.
    Spark broadcasts the materialized sizes if they are small enough, and otherwise shuffles.
    """
    indexed_pivots = sort_array(F.slice("nearest", 1, NUM_INDEXED_PIVOTS))
    # Skip the highest pivot, which can never be the lower of two shared pivots.
    first_pivot = explode(F.slice(indexed_pivots, 1, NUM_INDEXED_PIVOTS - 1)).alias(
        "first"
    )
    postings = points.select(
        "scope", "vec_id", "nearest", "weight", "leader", "clique", first_pivot
    )
    postings = postings.withColumn("second", lit(None).cast("int"))
    sizes = meetings.compute_all_bucket_sizes(postings, _POSTING_LIST_KEY, lit(1)).drop(
        "parties"
    )
    sizes = materialize(sizes.where(col("total") > block_size))
    sized_postings = lookup(postings, sizes, *_POSTING_LIST_KEY).fillna(
        block_size, ["total", "strays"]
    )
    unsplit_postings = sized_postings.where(col("strays").between(1, block_size))
    is_oversized = col("strays") > block_size
    if sizes.where(is_oversized).isEmpty():
        return unsplit_postings

    second_pivot = explode(F.filter(indexed_pivots, lambda pivot: pivot > col("first")))
    oversized_postings = meetings.with_bucket_sizes(
        postings,
        sizes.where(is_oversized).select(*_POSTING_LIST_KEY),
        _POSTING_LIST_KEY,
    )
    split_postings = materialize(oversized_postings).withColumn("second", second_pivot)
    split_sizes = meetings.compute_comparable_bucket_sizes(
        split_postings, _POSTING_LIST_KEY, lit(1)
    )
    return unsplit_postings.unionByName(
        meetings.with_bucket_sizes(split_postings, split_sizes, _POSTING_LIST_KEY)
    )


def _find_candidate_pairs(
    rows: pa.Table, num_left_rows: int, num_pivots: int, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs that share enough pivots and are handled by this list."""
    nearest = (
        rows["nearest"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    right_start = num_left_rows % len(rows)
    left_pivots = nearest[:num_left_rows]
    right_pivots = nearest[right_start:]
    left, right = np.nonzero(
        count_shared_pivots(left_pivots, right_pivots, num_pivots) >= min_shared
    )
    leaders = rows["leader"].to_numpy()
    needs_comparison = (left < right + right_start) & (
        leaders[left] != leaders[right + right_start]
    )
    left = left[needs_comparison]
    right = right[needs_comparison]
    if not len(left):
        return left, right

    first_pivot = rows["first"][0].as_py()
    second_pivot = rows["second"][0].as_py()
    last_pivot, expected_lower_count = (
        (first_pivot, 0) if second_pivot is None else (second_pivot, 1)
    )
    left_pivots = left_pivots[:, :NUM_INDEXED_PIVOTS]
    right_pivots = right_pivots[:, :NUM_INDEXED_PIVOTS]
    belongs_to_list = (
        count_shared_pivots(left_pivots, right_pivots, num_pivots)[left, right] >= 2
    )
    belongs_to_list &= (
        count_shared_pivots(left_pivots, right_pivots, last_pivot)[left, right]
        == expected_lower_count
    )
    return left[belongs_to_list], right[belongs_to_list] + right_start


def _summarize_links(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    weights = rows["weight"].to_numpy()
    leaders = rows["leader"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, left, weights[right])
    np.add.at(link_counts, right, weights[left])
    component_labels = arrays.connected_component_labels(leaders, left, right)
    columns = {
        "vec_id": rows["vec_id"],
        "links": link_counts,
        "leader": leaders,
        "reached": component_labels,
    }
    return pa.table(columns).filter(link_counts > 0)
