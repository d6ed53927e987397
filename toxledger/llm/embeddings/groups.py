"""Cluster embeddings into near-duplicate groups and count the similarity links of each vector.

Identical vectors are collapsed into one weighted *point*. The points in a pivot's core form a
clique, so their links are counted without pairwise comparison. A huge group of exact or near
duplicates therefore takes linear work, and only the remaining links need the inverted index.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    size,
    struct,
    when,
    xxhash64,
)

from toxledger.llm import arrays
from toxledger.llm.documents import deduplicate_documents
from toxledger.llm.embeddings.lists import compute_verified_links
from toxledger.llm.embeddings.pivots import (
    NUM_INDEXED_PIVOTS,
    CALIBRATION_PAIRS,
    PivotIndex,
    to_unit_vectors,
)
from toxledger.llm.neardup.components import find_min_reachable_nodes
from toxledger.llm.workers import prepare_workers
from toxledger.operators.joins import lookup
from toxledger.sources.scratch import materialize

# The pivot matrix is broadcast to every executor, so cap it at this many values (32 MB).
MAX_PIVOT_VALUES = 1 << 22


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.997,
    max_pivots: int = 4_096,
    block_size: int = 1_024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every ``embedding``.

    Vectors with the same ``label`` and dimension are linked if the index retrieves the pair and
    their double-precision cosine similarity is at least ``min_cosine``. ``component_id`` is the
    smallest id in the connected component, and that vector is marked ``kept``. Every row is
    indexed, and posting lists are never truncated.

    The index is fitted on a hash-based sample of at most ``2 * max_pivots + 2000`` vectors and
    calibrated to reach ``recall`` for pairs exactly at the threshold. More similar pairs are missed
    far less often. ``block_size`` only limits task size.

    A vector has no links if it is null, empty or zero, contains a null, infinite or NaN value, or
    has no label. Rows are deduplicated by id, keeping the greatest label and embedding, and rows
    with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    vectors = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    vectors = deduplicate_documents(vectors, "vec_id", struct("label", "embedding"))
    index = fit_index(vectors, min_cosine, recall, max_pivots)
    signatures = materialize(_with_nearest_pivots(vectors, index))
    points = materialize(_points(signatures))
    verified_links = materialize(
        compute_verified_links(points, vectors.drop("label"), index, block_size)
    )

    components = find_min_reachable_nodes(
        verified_links.select("leader", "reached")
    ).toDF("leader", "smallest")
    link_counts = verified_links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    assignments = lookup(
        points.join(link_counts, "vec_id", "left"), components, "leader"
    ).selectExpr(
        "fingerprint",
        "clique_weight - 1 + coalesce(links, 0) AS n_links",
        "coalesce(smallest, leader) AS component_id",
    )
    return lookup(
        signatures.select("vec_id", "fingerprint"), assignments, "fingerprint"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) = vec_id AS kept",
    )


def fit_index(
    vectors: DataFrame, min_cosine: float, recall: float, max_pivots: int
) -> PivotIndex:
    """Fit an index for the most common dimension. Pivots are truncated or padded for the others.

    The number of pivots grows with the square root of the largest label's row count, which balances
    the cost of finding a vector's nearest pivots against that of searching its posting lists.
    """
    valid_vectors = vectors.where(_is_valid_vector())
    dim_col = size("embedding").alias("width")
    counts_by_dim = valid_vectors.groupBy(dim_col, "label").count().groupBy("width")
    dim_stats = counts_by_dim.agg(
        F.sum("count").alias("rows"), F.max("count").alias("largest")
    )
    top_dim = dim_stats.orderBy(desc("rows"), "width").first()
    if top_dim is None:
        return PivotIndex(np.ones((NUM_INDEXED_PIVOTS, 1)), min_cosine)

    pivot_budget = max(1, MAX_PIVOT_VALUES // top_dim.width)
    num_pivots = min(
        NUM_INDEXED_PIVOTS * math.isqrt(top_dim.largest), max_pivots, pivot_budget
    )
    sample_size = 2 * num_pivots + CALIBRATION_PAIRS
    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    sampled = valid_vectors.where(
        (size("embedding") == top_dim.width)
        & (sample_key <= 1.2 * sample_size / top_dim.rows)
    )
    sampled = (
        sampled.orderBy(sample_key).limit(sample_size).select("embedding").toArrow()
    )
    sample = to_unit_vectors(sampled["embedding"].combine_chunks(), top_dim.width)
    return PivotIndex.fit(sample, num_pivots, min_cosine, recall)


def _is_valid_vector() -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _with_nearest_pivots(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Compute each vector's ``scope``, ``nearest`` pivots and, if valid, 128-bit fingerprint."""
    prepare_workers(vectors.sparkSession)
    broadcast_index = vectors.sparkSession.sparkContext.broadcast(index)
    dim = index.pivots.shape[1]

    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        nearest, in_core = broadcast_index.value.describe(
            to_unit_vectors(embeddings, dim)
        )
        pivot_lists = arrays.to_list_array(
            nearest.ravel(), np.arange(len(nearest) + 1) * nearest.shape[1]
        )
        return pa.StructArray.from_arrays(
            [pivot_lists, in_core], ["nearest", "in_core"]
        )

    signature = arrow_udf(compute_signatures, "nearest array<int>, in_core boolean")(
        "embedding"
    )
    hashes = array(xxhash64("label", "embedding"), xxhash64("embedding", "label"))
    return vectors.withColumn(
        "embedding", when(_is_valid_vector(), col("embedding"))
    ).select(
        "vec_id",
        when(col("embedding").isNotNull(), hashes).alias("fingerprint"),
        xxhash64("label", size("embedding")).alias("scope"),
        signature["nearest"].alias("nearest"),
        signature["in_core"].alias("in_core"),
    )


def _points(signatures: DataFrame) -> DataFrame:
    """Deduplicate identical vectors, keeping the smallest id and their count as ``weight``.

    ``leader`` is the smallest id in the point's core, or its own id if it is not in a core.
    ``clique_weight`` is the total weight of the points with that leader. ``clique`` equals
    ``leader`` inside a core and is null otherwise.
    """
    by_fingerprint = signatures.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    representatives = by_fingerprint.agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("weight")
    )
    core_pivot = when(col("in_core"), col("nearest")[0])
    points = signatures.withColumn("core", core_pivot).join(
        representatives.drop("fingerprint"), "vec_id"
    )
    points = materialize(points)

    core_points = points.where("in_core")
    cores = core_points.groupBy("scope", "core").agg(
        F.min("vec_id").alias("clique"), F.sum("weight").alias("clique_weight")
    )
    non_core_points = points.where("NOT in_core").withColumn(
        "clique_weight", col("weight")
    )
    all_points = lookup(core_points, cores, "scope", "core").unionByName(
        non_core_points, allowMissingColumns=True
    )
    return all_points.withColumn("leader", coalesce("clique", "vec_id")).drop(
        "in_core", "core"
    )
