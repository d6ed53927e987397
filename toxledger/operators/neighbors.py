"""Approximate nearest neighbor search by Euclidean distance, using an inverted file (IVF) index."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from toxledger.operators.joins import lookup
from toxledger.operators.ordered import collect_in_order, top_k_per_group
from toxledger.sources.scratch import materialize

# A task compares at most about this many query vectors with this many indexed vectors at a time.
_BLOCK_ROWS = 2_000


def find_nearest_neighbors(
    points: DataFrame, k: int, num_probes: int = 8, max_cells: int = 1_000_000
) -> DataFrame:
    """Return ``k`` neighbors per ``point``: ``neighbor_no``, ``neighbor`` and exact ``distance``.

    ``points`` has a unique id and an array of doubles, and should be materialized. Vectors are
    deduplicated before the search, and about sqrt(n) of the n distinct vectors are sampled as
    pivots. Each vector is indexed in the cell of its nearest pivot and probes the ``num_probes``
    nearest cells. Every cell contains at least its pivot, so ``k`` neighbors are always found if
    that many other points exist.

    ``max_cells`` limits the number of pivots, which are broadcast. With more than ``max_cells``
    squared distinct vectors, every vector is still queried, but cells grow and the search slows.
    """
    points = points.toDF("point", "vector")
    # A query needs at most k + 1 of the points that share a vector.
    by_vector = top_k_per_group(
        points, ["vector"], ["point"], k + 1, "position"
    ).groupBy("vector")
    vectors = by_vector.agg(
        collect_in_order(col("point"), col("position")).alias("points")
    )
    vectors = materialize(vectors.withColumn("id", col("points")[0]))

    assignments = _assign_nearest_cells(
        vectors.select("id", "vector"), max(num_probes, k + 1), max_cells
    )
    hits = _search_cells(assignments, k + 1)
    top_hits = top_k_per_group(hits, ["id"], ["distance", "found"], k + 1, "position")
    candidates = lookup(
        top_hits, vectors.select(col("id").alias("found"), "points"), "found"
    )
    entries = transform(
        "points", lambda point: struct("distance", point.alias("neighbor"))
    )
    sorted_entries = sort_array(flatten(collect_list(entries)))
    neighbor_lists = vectors.join(
        candidates.groupBy("id").agg(sorted_entries.alias("nearby")), "id"
    )

    excluding_self = F.filter("nearby", lambda entry: entry["neighbor"] != col("point"))
    neighbor_no = (col("index") + 1).alias("neighbor_no")
    return (
        lookup(points, neighbor_lists.select("vector", "nearby"), "vector")
        .select(
            "point", posexplode(F.slice(excluding_self, 1, k)).alias("index", "entry")
        )
        .select("point", neighbor_no, "entry.neighbor", "entry.distance")
    )


def _assign_nearest_cells(
    vectors: DataFrame, num_probes: int, max_cells: int
) -> DataFrame:
    """Return a row per vector and probed cell. ``probe_no`` 0 marks the cell it is indexed in."""
    cell_count = min(math.isqrt(vectors.count()) + 1, max_cells)
    sample = vectors.orderBy(xxhash64("id"), "id").take(cell_count)
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(
        np.array([row.vector for row in sample])
    )
    chunk_size = _BLOCK_ROWS**2 // cell_count + 1

    def add_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots = broadcast_pivots.value
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                chunk = batch.iloc[offset : offset + chunk_size]
                dot_products = np.einsum("id,jd->ij", np.stack(chunk["vector"]), pivots)
                # Squared distance to each pivot, up to a per-row constant.
                distance_scores = (pivots**2).sum(axis=1) - 2 * dot_products
                yield chunk.assign(
                    cells=list(np.argsort(distance_scores, axis=1)[:, :num_probes])
                )

    schema = vectors.withColumn("cells", lit(None).cast("array<bigint>")).schema
    cells = posexplode("cells").alias("probe_no", "cell")
    return materialize(
        vectors.mapInPandas(add_cells, schema).select("id", "vector", cells)
    )


def _search_cells(assignments: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest indexed vectors per block, with their ids in ``found``.

    A large cell is split into a grid of query blocks by indexed-vector blocks, so no single task
    has to load the whole cell.
    """
    is_nearest_cell = col("probe_no") == 0
    grid_sizes = assignments.groupBy("cell").agg(
        ceil(count("*") / _BLOCK_ROWS).alias("rows"),
        (floor(count_if(is_nearest_cell) / _BLOCK_ROWS) + 1).alias("columns"),
    )

    def group_by_block(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        blocks = lookup(df, grid_sizes, "cell").select(
            "id",
            "vector",
            "cell",
            pmod(xxhash64("id"), col(hash_axis)).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
        )
        # Both sides of the cogroup share a lineage, so re-alias the columns to avoid ambiguity.
        return blocks.toDF(*blocks.columns).groupBy("cell", "rows", "columns")

    def search_block(queries: pd.DataFrame, indexed: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or indexed.empty:
            return pd.DataFrame()
        query_vectors = np.stack(queries["vector"])
        indexed_vectors = np.stack(indexed["vector"])
        distance_scores = (indexed_vectors**2).sum(axis=1) - 2 * np.einsum(
            "id,jd->ij", query_vectors, indexed_vectors
        )
        neighbor_count = min(k, len(indexed_vectors))
        nearest = np.argpartition(distance_scores, neighbor_count - 1, axis=1)[
            :, :neighbor_count
        ]
        return pd.DataFrame(
            {
                "id": queries["id"].to_numpy().repeat(neighbor_count),
                "found": indexed["id"].to_numpy()[nearest].ravel(),
                "distance": np.linalg.norm(
                    indexed_vectors[nearest] - query_vectors[:, None], axis=2
                ).ravel(),
            }
        )

    query_blocks = group_by_block(assignments, "rows", "columns")
    indexed_blocks = group_by_block(
        assignments.where(is_nearest_cell), "columns", "rows"
    )
    id_type = assignments.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, found {id_type}, distance double"
    return query_blocks.cogroup(indexed_blocks).applyInPandas(search_block, schema)
