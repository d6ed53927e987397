"""Graph algorithms that converge in a logarithmic number of iterations, even on long paths."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from toxledger.operators.joins import lookup
from toxledger.operators.rows import union_all
from toxledger.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label every ``node`` connected to another node with a representative of its ``component``.

    ``edge_list`` has two non-null columns and is treated as undirected. Each iteration contracts
    every node into the node with the lowest hash among itself and its neighbors, which shrinks the
    graph by a constant factor (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). High-degree nodes are only aggregated and joined; their neighbors are never
    collected.
    """
    edges = _deduplicate_edges(edge_list.toDF("a", "b"))
    contractions = []
    for seed in count():
        contractions.append(_choose_merge_targets(edges, seed))
        for endpoint in ("a", "b"):
            joined = lookup(
                edges, contractions[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, col("component")).drop("component")
        edges = _deduplicate_edges(edges)
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        composed = lookup(contraction, labels.toDF("component", "final"), "component")
        labels = composed.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.where(col("a") != col("b")).distinct())


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, option)")
    min_hash_node = min_by("option", struct(xxhash64("option", lit(seed)), "option"))
    return candidates.groupBy("node").agg(min_hash_node.alias("component"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of every ``node`` whose parent chain terminates.

    ``parents`` has one (node, parent) row per node and should be materialized. Pointer jumping
    doubles the distance each unresolved node covers per iteration. If an iteration resolves no
    nodes, only cycles remain; nodes on or leading into a cycle are omitted.
    """
    edges = parents.toDF("node", "ancestor")
    non_roots = edges.select(col("node").alias("ancestor"), lit(False).alias("done"))
    first_hops = lookup(edges, non_roots, "ancestor").fillna({"done": True})
    state = materialize(first_hops.withColumn("depth", lit(1).cast("long")))

    resolved = [state.where("done")]
    while not resolved[-1].isEmpty():
        # An unresolved node's ancestor is either resolved or was unresolved in the last iteration.
        all_nodes = union_all([state.where("NOT done"), *resolved])
        next_hops = all_nodes.select(
            col("node").alias("ancestor"), struct("*").alias("next")
        )
        state = materialize(
            lookup(state.where("NOT done"), next_hops, "ancestor").select(
                "node",
                "next.ancestor",
                "next.done",
                (col("depth") + col("next.depth")).alias("depth"),
            )
        )
        resolved.append(state.where("done"))
    return union_all(resolved).select("node", col("ancestor").alias("root"), "depth")
