"""Connected components, each labeled by its smallest node id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count

from toxledger.operators.joins import lookup
from toxledger.sources.scratch import materialize


def find_min_reachable_nodes(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``smallest`` node in its component, omitting that node itself.

    ``links`` is an edge list with two non-null columns. Alternating large-star and small-star steps
    (Kiveris et al., 2014) reduce each component to a star in a polylogarithmic number of rounds, or
    zero rounds if it already is one. High-degree nodes are handled with aggregations and joins only;
    their neighbors are never collected.
    """
    ordered = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(ordered.where("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "smallest")


def _with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    return lookup(
        edges,
        edges.groupBy("high").min("low").toDF(endpoint_col, "lowest"),
        endpoint_col,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbor(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    rewire_exprs = ["IF(low = lowest, high, low) AS high", "lowest AS low"]
    return _with_min_neighbor(edges, "high").selectExpr(*rewire_exprs)


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("is_leaf") & (count("*") > 1)).alias("inner")
    )
    return node_flags.where("inner").isEmpty()
