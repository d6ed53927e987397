"""Order-dependent aggregations whose results do not depend on partitioning."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    isnotnull,
    listagg,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from toxledger.concurrency import run_concurrently
from toxledger.operators.rows import single_row_df, drop_null_rows
from toxledger.operators.sieves import with_bloom_filter_flag
from toxledger.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# A key with more rows than this is a hot key, and is pruned before its lists are collected.
_SMALL_GROUP_ROWS = 32

# Maximum number of hot keys to prune. Any other key has at most 1/10,000 of the rows and is
# collected in full, so this limits the broadcast size without affecting the result.
_MAX_THINNED_KEYS = 10_000


class DistinctListSpec(NamedTuple):
    """Specifies a list of the first ``cap`` distinct values of the column ``source``."""

    source: str
    cap: int


def first_non_null(value_col: str, order: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the lowest ``order``."""
    return min_by(value_col, when(col(value_col).isNotNull(), col(order)))


def first_non_null_position(value_col: str, order: str) -> Column:
    """Aggregate to the lowest ``order`` at which ``value_col`` is not null."""
    return F.min(when(col(value_col).isNotNull(), col(order)))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a literal limit on a row number before the shuffle, so even the largest
    group shuffles only ``k`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def keep_first_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_k_per_group(df, by, order, 1, "_position").drop("_position")


def collect_top_k(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    k: int,
    value: Column,
    name: str,
    separator: str | None = None,
) -> DataFrame:
    """Collect the non-null ``value`` of each group's first ``k`` rows into the array ``name``.

    Returns one row per group. The arrays are built in a window that reuses the ranking sort. An
    aggregate would sort and serialize the rows twice more, and evaluate ``value`` without codegen.

    With a ``separator``, ``name`` is a delimited string instead. This is cheaper than joining the
    array afterwards, because a window copies the array element by element for each of the ``k``
    rows.
    """
    top_rows = top_k_per_group(df, by, order, k, "_position").withColumn(
        "_value", value
    )
    window = Window.partitionBy(*by).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if separator is None:
        values = collect_list("_value").over(unbounded_window)
    else:
        values = coalesce(
            listagg("_value", lit(separator)).over(unbounded_window), lit("")
        )
    collected = top_rows.withColumn(name, values)
    # Grouping tells Spark that keys are unique, so it can eliminate a join whose arrays are unused.
    return (
        collected.where(col("_position") == 1).groupBy(*by).agg(first(name).alias(name))
    )


def collect_in_order(value: Column, position: Column) -> Column:
    """Aggregate non-null values into an array sorted by ``position``. Groups must be bounded."""
    entry = when(
        value.isNotNull(), struct(position.alias("position"), value.alias("value"))
    )
    return sort_array(collect_list(entry))["value"]


def collect_first_distinct(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    order: str,
    limit: int,
    separator: str | None = None,
) -> DataFrame:
    """Collect each group's first ``limit`` distinct non-null values, in order of first appearance.

    Returns ``by``, the array ``values`` (empty for an all-null group) and the uncapped
    ``distinct_count``. Rows are pre-aggregated by group and value, which spreads a large group
    across all tasks, and are truncated to ``limit`` before being collected. Rows with a null key
    are dropped. With a ``separator``, ``values`` is a string, as in :func:`collect_top_k`.
    """
    by_value = drop_null_rows(df, *by).groupBy(*by, value_col)
    first_seen = by_value.agg(
        first_non_null_position(value_col, order).alias("_seen_at")
    )
    # Both branches of the plan read the same columns, so Spark scans and shuffles only once.
    sort_order = [asc_nulls_last("_seen_at")]
    value_lists = collect_top_k(
        first_seen, by, sort_order, limit, col(value_col), "values", separator
    )
    distinct_counts = first_seen.groupBy(*by).agg(
        count("_seen_at").alias("distinct_count")
    )
    return value_lists.join(distinct_counts, list(by), "left")


def collect_distinct_lists(
    df: DataFrame, key: str, specs: Mapping[str, DistinctListSpec], order: str
) -> DataFrame:
    """Collect an array of distinct non-null values per spec, for each ``key`` that has any.

    ``order`` must be unique. A hot key is pruned to the rows that contribute a value, and has no
    more of these than the sum of the caps. Contributing rows are found by ranking 64-bit hashes of
    the values, and their positions are broadcast. As a result, string values are never a shuffle
    key, are never shuffled twice, and mostly are not shuffled at all. If only the first value of a
    column is needed, it is set to null in the later rows of every key, hot or not.
    """
    source_cols = dict.fromkeys(spec.source for spec in specs.values())
    multi_value_specs = [spec for spec in specs.values() if spec.cap > 1]
    single_value_cols = [
        name
        for name in source_cols
        if name not in {spec.source for spec in multi_value_specs}
    ]
    df = drop_null_rows(df, key, order)
    first_positions = array(
        F.min(order),
        *(first_non_null_position(name, order) for name in single_value_cols),
    )
    first_positions = array_distinct(first_positions).alias("_firsts")
    key_stats = materialize(
        df.groupBy(key).agg(count("*").alias("_size"), first_positions)
    )
    largest_keys = key_stats.where(col("_size") > _SMALL_GROUP_ROWS).orderBy(
        desc("_size"), key
    )
    key_id_column = {"_key_no": monotonically_increasing_id()}
    hot_keys = materialize(
        largest_keys.limit(_MAX_THINNED_KEYS).withColumns(key_id_column)
    )
    tagged = df.join(broadcast(hot_keys.select(key, "_key_no")), key, "left")
    first_position = explode("_firsts").alias(order)

    def find_positions_to_keep() -> DataFrame:
        positions = hot_keys.select(first_position)
        if multi_value_specs:
            positions = positions.union(
                _find_contributing_rows(
                    drop_null_rows(tagged, "_key_no"), multi_value_specs, order
                )
            )
        # A null sentinel matches every row of the keys that are not pruned.
        positions = positions.union(single_row_df(df.sparkSession).select(lit(None)))
        return broadcast(materialize(positions.distinct().toDF("_winner")))

    def nullify_later_values() -> DataFrame:
        flagged = (
            with_bloom_filter_flag(tagged, key_stats.select(first_position), "_early")
            if single_value_cols
            else tagged
        )
        return flagged.withColumns(
            {name: when(col("_early"), col(name)) for name in single_value_cols}
        )

    positions_to_keep, rows = run_concurrently(
        df.sparkSession, find_positions_to_keep, nullify_later_values
    )
    join_condition = when(isnotnull("_key_no"), col(order)).eqNullSafe(col("_winner"))
    has_value = reduce(operator.or_, map(isnotnull, source_cols))
    pruned = rows.join(positions_to_keep, join_condition, "left_semi").where(has_value)
    by_key = pruned.repartition(key).groupBy(key)
    sorted_rows = collect_in_order(struct(*source_cols), col(order)).alias("_rows")

    def build_list(spec: DistinctListSpec) -> Column:
        return F.slice(
            array_compact(array_distinct(col("_rows")[spec.source])), 1, spec.cap
        )

    return by_key.agg(sorted_rows).select(
        key, *(build_list(specs[name]).alias(name) for name in specs)
    )


def _find_contributing_rows(
    df: DataFrame, specs: Sequence[DistinctListSpec], order: str
) -> DataFrame:
    hashes = array(*(when(isnotnull(source), xxhash64(source)) for source, _ in specs))
    exploded_hashes = df.select(
        "_key_no", order, posexplode(hashes).alias("_rule", "_mark")
    )
    by_value = drop_null_rows(exploded_hashes, "_mark").groupBy(
        "_key_no", "_rule", "_mark"
    )
    caps = [spec.cap for spec in specs]
    first_seen = by_value.agg(F.min(order).alias(order))
    ranked = top_k_per_group(
        first_seen, ["_key_no", "_rule"], [order], max(caps), "_position"
    )
    return ranked.where(col("_position") <= lit(caps)[col("_rule")]).select(order)


def mode_per_group(
    df: DataFrame, by: Sequence[str], value_col: str, ties: str | None = None
) -> DataFrame:
    """Return each group's most frequent non-null ``value_col``.

    Ties are broken by the lowest entry in the column ``ties``, or by the lowest value by default.
    All-null groups are omitted.
    """
    tie_break = [F.min(ties).alias("_tie")] if ties else []
    counts = df.groupBy(*by, value_col).agg(
        count(value_col).alias("_count"), *tie_break
    )
    mode = min_by(value_col, struct(-col("_count"), "_tie" if ties else value_col))
    return counts.where(col("_count") > 0).groupBy(*by).agg(mode.alias(value_col))
