"""Skew-resistant running aggregates over the sorted rows of each key.

A window partitioned by the key would send a hot key to a single task. Instead, the table is range
partitioned into roughly equal sizes, regardless of key boundaries. Aggregates are computed within
each partition, then combined with the carry-over from other partitions that hold the same key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from toxledger.operators.joins import lookup
from toxledger.operators.ordered import SortOrder
from toxledger.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """An ``aggregate`` of ``value``, with a function to ``combine`` two partial aggregates."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def running_sum(value: Column) -> RunningAggregate:
    """Define the sum of ``value`` up to and including the current row. Nulls count as 0."""
    return RunningAggregate(
        zeroifnull(value), F.sum, lambda local, carry: local + zeroifnull(carry)
    )


def max_so_far(value: Column) -> RunningAggregate:
    """Define the maximum non-null ``value`` up to and including the current row."""
    return RunningAggregate(value, F.max, greatest)


def min_from_here(value: Column) -> RunningAggregate:
    """Define the minimum non-null ``value`` over the current and all following rows."""
    return RunningAggregate(value, F.min, least, backward=True)


def with_running_aggregates(
    rows: DataFrame, by: Sequence[str], order: SortOrder, **totals: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate in ``totals``, grouped by ``by``, sorted by ``order``.

    Null keys form a group like any other. Rows that tie in ``order`` are processed in arbitrary
    order and stay in one partition, so the sort key should be mostly unique.
    """
    values_df = rows.withColumns({name: total.value for name, total in totals.items()})
    sorted_df = values_df.repartitionByRange(*by, *order).sortWithinPartitions(
        *by, *order
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the partitions before deriving anything from them.
    partitioned_df = materialize(sorted_df.withColumns(position_cols))

    def combine_with_carry(name: str, total: RunningAggregate) -> Column:
        local_window = _build_window_frame(
            ["_slice", *by], "_place", total, Window.currentRow
        )
        return total.combine(
            total.aggregate(name).over(local_window), col("_carried")[name]
        )

    joined_df = lookup(
        partitioned_df, _carried(partitioned_df, by, totals), "_slice", *by
    )
    result_df = joined_df.withColumns(
        {name: combine_with_carry(name, total) for name, total in totals.items()}
    )
    return result_df.drop("_carried", *position_cols)


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    return with_running_aggregates(rows, by, order, **{output_col: running_sum(lit(1))})


def _carried(
    partitioned_df: DataFrame, by: Sequence[str], totals: dict[str, RunningAggregate]
) -> DataFrame:
    """Return the carry-over for keys that span partitions, at most each one's first and last key."""
    partials_df = partitioned_df.groupBy(*by, "_slice").agg(
        *(total.aggregate(name).alias(name) for name, total in totals.items())
    )
    carry_cols = (
        total.aggregate(name)
        .over(_build_window_frame(by, "_slice", total, -1))
        .alias(name)
        for name, total in totals.items()
    )
    spans_partitions = (count("*").over(Window.partitionBy(*by)) > 1).alias("_is_cut")
    carry_df = partials_df.select(
        "_slice", *by, struct(*carry_cols).alias("_carried"), spans_partitions
    )
    return broadcast(carry_df.where("_is_cut").drop("_is_cut"))


def _build_window_frame(
    by: Sequence[str], order: str, total: RunningAggregate, last: int
) -> WindowSpec:
    # Spark evaluates an expanding frame in one pass, but recomputes a shrinking one for every row.
    window = Window.partitionBy(*by).orderBy(desc(order) if total.backward else order)
    return window.rowsBetween(Window.unboundedPreceding, last)
