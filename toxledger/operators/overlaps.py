"""Interval join: match rows that share a key and have overlapping time intervals.

When two intervals overlap, one starts within the other. A sweep line ranks the start events of each
side, so the matches that start within an interval form a contiguous range of ranks. The join is
binned by rank instead of by time. Every bin therefore has the same number of starts, regardless of
interval length or density, and the work is proportional to the output size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from toxledger.operators.joins import lookup
from toxledger.operators.rows import union_all, drop_null_rows
from toxledger.operators.running import running_sum, with_running_aggregates
from toxledger.sources.scratch import materialize

ROWS_PER_BIN = 64

# Sweep order for events with the same timestamp: interval ends, then interval starts, then points.
_END, _START, _POINT = range(3)


class IntervalColumns(NamedTuple):
    """Column names of an interval's inclusive start and exclusive end."""

    start: str
    end: str


def overlap_join(
    left: DataFrame,
    left_interval: IntervalColumns,
    right: DataFrame,
    right_interval: IntervalColumns,
    by: Sequence[str],
    rows_per_bin: int = ROWS_PER_BIN,
) -> DataFrame:
    """Return each overlapping pair once: ``by``, and the rest as structs ``left`` and ``right``.

    An interval with a null end is open-ended. A zero-length interval is a point, which matches the
    intervals that contain it but never another point, so passing the same column as start and end
    gives a range join. Rows with a null key, a null start or an end before the start never match.
    Duplicate rows produce duplicate pairs, and ``rows_per_bin`` does not affect the result.
    """
    starts_by_side = _starts(left, left_interval, by, "left"), _starts(
        right, right_interval, by, "right"
    )
    # A unique tiebreaker lets even starts with the same timestamp be spread across tasks.
    starts = materialize(
        union_all(starts_by_side).withColumn("_serial", monotonically_increasing_id())
    )
    ends = starts.select(
        *by, col("_end").alias("_at"), lit(_END).alias("_turn")
    ).distinct()
    start_counts = {
        f"_{side}s": running_sum(isnotnull(side).cast("long"))
        for side in ("left", "right")
    }
    order = [asc_nulls_last("_at"), "_turn", "_serial"]
    events = materialize(
        with_running_aggregates(union_all([starts, ends]), by, order, **start_counts)
    )

    sides = (("left", "right"), ("right", "left"))
    return union_all(
        _join_starts_within_interval(events, by, *pair, rows_per_bin) for pair in sides
    )


def _starts(
    df: DataFrame, interval: IntervalColumns, by: Sequence[str], side: str
) -> DataFrame:
    start = col(interval.start)
    end = col(interval.end)
    event_type = when(start == end, _POINT).otherwise(_START)
    valid_rows = drop_null_rows(df, *by, interval.start).where(
        end.isNull() | (start <= end)
    )
    events = valid_rows.select(
        *by, start, end, event_type, struct(*df.drop(*by).columns)
    )
    return events.toDF(*by, "_at", "_end", "_turn", side)


def _join_starts_within_interval(
    events: DataFrame, by: Sequence[str], outer: str, inner: str, rows_per_bin: int
) -> DataFrame:
    """Return the pairs whose ``inner`` row starts within the ``outer`` interval, in sweep order."""
    start_count = col(f"_{inner}s")
    ends = events.where(col("_turn") == _END).select(*by, "_at", start_count - 1)
    intervals = drop_null_rows(events, outer).select(
        *by, outer, "_end", start_count.alias("_first")
    )
    intervals = lookup(intervals, ends.toDF(*by, "_end", "_last"), *by, "_end").where(
        "_first <= _last"
    )
    # Split coarsely and rebalance first, so one task does not bin an interval with very many starts.
    binned = _split_ranges_into_bins(
        _split_ranges_into_bins(intervals, rows_per_bin**3).hint("rebalance"),
        rows_per_bin,
    )

    inner_starts = drop_null_rows(events, inner).select(
        *by, inner, (start_count - 1).alias("_number")
    )
    inner_starts = inner_starts.withColumn("_bin", expr(f"_number div {rows_per_bin}"))
    joined = lookup(binned, inner_starts.hint("merge"), *by, "_bin", how="inner")
    return joined.where("_number BETWEEN _first AND _last").select(*by, "left", "right")


def _split_ranges_into_bins(ranges: DataFrame, width: int) -> DataFrame:
    """Explode each range into a row per overlapping ``_bin`` of ``width``, clipped to that bin."""
    bins = explode(expr(f"sequence(_first div {width}, _last div {width})"))
    bin_start = col("_bin") * width
    clipped_bounds = {
        "_first": greatest("_first", bin_start),
        "_last": least("_last", bin_start + width - 1),
    }
    return ranges.withColumn("_bin", bins).withColumns(clipped_bounds)
