"""Count interval overlaps and merge intervals without a pairwise self-join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    bit_get,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    stack,
    unix_micros,
    when,
)

from toxledger.functions.times import to_micros, time_bin
from toxledger.operators.joins import lookup
from toxledger.operators.rows import union_all
from toxledger.operators.running import max_so_far, running_sum, with_running_aggregates
from toxledger.sources.scratch import materialize


def with_overlap_counts(
    intervals: DataFrame, by: Sequence[str], owner: str, start: str, end: str
) -> DataFrame:
    """Add ``overlapping``, the number of other owners in the same key that overlap each interval.

    ``open_at_start`` counts those that are active at the interval's start. Intervals are half-open,
    ``[start, end)``, with ``end`` after ``start``; a null end is unbounded. An owner's intervals
    must not overlap each other, and each owner is counted once however many of its intervals match.
    ``intervals`` is read several times, so it should be materialized.

    A sweep line counts the intervals that start before this one ends and those that have ended by
    its start. The difference overcounts an owner once for each gap between its intervals that lies
    strictly inside this interval, so those gaps are counted and subtracted.
    """
    endpoints = stack(lit(2), start, lit(True), end, lit(False)).alias("_at", "_opens")
    time_order = asc_nulls_last("_at")
    last_end = max_so_far(when(~col("_opens"), col("_at")))
    events = intervals.select(*by, owner, endpoints)
    events = with_running_aggregates(
        events, [*by, owner], [time_order, "_opens"], _paused_at=last_end
    )
    events = materialize(
        events.withColumn("_resumes", expr("_opens AND _paused_at IS NOT NULL"))
    )

    event_types = {
        "_opened": col("_opens"),
        "_closed": ~col("_opens"),
        "_resumed": col("_resumes"),
    }
    event_counts = events.groupBy(*by, "_at").agg(
        *(
            count_if(condition).alias(f"{name}_now")
            for name, condition in event_types.items()
        )
    )
    running_totals = {name: running_sum(col(f"{name}_now")) for name in event_types}
    sweep = with_running_aggregates(event_counts, by, [time_order], **running_totals)
    prior_totals = {
        f"{name}_before": col(name) - col(f"{name}_now") for name in event_types
    }
    sweep = materialize(sweep.withColumns(prior_totals))

    def join_sweep_counts(df: DataFrame, time_col: str, *count_cols: str) -> DataFrame:
        return lookup(
            df,
            sweep.select(*by, col("_at").alias(time_col), *count_cols),
            *by,
            time_col,
        )

    with_counts = join_sweep_counts(intervals, start, "_opened", "_closed")
    with_counts = materialize(
        join_sweep_counts(with_counts, end, "_opened_before", "_resumed_before")
    )
    gaps = join_sweep_counts(events.where("_resumes"), "_at", "_resumed_before")
    gap_counts = _count_greater_in_prefix(
        gaps.select(*by, "_resumed_before", "_paused_at"),
        with_counts.select(*by, "_resumed_before", start).distinct(),
        by,
        longest=sweep.agg(F.max("_resumed")).first()[0] or 0,
    )
    join_keys = [*by, "_resumed_before", start]
    return lookup(
        with_counts, gap_counts.toDF(*join_keys, "_inside"), *join_keys
    ).select(
        *intervals.columns,
        expr("_opened_before - _closed - coalesce(_inside, 0) - 1").alias(
            "overlapping"
        ),
        expr("_opened - _closed - 1").alias("open_at_start"),
    )


def _count_greater_in_prefix(
    points: DataFrame, queries: DataFrame, by: Sequence[str], longest: int
) -> DataFrame:
    """For each query, count points with a lower rank and a greater value. Rank 0 yields no row.

    Both inputs have key columns, a rank of at most ``longest`` and a value. One rank is lower than
    another if it has a 0 at the highest bit where they differ. Rows are therefore grouped once per
    bit by the higher bits, as in a Fenwick tree, and each group only needs a sweep by value.
    """

    def explode_bits(df: DataFrame, bit_value: int) -> DataFrame:
        exploded = df.withColumn(
            "_bit", explode(lit(list(range(longest.bit_length() or 1))))
        )
        matching = exploded.where(bit_get("_rank", "_bit") == bit_value)
        return matching.withColumn("_above", expr("shiftright(_rank, _bit + 1)"))

    columns = [*by, "_rank", "_value"]
    point_counts = (
        points.toDF(*columns).groupBy(*columns).agg(count("*").alias("_points"))
    )
    combined = union_all(
        [explode_bits(point_counts, 0), explode_bits(queries.toDF(*columns), 1)]
    )
    # Query rows have a null _points, so they sort before points with the same value.
    order = [desc("_value"), asc_nulls_first("_points"), "_rank"]
    sweep = with_running_aggregates(
        combined, [*by, "_bit", "_above"], order, _seen=running_sum(col("_points"))
    )
    return sweep.where("_points IS NULL").groupBy(*columns).agg(F.sum("_seen"))


def merge_spans(
    spans: DataFrame, by: Sequence[str], start: str, end: str, gap: timedelta
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart, summing other columns.

    Spans that start in the same ``gap``-wide time bin always merge, so they are pre-aggregated. The
    window then sorts at most one row per bin, regardless of how many spans a key has.
    """
    sums = (F.sum(name).alias(name) for name in spans.drop(*by, start, end).columns)
    aggregates = [F.min(start).alias(start), F.max(end).alias(end), *sums]
    binned = spans.groupBy(*by, time_bin(col(start), gap)).agg(*aggregates)

    window = Window.partitionBy(*by).orderBy(start)
    prev_max_end = F.max(unix_micros(end)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = binned.withColumn(
        "_is_apart", unix_micros(start) - prev_max_end > to_micros(gap)
    )
    numbered = flagged.withColumn("_span_no", count_if("_is_apart").over(window))
    return numbered.groupBy(*by, "_span_no").agg(*aggregates).drop("_span_no")
