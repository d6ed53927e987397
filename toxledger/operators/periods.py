"""Build validity periods (SCD Type 2 history) from timestamped observations."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from toxledger.operators.joins import lookup

_TIME_BUCKET_SECONDS = 3600


def build_validity_periods(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's runs of consecutive equal values into validity periods.

    Returns ``key``, ``period_no``, ``value_col``, ``valid_from`` and ``valid_to``. ``time_col``
    must be non-null and unique per key. Null values are compared like any other value. Runs are
    found within hourly buckets and merged using one summary row per bucket, so the history of a
    hot key is not sorted in a single task.
    """
    runs = _find_runs_per_bucket(
        observations.select(key, time_col, value_col).toDF("key", "time", "value")
    )
    period_no_in_bucket = col("run_no") - col("continued")
    periods = lookup(runs, _compute_bucket_boundaries(runs), "key", "slice").where(
        period_no_in_bucket > 0
    )
    return periods.select(
        col("key").alias(key),
        (col("opened_before") + period_no_in_bucket).cast("int").alias("period_no"),
        col("value").alias(value_col),
        col("time").alias("valid_from"),
        coalesce("run_end", "next_opening").alias("valid_to"),
    )


def _matches_previous_row(
    previous_col: str, current_col: str, window: WindowSpec
) -> Column:
    """Check that a previous row exists and its ``previous_col`` equals this ``current_col``."""
    has_previous = row_number().over(window) > 1
    return has_previous & lag(previous_col).over(window).eqNullSafe(col(current_col))


def _find_runs_per_bucket(observations: DataFrame) -> DataFrame:
    """Return the first row of each run per time bucket, with its local ``run_no`` and ``run_end``."""
    bucket_window = Window.partitionBy("key", "slice").orderBy("time")
    return (
        observations.withColumn(
            "slice", floor(unix_seconds("time") / _TIME_BUCKET_SECONDS)
        )
        .withColumn("repeats", _matches_previous_row("value", "value", bucket_window))
        .where(~col("repeats"))
        .withColumn("run_no", row_number().over(bucket_window))
        .withColumn("run_end", lead("time").over(bucket_window))
    )


def _compute_bucket_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the per-bucket values needed to merge runs across time buckets.

    ``continued`` is 1 if the bucket's first run continues the previous bucket's last run,
    ``opened_before`` counts the periods that start in earlier buckets, and ``next_opening`` is the
    start time of the first period that begins in a later bucket.
    """
    buckets = runs.groupBy("key", "slice").agg(
        count("*").alias("runs"),
        F.min(struct("time", "value", "run_end")).alias("head"),
        max_by("value", "time").alias("last_value"),
    )
    asc_window = Window.partitionBy("key").orderBy("slice")
    desc_window = Window.partitionBy("key").orderBy(desc("slice"))
    later_buckets = desc_window.rowsBetween(Window.unboundedPreceding, -1)

    is_continuation = col("continues")
    new_period_count = col("runs") - is_continuation.cast("int")
    first_period_start = when(is_continuation, col("head.run_end")).otherwise(
        col("head.time")
    )
    return buckets.withColumn(
        "continues", _matches_previous_row("last_value", "head.value", asc_window)
    ).select(
        "key",
        "slice",
        is_continuation.cast("int").alias("continued"),
        (F.sum(new_period_count).over(asc_window) - new_period_count).alias(
            "opened_before"
        ),
        F.min(first_period_start).over(later_buckets).alias("next_opening"),
    )
