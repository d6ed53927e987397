"""Rolling sums over trailing windows of calendar days."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_date, zeroifnull


class TrailingWindow(NamedTuple):
    """A window of ``days`` calendar days that ends ``lag`` days before the current day."""

    days: int
    lag: int = 0


def compute_trailing_sums(
    rows: DataFrame, by: Sequence[str], day: str, **windows: TrailingWindow
) -> DataFrame:
    """Return one row per distinct key and ``day``, with a struct of sums for each of ``windows``.

    All other columns are summed and should be integers. Days without rows count toward the window
    length, and an empty window sums to 0. ``day`` must be a non-null date column.

    Rows are pre-aggregated by day, so each window partition has at most one row per day. Each sum
    is the difference of two cumulative sums, since Spark would recompute a sliding frame for every
    row.
    """
    measure_cols = rows.drop(*by, day).columns
    daily_df = rows.groupBy(*by, day).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    key_window = Window.partitionBy(*by).orderBy("_day_no")

    def cumulative_sum(name: str, lag: int) -> Column:
        return zeroifnull(
            F.sum(name).over(key_window.rangeBetween(Window.unboundedPreceding, -lag))
        )

    def build_sums(window: TrailingWindow) -> Column:
        sums = (
            cumulative_sum(name, window.lag)
            - cumulative_sum(name, window.lag + window.days)
            for name in measure_cols
        )
        return struct(*(total.alias(name) for total, name in zip(sums, measure_cols)))

    indexed_df = daily_df.withColumn("_day_no", unix_date(day))
    return indexed_df.select(
        *by, day, *(build_sums(window).alias(name) for name, window in windows.items())
    )
