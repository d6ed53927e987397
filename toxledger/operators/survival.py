"""Survival curves for right-censored time-to-event data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)


def kaplan_meier(
    subjects_df: DataFrame, by: Sequence[str], day_col: str, event_col: str
) -> DataFrame:
    """Return the ``at_risk`` count and ``survival`` estimate for each key and day with ``events``.

    A subject is observed until ``day_col`` and is still at risk on that day, whether it had an
    event (``event_col``) or was censored. ``std_error`` uses Greenwood's formula and is null once
    survival reaches 0.

    Subjects are pre-aggregated by day, so each window partition has at most one row per day.
    """
    daily_df = subjects_df.groupBy(*by, day_col).agg(
        count("*").alias("_leaving"), count_if(event_col).alias("events")
    )
    key_window = Window.partitionBy(*by)
    reverse_window = key_window.orderBy(desc(day_col))
    forward_window = key_window.orderBy(day_col)
    event_days_df = daily_df.withColumn(
        "at_risk", F.sum("_leaving").over(reverse_window)
    ).where("events > 0")

    events = col("events")
    at_risk = col("at_risk")
    # log(0) is null, which the sum would skip. This can only occur on a key's last event day.
    survival = when(
        events < at_risk, exp(F.sum(log1p(-events / at_risk)).over(forward_window))
    )
    greenwood_sum = F.sum(try_divide(events / at_risk, at_risk - events)).over(
        forward_window
    )
    return event_days_df.select(
        *by,
        day_col,
        at_risk,
        events,
        coalesce(survival, lit(0.0)).alias("survival"),
        (survival * sqrt(greenwood_sum)).alias("std_error"),
    )
