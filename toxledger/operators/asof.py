"""As-of (point-in-time) join: match each row to the closest record in time with the same key."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from toxledger.functions.times import to_micros
from toxledger.operators.joins import lookup
from toxledger.operators.ordered import SortOrder, keep_first_per_group
from toxledger.operators.rows import drop_null_rows
from toxledger.operators.running import (
    max_so_far,
    min_from_here,
    with_running_aggregates,
)

_SEARCHES_BY_DIRECTION = {
    "backward": {"_earlier": max_so_far},
    "forward": {"_later": min_from_here},
    "nearest": {"_earlier": max_so_far, "_later": min_from_here},
}


def as_of_join(
    df: DataFrame,
    time_col: str,
    records: DataFrame,
    record_time_col: str,
    by: Sequence[str],
    tie_breakers: SortOrder,
    direction: Literal["backward", "forward", "nearest"] = "backward",
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add a ``record`` struct to each row, holding the closest record in time with the same key.

    ``direction`` selects which side of the row's timestamp to search; exact matches always qualify.
    Records further away than ``tolerance`` are excluded. Among equally close records, the first in
    ``tie_breakers`` order is used. Null keys and timestamps never match, and every input row
    appears exactly once in the output.

    This avoids a range join between rows and records. The distinct timestamps of both sides form
    one timeline, and record timestamps are propagated along it across slices. A key can therefore
    be hot on both sides, even at a single timestamp.
    """
    if direction not in _SEARCHES_BY_DIRECTION:
        raise ValueError(
            f"The direction must be one of: {', '.join(_SEARCHES_BY_DIRECTION)}"
        )
    records = drop_null_rows(records, *by, record_time_col)
    row_times = drop_null_rows(df, *by, time_col).select(*by, time_col, lit(False))
    record_times = records.select(*by, record_time_col, lit(True))
    all_times = row_times.union(record_times).toDF(*by, "_at", "_posted")
    timeline = all_times.groupBy(*by, "_at").agg(bool_or("_posted").alias("_posted"))

    record_ts = when(col("_posted"), col("_at"))
    searches = {
        name: search(record_ts)
        for name, search in _SEARCHES_BY_DIRECTION[direction].items()
    }
    candidate_ts = explode(array_distinct(array(*searches))).alias(record_time_col)
    candidates = with_running_aggregates(timeline, by, ["_at"], **searches).select(
        *by, "_at", candidate_ts
    )
    distance = F.abs(unix_micros(record_time_col) - unix_micros("_at"))
    in_tolerance = (
        distance.isNotNull() if tolerance is None else distance <= to_micros(tolerance)
    )

    deduplicated = keep_first_per_group(records, [*by, record_time_col], tie_breakers)
    matches = lookup(
        candidates.where(in_tolerance), deduplicated, *by, record_time_col, how="inner"
    )
    if len(searches) > 1:
        matches = keep_first_per_group(matches, [*by, "_at"], [distance, *tie_breakers])
    record = struct(*records.columns).alias("record")
    return lookup(
        df, matches.select(*by, col("_at").alias(time_col), record), *by, time_col
    )
