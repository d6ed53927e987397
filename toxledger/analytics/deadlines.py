"""Detect missed deadlines: overdue registry records and reports with no subsequent stop notice.

Both checks use daily aggregates, with one row per ``feed``, ``study_id`` and UTC ``day`` that has
data. The number of rows per study is therefore bounded by the calendar, regardless of input volume.
Data counts as missing only for *closed* days, which are those before the watermark.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    expr,
    isnotnull,
    lead,
    lit,
    struct,
)

from toxledger.analytics.timelines import STOP_TOLERANCE, filter_stop_notices
from toxledger.functions.times import utc_day
from toxledger.functions.vocabulary import ONGOING_STATUSES, STATUS_LABELS
from toxledger.operators.rows import drop_null_rows

# The record of an ongoing trial must be renewed within this many days.
VALID_DAYS = 365

# A day stays open until every feed is more than this many days ahead of it.
WATERMARK_DELAY_DAYS = 30

POSTINGS = "postings"
REPORTS = "reports"
STOPS = "stops"

# Dates outside this range are placeholders or typos. They are kept but never advance the watermark.
_VALID_DATE_RANGE = date(1971, 1, 1), date(2199, 12, 31)


def postings(records: DataFrame) -> DataFrame:
    """Build the postings feed from cleaned registry records."""
    return _build_feed(
        records, POSTINGS, "posted_at", struct("posted_at", "row_no", "current_status")
    )


def build_report_and_stop_feeds(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return the union of the serious event feed and the stop notice feed."""
    reports = _build_feed(
        events.where("is_serious"), REPORTS, "reported_at", col("reported_at")
    )
    return reports.union(
        _build_feed(
            filter_stop_notices(records), STOPS, "stopped_at", col("stopped_at")
        )
    )


def aggregate_feeds_by_day(feeds: DataFrame) -> DataFrame:
    """Reduce feed rows or partial aggregates to the latest value per feed, study and day."""
    return feeds.groupBy("feed", "study_id", "day").agg(F.max("last").alias("last"))


def is_in_valid_date_range(day: Column) -> Column:
    """Return whether ``day`` is a plausible date that may advance the watermark."""
    return day.between(*_VALID_DATE_RANGE)


def get_watermark_day(
    daily_feeds: DataFrame, *feeds: str, delay_days: int = WATERMARK_DELAY_DAYS
) -> Column:
    """Return the first open day as a constant column, or null if any of ``feeds`` is empty."""
    by_feed = daily_feeds.where(is_in_valid_date_range(col("day"))).groupBy("feed")
    latest_days = dict(by_feed.agg(F.max("day")).collect())
    min_latest_day = (
        min(latest_days[feed] for feed in feeds)
        if latest_days.keys() >= set(feeds)
        else None
    )
    return date_sub(lit(min_latest_day).cast("date"), delay_days)


def is_ongoing(status: Column) -> Column:
    """Return whether a status label denotes an ongoing trial."""
    return status.isin(*(STATUS_LABELS[code] for code in ONGOING_STATUSES))


def find_overdue_records(
    daily_feeds: DataFrame, watermark: Column, valid_days: int = VALID_DAYS
) -> DataFrame:
    """Return ongoing trials' records that were not renewed by a ``due_day`` that is now closed."""
    renewed_on = lead("day").over(Window.partitionBy("study_id").orderBy("day"))
    due_day = date_add("day", valid_days)
    records = daily_feeds.select(
        "study_id", "last.*", due_day.alias("due_day"), renewed_on.alias("next")
    )
    is_overdue = expr("next IS NULL OR next > due_day") & (col("due_day") < watermark)
    return records.where(is_ongoing(col("current_status")) & is_overdue).drop("next")


def join_reports_to_stops(
    daily_feeds: DataFrame, watermark: Column, tolerance_days: int = STOP_TOLERANCE.days
) -> DataFrame:
    """Join each ``report_day`` to every ``stop_day`` of its study up to ``tolerance_days`` later.

    An unmatched report gets one row with a null ``stop_day``, but only once its window is closed.
    """
    reports = daily_feeds.where(col("feed") == REPORTS).selectExpr(
        "study_id", "day AS report_day"
    )
    stops = daily_feeds.where(col("feed") == STOPS).selectExpr(
        "study_id AS stopped", "day AS stop_day"
    )
    window_end = date_add("report_day", tolerance_days)
    in_window = col("stop_day").between(col("report_day"), window_end)
    pairs = reports.join(stops, expr("study_id = stopped") & in_window, "left")
    return pairs.where(isnotnull("stop_day") | (window_end < watermark)).drop("stopped")


def _build_feed(
    df: DataFrame, feed_name: str, time_col: str, payload: Column
) -> DataFrame:
    valid_rows = drop_null_rows(df, "study_id", time_col)
    columns = lit(feed_name), "study_id", utc_day(col(time_col)), payload
    return valid_rows.select(*columns).toDF("feed", "study_id", "day", "last")
