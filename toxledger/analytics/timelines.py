"""Temporal analyses: point-in-time status, interval overlaps, rolling rates and survival curves."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from toxledger.functions.events import is_high_grade
from toxledger.functions.times import to_micros, utc_day
from toxledger.functions.vocabulary import STATUS_LABELS, STOPPED_STATUSES
from toxledger.operators.asof import as_of_join
from toxledger.operators.intervals import merge_spans, with_overlap_counts
from toxledger.operators.joins import fan_out
from toxledger.operators.overlaps import IntervalColumns, overlap_join
from toxledger.operators.rows import union_all, drop_null_rows
from toxledger.operators.survival import kaplan_meier
from toxledger.operators.trailing import TrailingWindow, compute_trailing_sums
from toxledger.sources.scratch import materialize

TRAILING_DAYS = 365

# Maximum time between a report and a stop, in either direction, for them to count as related.
STOP_TOLERANCE = timedelta(days=90)

# Maximum gap between consecutive reports in the same burst.
BURST_GAP = timedelta(days=7)

_MICROS_PER_DAY = to_micros(timedelta(days=1))


def with_status_at_report(events: DataFrame, records: DataFrame) -> DataFrame:
    """Join each event to its study's latest registry record as of ``reported_at``, if any.

    Ties on ``posted_at`` go to the last record to arrive. Its null values are not forward-filled.
    """
    records = records.select(
        "study_id", "posted_at", "row_no", "current_status", "sample_size"
    )
    tie_break = [desc("row_no")]
    joined = as_of_join(
        events, "reported_at", records, "posted_at", ["study_id"], tie_break
    )
    return joined.select(
        *events.columns,
        col("record.row_no").alias("study_row_no"),
        "record.posted_at",
        col("record.current_status").alias("status_at_report"),
        col("record.sample_size").alias("size_at_report"),
    )


def filter_stop_notices(records: DataFrame) -> DataFrame:
    """Return the registry records with a stopped status, even if later records supersede them."""
    return records.where(col("raw_status").isin(*STOPPED_STATUSES)).selectExpr(
        "study_id",
        "row_no AS stop_row_no",
        "raw_status AS stop_status",
        "posted_at AS stopped_at",
    )


def with_nearest_stop(
    events: DataFrame, stops: DataFrame, tolerance: timedelta = STOP_TOLERANCE
) -> DataFrame:
    """Join each event to its study's nearest stop within ``tolerance``.

    Ties go to the first stop notice to arrive.
    """
    joined = as_of_join(
        events,
        "reported_at",
        stops,
        "stopped_at",
        ["study_id"],
        ["stop_row_no"],
        "nearest",
        tolerance,
    )
    return joined.select(
        *events.columns, *(f"record.{c}" for c in stops.drop("study_id").columns)
    )


def compute_trailing_toxicity(
    drug_studies: DataFrame, events: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute the high-grade share over the trailing ``days`` per drug and UTC day with grades.

    ``prior_share`` covers the preceding window of equal length and is null without graded events.
    """
    grade = col("severity_grade")
    day = utc_day(col("reported_at")).alias("report_day")
    by_day = drop_null_rows(events, "study_id", "reported_at").groupBy("study_id", day)
    high_grade_count = count_if(is_high_grade(grade))
    daily_counts = by_day.agg(
        count(grade).alias("graded"), high_grade_count.alias("high")
    )
    per_drug = fan_out(daily_counts.where("graded > 0"), drug_studies, "study_id").drop(
        "study_id"
    )
    windows = {"recent": TrailingWindow(days), "prior": TrailingWindow(days, lag=days)}

    def high_grade_share(window_name: str) -> Column:
        return try_divide(f"{window_name}.high", f"{window_name}.graded")

    return compute_trailing_sums(
        per_drug, ["drug_name"], "report_day", **windows
    ).select(
        "drug_name",
        "report_day",
        col("recent.graded").alias("graded_rows"),
        col("recent.high").alias("high_grade_rows"),
        high_grade_share("recent").alias("high_grade_share"),
        high_grade_share("prior").alias("prior_share"),
    )


def compute_recruiting_overlap(
    drug_studies: DataFrame, history: DataFrame
) -> DataFrame:
    """Count a drug's other recruiting studies during each recruiting period in ``history``."""
    periods = history.where(col("current_status") == STATUS_LABELS["RECRUITING"])
    columns = ["drug_name", "study_id", "period_no", "valid_from", "valid_to"]
    per_drug = materialize(fan_out(periods, drug_studies, "study_id").select(*columns))
    overlap_counts = with_overlap_counts(
        per_drug, ["drug_name"], "study_id", "valid_from", "valid_to"
    )
    return overlap_counts.toDF(*columns, "overlapping_trials", "trials_at_start")


def count_rows_per_report(events: DataFrame) -> DataFrame:
    """Count total and serious rows per *report*, the events of one study at one timestamp."""
    reports = drop_null_rows(events, "study_id", "reported_at").groupBy(
        "study_id", "reported_at"
    )
    serious_count = count_if("is_serious").alias("serious_rows")
    return reports.agg(count("*").alias("event_rows"), serious_count)


def sessionize_reports(events: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Group each study's reports into bursts with at most ``gap`` between consecutive reports."""
    bound_exprs = "reported_at AS burst_start", "reported_at AS burst_end"
    count_exprs = "1L AS num_reports", "event_rows", "serious_rows"
    report_spans = count_rows_per_report(events).selectExpr(
        "study_id", *bound_exprs, *count_exprs
    )
    return merge_spans(report_spans, ["study_id"], "burst_start", "burst_end", gap)


def join_bursts_to_statuses(
    bursts: DataFrame, history: DataFrame, follow_up: timedelta = STOP_TOLERANCE
) -> DataFrame:
    """Join each burst to its study's status periods that overlap its observation window.

    The window runs from ``burst_start`` until ``follow_up`` after ``burst_end``. ``overlap_days`` is
    the length of the overlap, and ``is_new`` flags statuses posted after the burst started.
    """
    window_end = timestamp_micros(unix_micros("burst_end") + to_micros(follow_up))
    left_args = bursts.withColumn("until", window_end), IntervalColumns(
        "burst_start", "until"
    )
    pairs = overlap_join(
        *left_args, history, IntervalColumns("valid_from", "valid_to"), ["study_id"]
    )
    overlap_start = greatest("burst_start", "valid_from")
    overlap_end = least("until", "valid_to")
    return pairs.select("study_id", "left.*", "right.*").select(
        "study_id",
        "burst_start",
        "burst_end",
        "serious_rows",
        "period_no",
        "current_status",
        (col("valid_from") > col("burst_start")).alias("is_new"),
        (
            (unix_micros(overlap_end) - unix_micros(overlap_start)) / _MICROS_PER_DAY
        ).alias("overlap_days"),
    )


def compute_time_to_serious_event(records: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the whole ``days`` from each study's first posting to its next serious report.

    If ``had_event`` is false, the duration is right-censored at the study's last posting or report.
    """
    postings = records.selectExpr("study_id", "posted_at", "posted_at AS heard_at")
    reports = materialize(count_rows_per_report(events))
    activity = union_all(
        [postings, reports.selectExpr("study_id", "reported_at AS heard_at")]
    )
    observation_periods = activity.groupBy("study_id").agg(
        F.min("posted_at").alias("since"), F.max("heard_at").alias("heard_at")
    )
    observation_periods = materialize(drop_null_rows(observation_periods))
    serious_reports = reports.where("serious_rows > 0").select(
        "study_id", "reported_at"
    )
    joined = as_of_join(
        observation_periods,
        "since",
        serious_reports,
        "reported_at",
        ["study_id"],
        ["reported_at"],
        "forward",
    )
    duration_micros = unix_micros(
        coalesce("record.reported_at", "heard_at")
    ) - unix_micros("since")
    days = call_function("div", duration_micros, lit(_MICROS_PER_DAY)).alias("days")
    return joined.select("study_id", days, isnotnull("record").alias("had_event"))


def compute_survival_curves(drug_studies: DataFrame, follow_up: DataFrame) -> DataFrame:
    """Compute each drug's Kaplan-Meier curve of the share of event-free trials over ``days``."""
    trials = fan_out(follow_up, drug_studies, "study_id")
    metric_cols = "trials_at_risk", "trials_with_event", "event_free_share", "std_error"
    curves = kaplan_meier(trials, ["drug_name"], "days", "had_event")
    return curves.toDF("drug_name", "days", *metric_cols)
