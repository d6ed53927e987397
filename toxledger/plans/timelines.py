"""Jobs for event-time analysis of adverse events and registry records."""

from pyspark.sql import DataFrame, SparkSession

from toxledger.analytics import deadlines, timelines
from toxledger.clinical.data import TrialData
from toxledger.clinical.updates import status_history
from toxledger.sources.scratch import materialize


def event_status_at_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each adverse event to its study's status and enrollment as of the report time.

    The main build uses a study's first record. This job needs a point-in-time join, because
    joining on ``study_id`` alone would leak future data into earlier events.
    """
    data = TrialData(spark, data_dir)
    events = data.events.select("row_no", "study_id", "reported_at")
    return timelines.with_status_at_report(events, data.study_records)


def drug_trailing_toxicity(
    spark: SparkSession, data_dir: str, days: int = timelines.TRAILING_DAYS
) -> DataFrame:
    """Compute each drug's high-grade event rate over the trailing year and the year before."""
    data = TrialData(spark, data_dir)
    return timelines.compute_trailing_toxicity(data.drug_studies, data.events, days)


def concurrent_recruiting_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recruiting trial, count other trials of the same drug recruiting concurrently."""
    data = TrialData(spark, data_dir)
    return timelines.compute_recruiting_overlap(
        data.drug_studies, status_history(data.study_records)
    )


def reporting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each study's reports into bursts in batch, to backfill or validate the stream."""
    return timelines.sessionize_reports(TrialData(spark, data_dir).events)


def statuses_after_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a study's statuses during each reporting burst and the following 90 days.

    This shows whether a trial was suspended or continued after a burst of serious reports.
    """
    data = TrialData(spark, data_dir)
    bursts = timelines.sessionize_reports(data.events)
    return timelines.join_bursts_to_statuses(bursts, status_history(data.study_records))


def drug_time_to_serious_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's Kaplan-Meier curve of days from trial posting to a serious report.

    A simple proportion would be biased toward new drugs, whose trials have had little follow-up.
    """
    data = TrialData(spark, data_dir)
    follow_up = timelines.compute_time_to_serious_event(data.study_records, data.events)
    return timelines.compute_survival_curves(data.drug_studies, follow_up)


def overdue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with an ongoing status that were not updated within a year.

    Such a trial may have ended without a registry update, so its status is unreliable.
    """
    postings = deadlines.postings(TrialData(spark, data_dir).study_records)
    daily_df = materialize(deadlines.aggregate_feeds_by_day(postings))
    return deadlines.find_overdue_records(
        daily_df, deadlines.get_watermark_day(daily_df, deadlines.POSTINGS)
    )


def stops_after_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day with serious reports to the trial's stops within 90 days, if any.

    Reports too recent for the outcome to be known are excluded, so they are not mistaken for
    reports with no subsequent stop.
    """
    data = TrialData(spark, data_dir)
    feeds = deadlines.build_report_and_stop_feeds(data.events, data.study_records)
    daily_df = materialize(deadlines.aggregate_feeds_by_day(feeds))
    watermark_day = deadlines.get_watermark_day(
        daily_df, deadlines.REPORTS, deadlines.STOPS
    )
    return deadlines.join_reports_to_stops(daily_df, watermark_day)
