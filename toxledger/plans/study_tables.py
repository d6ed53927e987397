"""Jobs that produce one row per study."""

from pyspark.sql import DataFrame, SparkSession

from toxledger.clinical import events
from toxledger.clinical.data import TrialData
from toxledger.clinical.organs import find_primary_organs
from toxledger.operators.rows import drop_null_rows


def study_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's first ten indications and first ten MeSH IDs."""
    return TrialData(spark, data_dir).conditions


def study_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's first five drug intervention texts and its drug arm count."""
    return TrialData(spark, data_dir).interventions


def study_publication_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's first linked publication."""
    return TrialData(spark, data_dir).publications


def study_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's first 30 event names, distinct and serious counts and high-grade flag."""
    events_df = TrialData(spark, data_dir).events
    return events.collect_event_names(events_df).join(
        events.compute_severity_indicators(events_df), "study_id"
    )


def study_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's 20 most frequent adverse event rows as a JSON string."""
    return events.top_events(TrialData(spark, data_dir).events)


def study_severity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's adverse event row counts by severity grade as a JSON string."""
    summaries = events.summarize_severity(TrialData(spark, data_dir).events)
    return drop_null_rows(summaries.select("study_id", "severity_grades"))


def study_primary_organ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organ system matched most often by each study's listed events, or null if none."""
    data = TrialData(spark, data_dir)
    organs = find_primary_organs(
        events.collect_event_names(data.events), data.organ_rules
    )
    return (
        drop_null_rows(data.events.select("study_id"))
        .distinct()
        .join(organs, "study_id", "left")
    )
