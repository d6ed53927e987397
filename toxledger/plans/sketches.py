"""Sketch-based jobs that accept a small, known error so cost barely grows with event volume."""

from pyspark.sql import DataFrame, SparkSession

from toxledger.analytics import sketches
from toxledger.clinical.data import TrialData


def approx_frequency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of event frequency in each organ system."""
    data = TrialData(spark, data_dir)
    return sketches.estimate_frequency_quantiles(data.events, data.organ_rules)


def approx_common_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event names that account for at least 0.5% of all reports."""
    return sketches.estimate_frequent_events(TrialData(spark, data_dir).events)


def approx_drug_event_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct event count across each drug's trials, not limited to the listed names."""
    data = TrialData(spark, data_dir)
    return sketches.estimate_distinct_events(data.drug_studies, data.events)
