"""Jobs that analyze each drug's adverse events across all its trials, with no cap on event names."""

from pyspark.sql import DataFrame, SparkSession

from toxledger.analytics import safety
from toxledger.analytics.attribution import estimate_drug_effects
from toxledger.analytics.coding import harmonized_codes
from toxledger.clinical.data import TrialData


def drug_event_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence per drug and event from pooled affected and at-risk participant counts."""
    data = TrialData(spark, data_dir)
    return safety.compute_pooled_incidence(data.drug_studies, data.events)


def drug_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's 20 most widely reported events.

    The gold table, by contrast, lists only the events from the drug's first trial.
    """
    data = TrialData(spark, data_dir)
    return safety.most_reported_events(data.drug_studies, data.events)


def drug_organ_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each drug's events by organ system, including serious and high-grade counts."""
    data = TrialData(spark, data_dir)
    return safety.compute_organ_profiles(
        data.drug_studies, data.events, data.organ_rules
    )


def drug_event_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect safety signals: drug-event pairs with a proportional reporting ratio of at least 2."""
    data = TrialData(spark, data_dir)
    return safety.disproportionality_signals(data.drug_studies, data.events)


def frequent_event_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event pairs and triples that co-occur in at least 1% of studies."""
    return safety.find_frequent_event_sets(TrialData(spark, data_dir).events)


def attribute_toxicity_to_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each drug's effect on high-grade toxicity, controlling for drugs tested with it."""
    data = TrialData(spark, data_dir)
    return estimate_drug_effects(data.drug_studies, data.events)


def harmonize_event_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing event codes from event names and assign one preferred name to each code."""
    return harmonized_codes(TrialData(spark, data_dir).events)
