"""Graph analysis jobs on study-to-study and drug-to-drug links."""

from pyspark.sql import DataFrame, SparkSession

from toxledger.analytics import networks
from toxledger.clinical.data import TrialData


def linked_study_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked registrations, extensions and sibling studies to avoid double-counting trials."""
    data = TrialData(spark, data_dir)
    return networks.find_study_families(data.stored("studies"), data.relations)


def extension_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each extension study back to the original trial whose participants it follows."""
    return networks.find_extension_roots(TrialData(spark, data_dir).relations)


def drug_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a drug's brands, salts and spellings by shared identifiers, and count their trials."""
    return networks.find_synonym_groups(TrialData(spark, data_dir).drugs)


def drug_combination_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug pairs repeatedly tested together, and their trials' rate of high-grade toxicity."""
    data = TrialData(spark, data_dir)
    return networks.find_combination_pairs(data.drug_studies, data.events)


def drug_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drugs by weighted PageRank to identify the backbone drugs of combination therapy."""
    return networks.compute_drug_pagerank(TrialData(spark, data_dir).drug_studies)
