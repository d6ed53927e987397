"""Jobs that match drugs against the mechanism-of-action table ``drug_moa``."""

from pyspark.sql import DataFrame, SparkSession

from toxledger.analytics import catalog
from toxledger.clinical.data import TrialData
from toxledger.clinical.events import compute_severity_indicators, collect_event_names
from toxledger.clinical.organs import find_primary_organs
from toxledger.sources.scratch import materialize


def lookup_drug_mechanisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing mechanisms and list each drug's targets, joining on DrugBank ID."""
    data = TrialData(spark, data_dir)
    return catalog.get_drug_mechanisms(data.drugs, data.raw("drug_moa"))


def mechanism_target_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare toxicity across drug classes, where a class is the drugs that share a target."""
    data = TrialData(spark, data_dir)
    targets = materialize(catalog.get_drug_targets(data.drugs, data.raw("drug_moa")))
    primary_organs = find_primary_organs(
        collect_event_names(data.events), data.organ_rules
    )
    study_toxicity = compute_severity_indicators(data.events).join(
        primary_organs, "study_id", "left"
    )
    return catalog.compute_target_safety(targets, data.drug_studies, study_toxicity)


def match_names_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled drug names, which the build counts as separate drugs."""
    data = TrialData(spark, data_dir)
    return catalog.suggest_spelling_corrections(data.drugs, data.stored("drug_moa"))
