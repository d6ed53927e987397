"""Per-drug rollup jobs. Each builds one group of gold columns and reads only the inputs it needs."""

from pyspark.sql import DataFrame, SparkSession

from toxledger.clinical import rollup
from toxledger.clinical.data import TrialData
from toxledger.clinical.events import study_events
from toxledger.clinical.organs import with_primary_organ
from toxledger.clinical.trials import drug_trials


def drug_identity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each drug's first known identifiers and description, and whether any row is approved."""
    return rollup.roll_up(TrialData(spark, data_dir).drugs, rollup.IDENTITY_COLUMNS)


def drug_trial_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each drug's trial count, phases, indications and study populations."""
    data = TrialData(spark, data_dir)
    trials = drug_trials(data.drugs, data.studies, data.conditions)
    return rollup.materialize_and_roll_up(trials, rollup.TRIAL_COLUMNS)


def drug_dosage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the doses, routes, schedules and combination therapy flag of each drug's trials."""
    data = TrialData(spark, data_dir)
    return rollup.materialize_and_roll_up(
        drug_trials(data.drugs, data.dosage), rollup.DOSAGE_COLUMNS
    )


def drug_safety_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each drug's adverse events, primary organ system, high-grade flag and sources."""
    data = TrialData(spark, data_dir)
    events = with_primary_organ(study_events(data.events), data.organ_rules)
    trials = drug_trials(data.drugs, events, data.publications)
    return rollup.materialize_and_roll_up(trials, rollup.SAFETY_COLUMNS)
