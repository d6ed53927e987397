"""Jobs that analyze drug-level doses. The gold table only assigns study-level doses to drugs."""

from pyspark.sql import DataFrame, SparkSession

from toxledger import sql_functions
from toxledger.analytics import dosing
from toxledger.clinical.data import TrialData
from toxledger.clinical.studies import select_arms
from toxledger.sources.fields import STUDY_FIELDS, resolve_columns
from toxledger.sources.scratch import materialize

_DOSING_BY_PHASE_SQL = """
    WITH phases AS (
        SELECT study_id, min_by(phase, row_no) AS phase
        FROM {studies} WHERE study_id IS NOT NULL GROUP BY study_id
    ), dosed AS (
        SELECT arm.study_id, normalize_phase(phase) AS trial_phase, dosage.*
        FROM {arms} arm
        JOIN LATERAL parse_dosage(arm.intervention_name) dosage
        LEFT JOIN phases ON phases.study_id <=> arm.study_id
    )
    SELECT trial_phase, route, frequency, dose_unit, count(*) AS arms,
        count(DISTINCT study_id) AS studies,
        min(dose_amount) AS lowest_dose, max(dose_amount) AS highest_dose
    FROM dosed GROUP BY ALL HAVING lowest_dose IS NOT NULL
"""


def drug_own_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dose range and median per drug and unit, using only arms that name the drug."""
    data = TrialData(spark, data_dir)
    matched_arms = dosing.match_drug_arms(data.drug_studies, data.raw("disposition"))
    return dosing.compute_dose_statistics(materialize(matched_arms))


def dose_toxicity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in each drug's high-grade event share per dose doubling across studies."""
    data = TrialData(spark, data_dir)
    matched_arms = dosing.match_drug_arms(data.drug_studies, data.raw("disposition"))
    return dosing.compute_dose_toxicity_slopes(matched_arms, data.events)


def dosing_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drug arm counts and dose ranges by trial phase, route, frequency and unit."""
    data = TrialData(spark, data_dir)
    study_records = resolve_columns(data.raw("studies"), STUDY_FIELDS)
    drug_arms = select_arms(data.raw("disposition"), drugs_only=True)
    return sql_functions.query(
        data, _DOSING_BY_PHASE_SQL, studies=study_records, arms=drug_arms
    )
