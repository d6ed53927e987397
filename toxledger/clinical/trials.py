"""Build the drug-trial table by enriching each drug row with study-level attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from toxledger.functions.studies import nct_id, registry_source, source_type
from toxledger.operators.joins import lookup, full_outer_join_all

# Names and types of the columns that are available only from publications, not registries.
LITERATURE_COLUMNS = {
    "has_dlt": "boolean",
    "dlt_description": "string",
    "mtd_value": "string",
    "rp2d_value": "string",
    "dose_toxicity_pattern": "string",
}

# Drug-trial table columns, grouped by the pipeline stage that produces them.
ROW_KEY = ("row_no", "study_id", "drug_name_clean")
IDENTITY_FIELDS = (
    "rx_normalized_name",
    "drugbank_id_clean",
    "drug_moa_id",
    "drug_description",
    "fda_approved",
    "ema_approved",
    "pmda_approved",
)
TRIAL_INFO_FIELDS = ("nct_id", "study_source", "trial_phase", "current_status")
EVENT_FIELDS = (
    "adverse_event_names",
    "ae_count",
    "ae_frequency_data",
    "severity_grades",
    "serious_ae_count",
)
COHORT_FIELDS = ("disease_indications", "age_range", "sex", "sample_size")
DOSAGE_FIELDS = (
    "dose_amount",
    "dose_unit",
    "route",
    "frequency",
    "is_combination",
    "dose_summary",
)
TOXICITY_FIELDS = (
    "primary_toxic_organ_system",
    "high_grade_toxicity_present",
    *LITERATURE_COLUMNS,
    "source_type",
    "pmid_or_doi",
)
DRUG_TRIAL_COLUMNS = (
    *ROW_KEY,
    *IDENTITY_FIELDS,
    *TRIAL_INFO_FIELDS,
    *EVENT_FIELDS,
    *COHORT_FIELDS,
    *DOSAGE_FIELDS,
    *TOXICITY_FIELDS,
    "condition_mesh_ids",
)


def attach(drugs: DataFrame, *study_tables: DataFrame) -> DataFrame:
    """Left join ``drugs`` to ``study_tables``, each of which must be unique on ``study_id``.

    The row count is preserved. The study tables are joined to each other first, so the drug rows
    are shuffled only once regardless of the number of tables.
    """
    return lookup(drugs, full_outer_join_all(study_tables, "study_id"), "study_id")


def drug_trials(drugs: DataFrame, *study_tables: DataFrame) -> DataFrame:
    """Run :func:`attach`, then add derived columns that also apply to rows with no study match."""
    trials_df = attach(drugs, *study_tables)
    derived_columns = {
        "nct_id": nct_id(col("study_id")),
        "study_source": registry_source(col("study_id")),
    }
    if "is_combination" in trials_df.columns:
        derived_columns["is_combination"] = coalesce("is_combination", lit(False))
    if "pmid_or_doi" in trials_df.columns:
        derived_columns["source_type"] = source_type(col("pmid_or_doi"))
    if "has_high_grade" in trials_df.columns:
        derived_columns["high_grade_toxicity_present"] = col("has_high_grade")
    placeholders = {
        name: lit(None).cast(dtype) for name, dtype in LITERATURE_COLUMNS.items()
    }
    return trials_df.withColumns(derived_columns | placeholders)


def with_serious_as_high_grade(trials_df: DataFrame) -> DataFrame:
    """Use serious adverse events as a proxy for high-grade toxicity when grades are unavailable."""
    has_serious_event = coalesce(col("serious_ae_count") > 0, lit(False))
    return trials_df.withColumn("high_grade_toxicity_present", has_serious_event)
