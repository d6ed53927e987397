"""Jobs that read the second export, whose schema uses different column names and types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from toxledger.clinical.data import TrialData
from toxledger.clinical.events import (
    CLEAN_EVENT_COLUMNS,
    compute_severity_indicators,
    summarize_exports,
)
from toxledger.clinical.quality import audit_field_mapping
from toxledger.clinical.studies import COHORT_COLUMNS, TRIAL_INFO_COLUMNS
from toxledger.clinical.trials import ROW_KEY, drug_trials, with_serious_as_high_grade
from toxledger.operators.rows import union_all
from toxledger.reporting import report
from toxledger.sources.fields import EVENT_FIELDS, TABLE_FIELDS, FieldMapping


def _load_and_report_field_mapping(
    spark: SparkSession, data_dir: str, table: str
) -> TrialData:
    """Load the second export and report the source column for each field of ``table``."""
    export = TrialData(spark, data_dir).second_export
    report(
        f"source columns of {table}",
        FieldMapping(export.stored(table), TABLE_FIELDS[table]).sources,
    )
    return export


def resolve_event_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second export's adverse events, cleaned and mapped to the standard schema."""
    return _load_and_report_field_mapping(
        spark, data_dir, "adverse_events"
    ).events.select(*CLEAN_EVENT_COLUMNS)


def resolve_drug_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second export's drug rows, cleaned and mapped to the standard schema."""
    return _load_and_report_field_mapping(spark, data_dir, "drugs").drugs


def resolve_study_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard trial and cohort fields for every study record in the second export."""
    records = _load_and_report_field_mapping(spark, data_dir, "studies").study_records
    return records.select("row_no", "study_id", *TRIAL_INFO_COLUMNS, *COHORT_COLUMNS)


def field_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's source column in the second export and what the mapping leaves unused."""
    export = TrialData(spark, data_dir).second_export

    def audit_table(table: str) -> DataFrame:
        audit = audit_field_mapping(export.stored(table), TABLE_FIELDS[table])
        return audit.select(lit(table).alias("table_name"), "*")

    return union_all(map(audit_table, ("studies", "drugs", "adverse_events")))


def combine_event_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each study's adverse events across both exports, with the main export first."""
    data = TrialData(spark, data_dir)
    return summarize_exports(data.events, data.second_export.events)


def high_grade_from_serious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-grade toxicity flag for the second export's drug rows.

    If the export has no grade column, serious events are used as a proxy for high-grade events.
    This fallback never applies to individual ungraded studies in an export that has grades.
    """
    export = TrialData(spark, data_dir).second_export
    trials = drug_trials(export.drugs, compute_severity_indicators(export.events))
    if "severity" not in FieldMapping(export.stored("adverse_events"), EVENT_FIELDS):
        trials = with_serious_as_high_grade(trials)
    return trials.select(*ROW_KEY, "serious_ae_count", "high_grade_toxicity_present")
