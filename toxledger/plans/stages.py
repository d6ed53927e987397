"""Standalone jobs for stages 2 to 8. Each saves its drug-trial columns and reports metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull

from toxledger.clinical import trials
from toxledger.clinical.data import TrialData
from toxledger.clinical.drugs import APPROVAL_FLAGS
from toxledger.clinical.events import (
    compute_severity_indicators,
    collect_event_names,
    study_events,
)
from toxledger.clinical.organs import find_primary_organs, with_primary_organ
from toxledger.clinical.studies import (
    COHORT_COLUMNS,
    TRIAL_INFO_COLUMNS,
    get_first_records,
)
from toxledger.clinical.trials import DRUG_TRIAL_COLUMNS, ROW_KEY, attach, drug_trials
from toxledger.concurrency import run_concurrently
from toxledger.functions.numbers import percent
from toxledger.functions.vocabulary import PHASE_ORDER
from toxledger.operators.ranking import compute_exact_summary
from toxledger.operators.rows import union_all, drop_null_rows
from toxledger.sources.fields import DRUG_FIELDS, FieldMapping, select_existing_columns
from toxledger.sources.workspace import Workspace

DRUG_TRIALS_TABLE = "drug_trials"

# Registry columns passed through to the wide table when present in the export.
PASSTHROUGH_STUDY_COLUMNS = (
    "phase",
    "status",
    "start_year",
    "enrollment",
    "title",
    "brief_summary",
    "study_type",
    "sponsor_type",
    "minimum_age",
    "maximum_age",
    "gender",
    "overall_status",
    "recruitment_status",
)

_MAX_REPORTED_DOSE_PARSES = 5


def _collect_metrics(table: DataFrame, **aggregates: Column) -> dict:
    """Compute the row count and the given aggregates in a single pass."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return table.agg(F.count("*").alias("rows"), *agg_exprs).first().asDict()


def _fill_rate_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    return {f"{name}_pct": percent(F.count(name), F.count("*")) for name in columns}


def flatten_drug_trials(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage 2: join raw drug rows to their study's record, indications, arms and publication.

    No cleaning is applied yet, so use this table to trace a value back to its source. The saved
    table has all columns of ``drugs``; the returned DataFrame has only its keys and the drug name,
    plus the study columns.
    """
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    drugs = data.raw("drugs")
    drugs = drugs.withColumn("drug_name", FieldMapping(drugs, DRUG_FIELDS)["drug_name"])
    passthrough_columns = [
        name for name in PASSTHROUGH_STUDY_COLUMNS if name not in drugs.columns
    ]
    studies = select_existing_columns(
        get_first_records(data.raw("studies")), ["study_id", *passthrough_columns]
    )
    joined_df = attach(
        drugs, studies, data.conditions, data.interventions, data.publications
    )

    saved_df = workspace.save(joined_df, "joined_drug_trials")
    metrics = _collect_metrics(
        saved_df,
        distinct_drugs=count_distinct("drug_name"),
        distinct_studies=count_distinct("study_id"),
        rows_with_publication=F.count("pmid_or_doi"),
    )
    workspace.report("flatten", metrics)
    study_columns = [name for name in saved_df.columns if name not in drugs.columns]
    return saved_df.select("row_no", "study_id", "drug_name", *study_columns)


def clean_drug_identity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage 3: normalize drug names, IDs and approval flags, and drop placebo and unnamed rows."""
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    saved_df = workspace.save(data.drugs, "drug_identity")
    approval_counts = {flag: count_if(flag) for flag in APPROVAL_FLAGS}
    metrics = _collect_metrics(
        saved_df, distinct_names=count_distinct("drug_name_clean"), **approval_counts
    )
    metrics["dropped_rows"] = data.stored("drugs").count() - metrics["rows"]
    workspace.report("drug_identity", metrics)
    return saved_df


def clean_trial_info(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage 4: add the registry, NCT number, and normalized phase and status to each drug row."""
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    trials_df = drug_trials(
        data.drugs, data.studies.select("study_id", *TRIAL_INFO_COLUMNS)
    )
    saved_df = workspace.save(
        trials_df.select(*ROW_KEY, *trials.TRIAL_INFO_FIELDS), "trial_info"
    )

    unmapped_count = count_if(~col("trial_phase").isin(*PHASE_ORDER))
    registry_counts = (
        saved_df.groupBy("study_source").agg(F.count("*"), unmapped_count).collect()
    )
    metrics = {
        "rows_per_registry": {
            registry: count for registry, count, _ in sorted(registry_counts)
        },
        "unmapped_phases": sum(count for _, _, count in registry_counts),
    }
    workspace.report("trial_info", metrics)
    return saved_df


def attach_adverse_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage 5: join each drug row to its study's adverse event summary, covering all arms."""
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    trials_df = attach(data.drugs, study_events(data.events))
    saved_df = workspace.save(
        trials_df.select(*ROW_KEY, *trials.EVENT_FIELDS, "has_high_grade"),
        "trial_events",
    )
    fill_rate = percent(F.count("ae_count"), F.count("*"))
    workspace.report(
        "adverse_events", _collect_metrics(saved_df, rows_with_events_pct=fill_rate)
    )
    return saved_df


def clean_patient_cohort(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage 6: join each drug row to its study's indications, age range, sex and sample size."""
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    trials_df = attach(
        data.drugs, data.studies.select("study_id", *COHORT_COLUMNS), data.conditions
    )
    saved_df = workspace.save(
        trials_df.select(*ROW_KEY, *trials.COHORT_FIELDS), "trial_cohorts"
    )
    metrics = _collect_metrics(
        saved_df, **{name: F.count(name) for name in trials.COHORT_FIELDS}
    )
    metrics["median_sample_size"] = compute_exact_summary(
        saved_df, [], "sample_size"
    ).first()["median"]
    workspace.report("cohort", metrics)
    return saved_df


def clean_dosage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage 7: join each drug row to its study's dose, route, schedule and combination flag."""
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    trials_df = drug_trials(data.drugs, data.dosage)
    saved_df = workspace.save(
        trials_df.select(*ROW_KEY, *trials.DOSAGE_FIELDS), "trial_dosage"
    )

    metrics = _collect_metrics(
        saved_df,
        **_fill_rate_aggregates(["dose_amount", "dose_unit", "route", "frequency"]),
    )
    parsed_df = drop_null_rows(saved_df, "dose_amount").select(*ROW_KEY, "dose_summary")
    examples = parsed_df.orderBy("row_no").take(_MAX_REPORTED_DOSE_PARSES)
    workspace.report(
        "dosage", metrics | {"first_parsed_rows": [row.asDict() for row in examples]}
    )
    return saved_df


def with_toxicity(drugs: DataFrame, data: TrialData) -> DataFrame:
    """Add the nine toxicity and source columns to ``drugs``, joining on ``study_id``."""
    organs = find_primary_organs(collect_event_names(data.events), data.organ_rules)
    return drug_trials(
        drugs, organs, compute_severity_indicators(data.events), data.publications
    )


def derive_toxicity_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage 8: derive each drug row's primary organ system, high-grade flag and evidence source."""
    data = TrialData(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    trials_df = with_toxicity(data.drugs, data)
    saved_df = workspace.save(
        trials_df.select(*ROW_KEY, *trials.TOXICITY_FIELDS), "trial_toxicity"
    )
    workspace.report(
        "toxicity",
        _collect_metrics(saved_df, **_fill_rate_aggregates(trials.TOXICITY_FIELDS)),
    )
    return saved_df


def build_drug_trials(data: TrialData) -> DataFrame:
    """Build the full drug-trial table directly from the raw tables."""
    # Opening tables and building their plans mostly blocks on the JVM, so do it concurrently.
    drugs, studies, *study_dfs, events, organ_rules = run_concurrently(
        data.spark,
        lambda: data.drugs,
        lambda: data.studies.select("study_id", *TRIAL_INFO_COLUMNS, *COHORT_COLUMNS),
        lambda: data.conditions,
        lambda: data.dosage,
        lambda: data.publications,
        lambda: study_events(data.events),
        lambda: data.organ_rules,
    )
    # Every input is already partitioned by study_id, so these joins need no extra shuffle.
    study_attributes = drop_null_rows(data.raw("drugs").select("study_id")).distinct()
    for study_df in (studies, *study_dfs, with_primary_organ(events, organ_rules)):
        study_attributes = study_attributes.join(
            study_df.hint("merge"), "study_id", "left"
        )
    # The registry records are the only input with a row for a null study_id.
    study_attributes = union_all([study_attributes, studies.where(isnull("study_id"))])
    return drug_trials(drugs, study_attributes).select(*DRUG_TRIAL_COLUMNS)


def enrich_drug_trials(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run stages 2 to 8 as one plan and save the drug-trial table used by all drug-level jobs."""
    trials_df = build_drug_trials(TrialData(spark, data_dir))
    return Workspace(spark, work_dir).save(trials_df, DRUG_TRIALS_TABLE)
