"""The staged build pipeline. Each stage persists its output so that a run can be resumed.

Stages 1 to 10 publish the gold table from registry data. Stages 2 and 4 to 7 write narrow,
identically bucketed tables with one row per study, and the wide drug-trial table is written only
once, in stage 8. Stages 11 to 13 publish a copy with missing values filled from the literature.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from toxledger.analytics.catalog import resolve_catalog_mechanisms
from toxledger.clinical import drugs, gold, studies
from toxledger.clinical.data import TrialData
from toxledger.clinical.events import study_events
from toxledger.clinical.gold import TARGET_DRUG_COUNT
from toxledger.clinical.lineage import trace_first_values
from toxledger.clinical.organs import find_primary_organs
from toxledger.clinical.trials import DRUG_TRIAL_COLUMNS, drug_trials
from toxledger.concurrency import BackgroundActions, run_concurrently
from toxledger.functions.studies import nct_id, registry_source
from toxledger.literature import fields, statements
from toxledger.operators.joins import bucketed_join_all, full_outer_join_all
from toxledger.plans import figures
from toxledger.plans.figures import LazyMetrics
from toxledger.plans.intake import save_profile
from toxledger.plans.literature import (
    LITERATURE_FIELDS_TABLE,
    get_drug_publications,
    get_tagged_sentences,
)
from toxledger.plans.publishing import (
    GOLD_TABLE,
    TOP_DRUGS_TABLE,
    publish_gold_table,
    save_rankings,
)
from toxledger.plans.stages import DRUG_TRIALS_TABLE
from toxledger.reporting import log
from toxledger.sources.buckets import Buckets
from toxledger.sources.fields import (
    BUILD_FIELDS,
    STUDY_FIELDS,
    FieldMapping,
    resolve_columns,
)
from toxledger.sources.tables import ORGAN_RULES_TABLE
from toxledger.sources.workspace import Workspace

FIELD_SOURCES_TABLE = "field_sources"
COMPLETED_TABLE = "completed_gold_table"
_STUDY_FACTS_TABLE = "study_facts"


@dataclass(frozen=True)
class Build:
    """The context passed to every stage. Stages otherwise share only the tables they write.

    If ``exact_profile`` is false, stage 1 shuffles no raw values and gives only ``approx_nunique``.
    """

    data: TrialData
    workspace: Workspace
    target_count: int = TARGET_DRUG_COUNT
    exact_profile: bool = True


Stages = Mapping[str, Callable[[Build], LazyMetrics | None]]


class StageError(RuntimeError):
    """Raised when a stage fails. Earlier outputs are saved, so a run can resume from ``stage``."""

    def __init__(self, stage: int, name: str, cause: Exception) -> None:
        super().__init__(
            f"Stage {stage} ({name}) failed; resume from stage {stage}. {cause}"
        )
        self.stage = stage


def _run_profile_stage(build: Build) -> LazyMetrics:
    data = build.data
    workspace = build.workspace
    tables = build.data.landed_tables()
    fields_by_table = {
        table: names for table, names in BUILD_FIELDS.items() if table in tables
    }
    mappings = {
        table: FieldMapping(data.stored(table), names)
        for table, names in fields_by_table.items()
    }
    workspace.report(
        "field_sources", {table: mapping.sources for table, mapping in mappings.items()}
    )
    for table, mapping in mappings.items():
        for field in (field for field in mapping.sources if field not in mapping):
            columns = ", ".join(data.stored(table).columns)
            log.warning(
                "No column of '%s' feeds '%s'. The table has: %s", table, field, columns
            )

    def profile_tables() -> DataFrame:
        profile_df = save_profile(data, tables, workspace, build.exact_profile)
        workspace.save(figures.field_sources(mappings, profile_df), FIELD_SOURCES_TABLE)
        return figures.get_table_sizes(profile_df)

    return profile_tables


def _run_flatten_stage(build: Build) -> LazyMetrics:
    """Build the study facts table, keeping only studies that list a drug, as later stages need."""
    data, listed_count = build.data, col("listed")
    studies_df = studies.get_first_records(
        resolve_columns(data.raw("studies"), STUDY_FIELDS)
    )
    study_dfs = [studies_df, data.conditions, data.interventions, data.publications]
    facts_df, get_metrics = figures.observe_metrics(
        full_outer_join_all(
            [*study_dfs, drugs.count_drug_rows_by_study(data.raw("drugs"))], "study_id"
        ),
        rows=F.sum(listed_count),
        raw_names=F.sum("raw_names"),
        studies=count(when(listed_count > 0, col("study_id"))),
        linked_rows=F.sum(when(isnotnull("pmid_or_doi"), listed_count)),
    )
    buckets = Buckets.for_input(data.spark, "study_id", data.size(*BUILD_FIELDS))
    build.workspace.save(
        facts_df.where(listed_count > 0).drop("listed", "raw_names"),
        _STUDY_FACTS_TABLE,
        buckets,
    )
    return get_metrics


def _run_drug_identity_stage(build: Build) -> LazyMetrics:
    has_name = isnotnull("drug_name_clean")
    drugs_df, get_metrics = figures.observe_metrics(
        drugs.standardize_drugs(build.data.raw("drugs")),
        rows=count_if(has_name),
        dropped_rows=count_if(~has_name),
        **{flag: count_if(has_name & col(flag)) for flag in drugs.APPROVAL_FLAGS},
    )
    saved_df = build.workspace.save(drugs.filter_named_drugs(drugs_df), "drug_identity")
    distinct_name_count = count_distinct("drug_name_clean")
    return lambda: get_metrics().union(
        figures.compute_totals(saved_df, clean_names=distinct_name_count)
    )


def _run_trial_info_stage(build: Build) -> LazyMetrics:
    facts_df = build.workspace.load(_STUDY_FACTS_TABLE)
    study_id = col("study_id")
    trial_info_df = facts_df.select(
        study_id, "drug_rows", *studies.trial_info(facts_df)
    )
    aggregates = figures.drug_rows(
        *studies.TRIAL_INFO_COLUMNS, nct_id=nct_id(study_id).isNotNull()
    )
    saved_df, get_metrics = _save_study_table(
        build, trial_info_df, "study_trial_info", aggregates
    )
    dimensions = {
        "registry_rows": registry_source(study_id),
        "phase_rows": col("trial_phase"),
    }
    df_and_weight = saved_df.where("drug_rows > 0"), col("drug_rows")
    return lambda: get_metrics().union(
        figures.count_by_value(*df_and_weight, **dimensions)
    )


def _run_adverse_events_stage(build: Build) -> LazyMetrics:
    weights_df = build.workspace.load_bucketed(_STUDY_FACTS_TABLE).select(
        "study_id", "drug_rows"
    )
    events_df = weights_df.join(study_events(build.data.events), "study_id", "left")
    aggregates = figures.drug_rows("adverse_event_names")
    return _save_study_table(build, events_df, "study_events", aggregates)[1]


def _run_cohort_stage(build: Build) -> LazyMetrics:
    facts_df = build.workspace.load(_STUDY_FACTS_TABLE)
    cohorts_df = facts_df.select(
        "study_id", "drug_rows", "disease_indications", *studies.cohort(facts_df)
    )
    aggregates = figures.drug_rows(*studies.COHORT_COLUMNS)
    saved_df, get_metrics = _save_study_table(
        build, cohorts_df, "study_cohorts", aggregates
    )
    return lambda: get_metrics().union(figures.median(saved_df, "sample_size"))


def _run_dosage_stage(build: Build) -> LazyMetrics:
    dosage_df = studies.study_dosage(
        build.workspace.load(_STUDY_FACTS_TABLE), "drug_rows"
    )
    aggregates = figures.drug_rows(
        "dose_amount", "route", "frequency", "is_combination"
    )
    return _save_study_table(build, dosage_df, "study_dosage", aggregates)[1]


def _save_study_table(
    build: Build, df: DataFrame, name: str, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, LazyMetrics]:
    df, get_metrics = figures.observe_metrics(df, **aggregates)
    return (
        build.workspace.save(df, name, build.workspace.buckets(_STUDY_FACTS_TABLE)),
        get_metrics,
    )


def join_study_tables(build: Build) -> DataFrame:
    """Join the per-study tables from stages 2 to 7. Identical bucketing avoids a shuffle."""
    load = build.workspace.load_bucketed
    events_df = load("study_events")
    study_dfs = [
        load(_STUDY_FACTS_TABLE).select(
            "study_id", "condition_mesh_ids", "pmid_or_doi"
        ),
        *map(load, ("study_trial_info", "study_cohorts", "study_dosage")),
        events_df,
        find_primary_organs(events_df, build.data.organ_rules),
    ]
    return bucketed_join_all([df.drop("drug_rows") for df in study_dfs], "study_id")


def _run_toxicity_stage(build: Build) -> LazyMetrics:
    trials_df = drug_trials(
        build.workspace.load("drug_identity"), join_study_tables(build)
    )
    trials_df, get_metrics = figures.observe_metrics(
        trials_df.select(*DRUG_TRIAL_COLUMNS), **figures.row_count_aggregates()
    )
    saved_df = build.workspace.save(trials_df, DRUG_TRIALS_TABLE)
    source_type = col("source_type")
    return lambda: get_metrics().union(
        figures.count_by_value(saved_df, lit(1), source_rows=source_type)
    )


def _run_rollup_stage(build: Build) -> LazyMetrics:
    trials_df = build.workspace.load(DRUG_TRIALS_TABLE)
    all_drugs_df = save_rankings(trials_df, build.workspace, build.target_count)
    return lambda: figures.compute_totals(
        all_drugs_df, **figures.row_count_aggregates()
    )


def _run_export_stage(build: Build) -> LazyMetrics:
    publish_gold_table(build.workspace.load(TOP_DRUGS_TABLE), build.workspace)
    return lambda: figures.compute_totals(
        build.workspace.load(GOLD_TABLE), **figures.row_count_aggregates()
    )


def _run_publication_links_stage(build: Build) -> LazyMetrics:
    links_df = get_drug_publications(build.workspace.load(GOLD_TABLE), build.data)
    links_df, get_metrics = figures.observe_metrics(
        links_df, **figures.row_count_aggregates()
    )
    saved_df = build.workspace.save(links_df, "gold_publication_links")
    build.workspace.save_csv(saved_df, "gold_publication_links")
    return get_metrics


def _run_literature_stage(build: Build) -> LazyMetrics:
    data = build.data
    load = build.workspace.load
    save = build.workspace.save
    gold_df = load(GOLD_TABLE)
    links_df = load("gold_publication_links")
    sentences_df = save(
        get_tagged_sentences(data).where("is_linked"), "linked_sentences"
    )
    findings_df = statements.findings(sentences_df)
    fields_df = fields.literature_fields(
        gold_df, links_df, data.publication_texts, findings_df
    )

    def save_graded_events() -> None:
        drug_studies_df = drugs.select_drug_study_pairs(data.drugs)
        save(
            statements.extract_graded_events(
                sentences_df, drug_studies_df, data.events
            ),
            "literature_events",
        )

    saved_df, _ = run_concurrently(
        data.spark, lambda: save(fields_df, LITERATURE_FIELDS_TABLE), save_graded_events
    )
    return lambda: figures.count_by_value(
        saved_df, lit(1), evidence_rows=col("evidence")
    )


def _run_completion_stage(build: Build) -> LazyMetrics:
    load = build.workspace.load
    gold_df = load(GOLD_TABLE)
    source_dfs = [
        load(LITERATURE_FIELDS_TABLE),
        fields.extract_descriptions(load("linked_sentences")),
        fields.build_grade_histograms(load("literature_events")),
    ]
    if build.data.has("drug_moa"):
        source_dfs.append(
            resolve_catalog_mechanisms(gold_df, build.data.raw("drug_moa"))
        )
    completed_df = fields.fill_nulls_from_sources(gold_df, *source_dfs)
    order = gold.rank_order(completed_df)
    saved_df = build.workspace.save(completed_df.orderBy(*order), COMPLETED_TABLE)
    build.workspace.save_csv(saved_df.orderBy(*order), COMPLETED_TABLE)
    aggregates = figures.row_count_aggregates(
        "drug_moa_id", "drug_description", "has_dlt", "mtd_value"
    )
    return lambda: figures.compute_totals(saved_df, **aggregates)


# Stages in execution order, numbered from 1.
STAGES: Stages = {
    "profile": _run_profile_stage,
    "flatten": _run_flatten_stage,
    "drug_identity": _run_drug_identity_stage,
    "trial_info": _run_trial_info_stage,
    "adverse_events": _run_adverse_events_stage,
    "cohort": _run_cohort_stage,
    "dosage": _run_dosage_stage,
    "toxicity": _run_toxicity_stage,
    "rollup": _run_rollup_stage,
    "export": _run_export_stage,
    "publication_links": _run_publication_links_stage,
    "literature": _run_literature_stage,
    "completion": _run_completion_stage,
}
_PUBLISHING_STAGES = ("export", "completion")


def stage_number(stage: int | str) -> int:
    """Resolve a stage name or number to its 1-based stage number."""
    for number, name in enumerate(STAGES, start=1):
        if str(stage) in (name, str(number)):
            return number
    raise ValueError(
        f"There is no stage '{stage}'. The stages are: {', '.join(STAGES)}"
    )


def run_stages(
    build: Build,
    first: int | str = "profile",
    last: int | str = "export",
    stages: Stages = STAGES,
) -> None:
    """Run the stages from ``first`` to ``last``, stopping at the first failure.

    A stage's metrics are computed in the background while the next stage runs. Publishing stages
    wait until all earlier metrics are saved.
    """

    def save_stage_metrics(number: int, name: str, get_metrics: LazyMetrics) -> None:
        with _wrap_stage_errors(number, name):
            figures.save_metrics(get_metrics(), number, build.workspace)

    selected_stages = range(stage_number(first), stage_number(last) + 1)
    if selected_stages.start == 1 and len(selected_stages) > 1:
        # Stage 1 alone accepts any directory. A longer run should fail fast on a missing table.
        with _wrap_stage_errors(1, "profile"):
            build.data.open(ORGAN_RULES_TABLE, *BUILD_FIELDS)
    with BackgroundActions(build.workspace.spark) as metrics_jobs:
        for number, (name, run_stage) in enumerate(stages.items(), start=1):
            if number not in selected_stages:
                continue
            metrics_jobs.raise_failure(wait=name in _PUBLISHING_STAGES)
            start_time = time.monotonic()
            with _wrap_stage_errors(number, name):
                if get_metrics := run_stage(build):
                    metrics_jobs.start(save_stage_metrics, number, name, get_metrics)
            log.info(
                "stage %d (%s) took %.1f s", number, name, time.monotonic() - start_time
            )


@contextmanager
def _wrap_stage_errors(number: int, name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageError(number, name, error) from error


def build_gold_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_count: int = TARGET_DRUG_COUNT,
    start: int | str = "profile",
    exact_profile: bool = True,
) -> DataFrame:
    """Build and publish the gold safety table of the best-documented drugs from raw tables.

    To resume an interrupted build, pass its ``work_dir`` and the stage to ``start`` from.
    """
    workspace = Workspace(spark, work_dir)
    run_stages(
        Build(TrialData(spark, data_dir), workspace, target_count, exact_profile), start
    )
    return workspace.load(GOLD_TABLE)


def build_run_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and publish the gold table, and return the metrics saved by its ten stages."""
    workspace = Workspace(spark, work_dir)
    build_gold_table(spark, data_dir, workspace.folder)
    return figures.load_metrics(workspace, range(1, stage_number("export") + 1))


def complete_gold_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a copy of the gold table with nulls filled from publications and drug mechanisms.

    The gold table in ``work_dir`` is left unchanged, and is built first if it does not exist.
    """
    build = Build(TrialData(spark, data_dir), Workspace(spark, work_dir))
    first_stage = "publication_links" if build.workspace.has(GOLD_TABLE) else "profile"
    run_stages(build, first_stage, last="completion")
    return build.workspace.load(COMPLETED_TABLE)


def trace_gold_values(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Trace the lineage of gold values taken from a single trial row, and report conflicts.

    The lineage is saved as a separate table. It uses the build in ``work_dir``, or runs a new one.
    """
    workspace = Workspace(spark, work_dir)
    if not (workspace.has(GOLD_TABLE) and workspace.has(DRUG_TRIALS_TABLE)):
        run_stages(Build(TrialData(spark, data_dir), workspace))
    lineage_df = trace_first_values(
        workspace.load(GOLD_TABLE), workspace.load(DRUG_TRIALS_TABLE)
    )
    return workspace.save(lineage_df, "gold_value_trace")


def rerun_ranking(
    spark: SparkSession, work_dir: str, target_count: int = TARGET_DRUG_COUNT
) -> DataFrame:
    """Re-rank the saved drug-trial table, overwrite the top drugs table and return its ranks.

    The rerun reads no raw tables and exports nothing.
    """
    build = Build(TrialData(spark, work_dir), Workspace(spark, work_dir), target_count)
    run_stages(build, first="rollup", last="rollup")
    ranks_df = gold.get_top_ranks(
        gold.with_completeness_score(build.workspace.load(TOP_DRUGS_TABLE)),
        target_count,
    )
    return ranks_df.select("drug_name", "drug_rank", "completeness_score", "num_trials")
