"""Jobs that track data changes: upserts, incremental refreshes, release diffs and history."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from toxledger.clinical import gold, rollup
from toxledger.clinical.data import TrialData
from toxledger.clinical.events import study_events
from toxledger.clinical.organs import with_primary_organ
from toxledger.clinical.studies import get_latest_records
from toxledger.clinical.trials import attach, drug_trials
from toxledger.clinical.updates import DrugSafetyStore, merge_studies, status_history
from toxledger.concurrency import run_concurrently
from toxledger.operators.joins import lookup
from toxledger.operators.sieves import apply_bloom_filter
from toxledger.sources.scratch import materialize
from toxledger.sources.versioned import UpsertTable
from toxledger.sources.workspace import Workspace

# Default cutoff: events reported at or after this timestamp are treated as new.
LAST_RELEASE = datetime(2025, 7, 1, tzinfo=UTC)


def _is_reported_since(cutoff: datetime) -> Column:
    """Return whether an event was reported at or after ``cutoff``; false for a null timestamp."""
    return coalesce(col("reported_at") >= lit(cutoff), lit(False))


def merge_second_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the second export's studies into the current studies table, keeping the newer record.

    If the table is not in ``work_dir`` yet, initialize it with the main export's latest records.
    """

    def get_current_studies(export: TrialData) -> DataFrame:
        value_columns = ("trial_phase", "current_status", "sample_size", "posted_at")
        records = export.study_records.select("study_id", "row_no", *value_columns)
        return get_latest_records(records).drop("row_no")

    data = TrialData(spark, data_dir)
    table = UpsertTable(
        spark, Workspace(spark, work_dir).path("current_studies"), ["study_id"]
    )
    if not table.exists():
        table.upsert(get_current_studies(data))
    return merge_studies(table, get_current_studies(data.second_export))


def refresh_drug_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: datetime = LAST_RELEASE,
) -> DataFrame:
    """Incrementally refresh the drug safety table with events reported at or after ``since``.

    Only affected drugs are recomputed. If the table is not in ``work_dir`` yet, it is first built
    from the earlier events. Later runs also pick up new studies, drugs and publications.
    """
    data = TrialData(spark, data_dir)
    store = DrugSafetyStore(Workspace(spark, work_dir), data.organ_rules)
    if not store.exists():
        store.build(
            data.drugs, data.publications, data.events.where(~_is_reported_since(since))
        )
    new_events = data.events.where(_is_reported_since(since))
    refreshed_drugs = store.refresh(
        data.drugs, data.publications, data.events, new_events
    )
    refresh_flags = refreshed_drugs.withColumn("refreshed", lit(True))
    return (
        store.read()
        .join(refresh_flags, "drug_name", "left")
        .fillna({"refreshed": False})
    )


def gold_release_diff(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_RELEASE,
    target_count: int = gold.TARGET_DRUG_COUNT,
) -> DataFrame:
    """Return the gold table drugs added, removed or changed by events from ``since`` onward."""
    data = TrialData(spark, data_dir)
    is_new = _is_reported_since(since)
    organ_rules = data.organ_rules

    def summarize_events(events: DataFrame) -> DataFrame:
        return materialize(with_primary_organ(study_events(events), organ_rules))

    # Only the event columns can differ, and only for studies with new reports. The other columns
    # are needed only for ranking.
    affected_studies = materialize(
        data.events.where(is_new).select("study_id").distinct()
    )
    prior_events = data.events.where(~is_new).join(
        affected_studies, "study_id", "left_semi"
    )
    trials_df = drug_trials(data.drugs, data.studies, data.conditions, data.dosage)
    trial_inputs, new_summaries, prior_summaries = run_concurrently(
        spark,
        lambda: materialize(gold.select_scoring_inputs(trials_df)),
        lambda: summarize_events(data.events),
        lambda: summarize_events(prior_events),
    )
    old_summaries = new_summaries.join(
        affected_studies, "study_id", "left_anti"
    ).unionByName(prior_summaries)

    # Score both releases in a single pass over the drug rows.
    old_column_names = {
        name: f"old_{name}"
        for name in gold.SCORED_COLUMNS
        if name in rollup.EVENT_COLUMNS
    }
    event_inputs = gold.select_scoring_inputs(
        new_summaries
    ), gold.select_scoring_inputs(old_summaries).withColumnsRenamed(old_column_names)
    new_inputs = materialize(
        gold.aggregate_scoring_inputs(
            attach(trial_inputs, *event_inputs), *old_column_names.values()
        )
    )
    old_inputs = new_inputs.withColumns(
        {name: col(old_name) for name, old_name in old_column_names.items()}
    )

    def build_release(summaries: DataFrame, scoring_inputs: DataFrame) -> DataFrame:
        ranks = gold.get_top_ranks(
            gold.with_completeness_score(scoring_inputs), target_count
        )
        ranks = materialize(ranks.select("drug_name", "drug_rank"))
        ranked_trials = trial_inputs.join(
            ranks, col(rollup.DRUG) == col("drug_name"), "left_semi"
        )
        # Rows whose study has no events do not contribute to the event columns.
        trial_events = lookup(
            apply_bloom_filter(ranked_trials, summaries.select("study_id")),
            summaries,
            "study_id",
        )
        trial_events = trial_events.withColumnRenamed(
            "has_high_grade", "high_grade_toxicity_present"
        )
        drugs = rollup.materialize_and_roll_up(trial_events, rollup.EVENT_COLUMNS)
        return ranks.join(drugs, "drug_name", "left")

    releases = run_concurrently(
        spark,
        lambda: build_release(old_summaries, old_inputs),
        lambda: build_release(new_summaries, new_inputs),
    )
    return gold.diff_releases(*releases)


def study_status_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and save each study's status history from its successive registry records."""
    history = status_history(TrialData(spark, data_dir).study_records)
    return Workspace(spark, work_dir).save(history, "status_history")
