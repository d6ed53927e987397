"""Incrementally update stored tables from new study records and adverse event reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from toxledger.clinical.events import SUMMARY_INPUT_COLUMNS, study_events
from toxledger.clinical.organs import OrganRules, with_primary_organ
from toxledger.clinical.rollup import DRUG, SAFETY_COLUMNS, materialize_and_roll_up
from toxledger.clinical.trials import ROW_KEY, attach, drug_trials
from toxledger.operators.joins import lookup
from toxledger.operators.periods import build_validity_periods
from toxledger.operators.rows import drop_null_rows
from toxledger.sources.scratch import materialize
from toxledger.sources.versioned import UpsertTable
from toxledger.sources.workspace import Workspace


def merge_studies(table: UpsertTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming studies that are missing from ``table`` or have a newer ``posted_at``.

    Returns the merged table with the ``merge_action`` taken for each study. The action is not
    persisted, so the merge is idempotent.
    """
    existing_df = table.read().select("study_id", struct("posted_at").alias("stored"))
    # Compare as structs so that a null timestamp sorts first and is treated as the oldest.
    is_newer = struct("posted_at") > col("stored")
    action = when(col("stored").isNull(), "inserted").when(is_newer, "updated")
    classified_df = incoming_df.join(existing_df, "study_id", "left").withColumn(
        "merge_action", action
    )
    changes_df = materialize(
        drop_null_rows(classified_df, "merge_action").drop("stored")
    )

    table.upsert(changes_df.drop("merge_action"))
    actions_df = changes_df.select("study_id", "merge_action")
    return (
        table.read()
        .join(actions_df, "study_id", "left")
        .fillna({"merge_action": "kept"})
    )


def status_history(records_df: DataFrame) -> DataFrame:
    """Build each study's status validity periods, breaking timestamp ties by highest ``row_no``."""
    grouped = drop_null_rows(records_df, "study_id", "posted_at").groupBy(
        "study_id", "posted_at"
    )
    versions_df = grouped.agg(
        max_by("current_status", "row_no").alias("current_status")
    )
    return build_validity_periods(
        versions_df, "study_id", "posted_at", "current_status"
    )


class DrugSafetyStore:
    """Persisted per-drug safety columns, plus the state needed to refresh them incrementally."""

    _DRUG_ROWS = "drug_rows"
    _EVENT_MARKS = "event_marks"

    def __init__(self, workspace: Workspace, rules: OrganRules) -> None:
        self._workspace = workspace
        self._rules = rules
        self._studies = UpsertTable(
            workspace.spark, workspace.path("study_safety"), ["study_id"]
        )
        self._drugs = UpsertTable(
            workspace.spark, workspace.path("drug_safety"), ["drug_name"]
        )

    def exists(self) -> bool:
        """Return whether a build has completed."""
        return self._workspace.has(self._EVENT_MARKS)

    def read(self) -> DataFrame:
        """Return a snapshot of the drugs still in the source, unaffected by later refreshes."""
        active_drugs_df = self._workspace.load(self._DRUG_ROWS).select(
            col(DRUG).alias("drug_name")
        )
        return self._drugs.read().join(
            materialize(active_drugs_df.distinct()), "drug_name", "left_semi"
        )

    def build(
        self, drugs_df: DataFrame, publications_df: DataFrame, events_df: DataFrame
    ) -> None:
        """Run a full load, computing and storing every study and drug."""
        drug_rows_df = materialize(attach(drugs_df.select(*ROW_KEY), publications_df))
        self._store(
            with_primary_organ(study_events(events_df), self._rules), drug_rows_df
        )
        self._remember(drug_rows_df, _compute_event_fingerprints(events_df))

    def refresh(
        self,
        drugs_df: DataFrame,
        publications_df: DataFrame,
        events_df: DataFrame,
        batch_df: DataFrame,
    ) -> DataFrame:
        """Sync the store with the given full tables and return the names of the recomputed drugs.

        A drug is recomputed if its rows or publications changed, or if one of its studies appears
        in ``batch_df`` or had an event row added or removed. Stored values are overwritten rather
        than accumulated, so a batch can safely be replayed, for example after a failure.
        """
        drug_rows_df = materialize(attach(drugs_df.select(*ROW_KEY), publications_df))
        fingerprints_df = materialize(_compute_event_fingerprints(events_df))
        changed_ids_df = _symmetric_difference(
            fingerprints_df, self._workspace.load(self._EVENT_MARKS)
        ).select("study_id")
        study_ids_df = materialize(
            drop_null_rows(batch_df.select("study_id")).union(changed_ids_df).distinct()
        )
        changed_rows_df = _symmetric_difference(
            drug_rows_df, self._workspace.load(self._DRUG_ROWS)
        )
        affected_rows_df = lookup(
            drug_rows_df, study_ids_df, "study_id", how="left_semi"
        ).union(changed_rows_df)
        drug_names_df = materialize(affected_rows_df.select(DRUG).distinct())

        inputs_df = events_df.select(*SUMMARY_INPUT_COLUMNS)
        affected_events_df = materialize(
            lookup(inputs_df, study_ids_df, "study_id", how="left_semi")
        )
        summaries_df = with_primary_organ(study_events(affected_events_df), self._rules)
        rollup_input_df = lookup(drug_rows_df, drug_names_df, DRUG, how="left_semi")
        self._store(
            study_ids_df.join(summaries_df, "study_id", "left"), rollup_input_df
        )
        self._remember(drug_rows_df, fingerprints_df)
        return drug_names_df.withColumnRenamed(DRUG, "drug_name")

    def _store(self, summaries_df: DataFrame, drug_rows_df: DataFrame) -> None:
        self._studies.upsert(summaries_df)
        trials_df = drug_trials(drug_rows_df, self._studies.read())
        self._drugs.upsert(materialize_and_roll_up(trials_df, SAFETY_COLUMNS))

    def _remember(self, drug_rows_df: DataFrame, fingerprints_df: DataFrame) -> None:
        """Save the change detection state. Call last so a retry detects a failed run's changes."""
        self._workspace.save(drug_rows_df, self._DRUG_ROWS)
        self._workspace.save(fingerprints_df, self._EVENT_MARKS)


def _compute_event_fingerprints(events_df: DataFrame) -> DataFrame:
    """Compute a row count and ``row_no`` checksum per study to detect added or removed events."""
    by_study = drop_null_rows(events_df, "study_id").groupBy("study_id")
    return by_study.agg(
        count("*").alias("rows"), bit_xor(xxhash64("row_no")).alias("mark")
    )


def _symmetric_difference(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs, shuffling each only once."""
    signed_df = current_df.withColumn("_sign", lit(1)).union(
        previous_df.withColumn("_sign", lit(-1))
    )
    net_counts_df = signed_df.groupBy(*current_df.columns).agg(
        F.sum("_sign").alias("_balance")
    )
    return net_counts_df.where("_balance != 0").drop("_balance")
