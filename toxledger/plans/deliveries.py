"""Jobs that ingest nested registry records and detect changes between deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from toxledger.clinical.data import TrialData
from toxledger.concurrency import run_concurrently
from toxledger.operators.profiling import compare_summaries
from toxledger.operators.rows import union_all
from toxledger.plans.build import Build, run_stages
from toxledger.plans.intake import load_profile_summary
from toxledger.sources.records import ingest_records
from toxledger.sources.workspace import Workspace

# Human-readable label column for each table extracted from a registry record.
_TEXT_COLUMN_BY_TABLE = {
    "studies": "title",
    "drugs": "drug_name",
    "conditions": "condition_name",
    "disposition": "intervention_name",
}


def ingest_registry_records(
    spark: SparkSession, records_path: str, raw_dir: str | None = None
) -> DataFrame:
    """Ingest nested JSON study records into four raw tables, then read back and list their rows."""
    raw_workspace = Workspace(spark, raw_dir)
    ingest_records(records_path, raw_workspace)
    table_dfs = (
        raw_workspace.load(name).select(lit(name), "row_no", "study_id", text_column)
        for name, text_column in _TEXT_COLUMN_BY_TABLE.items()
    )
    return union_all(
        df.toDF("table_name", "row_no", "study_id", "row_text") for df in table_dfs
    )


def compare_raw_deliveries(
    spark: SparkSession, old_dir: str, new_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the build's profiling stage on two raw directories and report column-level changes."""
    workspace = Workspace(spark, work_dir)

    def run_profile(name: str, data_dir: str) -> Workspace:
        context = Build(
            TrialData(spark, data_dir), Workspace(spark, workspace.path(name))
        )
        run_stages(context, last="profile")
        return context.workspace

    old, new = run_concurrently(
        spark,
        partial(run_profile, "old", old_dir),
        partial(run_profile, "new", new_dir),
    )
    return report_profile_changes(old, new, workspace)


def report_profile_changes(
    old: Workspace, new: Workspace, workspace: Workspace
) -> DataFrame:
    """Compare the saved profile summaries of two builds without reading any raw tables."""
    changes = compare_summaries(load_profile_summary(old), load_profile_summary(new))
    saved_changes = workspace.save(changes, "delivery_changes")
    workspace.save_csv(
        saved_changes.orderBy("table_name", "column_name"), "delivery_changes"
    )
    change_counts = saved_changes.groupBy("change_type").count().collect()
    workspace.report("delivery_changes", dict(sorted(change_counts)))
    return saved_changes
