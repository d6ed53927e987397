"""Jobs that ingest a new export, profile it and quarantine its invalid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from toxledger.clinical.data import TrialData
from toxledger.clinical.events import with_validation_errors
from toxledger.clinical.quality import audit_study_ids
from toxledger.concurrency import run_concurrently
from toxledger.operators import profiling
from toxledger.operators.rows import filter_without_pushdown, single_row_df, union_all
from toxledger.sources.ingest import Landing, ingest_tables, union_shards
from toxledger.sources.tables import (
    ALL_TABLES,
    PRIORITY_TABLES,
    MissingTableError,
    read_table,
)
from toxledger.sources.workspace import Workspace

# Build input tables whose size scales with the number of studies.
STUDY_TABLES = (
    "studies",
    "drugs",
    "conditions",
    "disposition",
    "relations",
    "adverse_events",
)


def ingest_raw_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tables: Sequence[str] = ALL_TABLES,
) -> DataFrame:
    """Ingest the export in ``data_dir`` as raw tables in ``work_dir``.

    Returns one status row per requested table. Row and column counts describe the ingested table
    and are null if the table is missing or failed to load.
    """
    raw_workspace = Workspace(spark, work_dir)

    def build_status_row(name: str, status: Landing) -> DataFrame:
        if status in (Landing.LOADED, Landing.SKIPPED):
            table = read_table(spark, raw_workspace.folder, name)
            sizes = table.agg(count("*"), lit(len(table.columns)))
        else:
            sizes = single_row_df(spark).select(
                lit(None).cast("bigint"), lit(None).cast("int")
            )
        status_df = sizes.select(lit(name), lit(status.value), "*")
        return status_df.toDF("table_name", "status", "row_count", "column_count")

    return union_all(
        build_status_row(*result)
        for result in ingest_tables(data_dir, raw_workspace, tables).items()
    )


def append_shards(
    spark: SparkSession, shards: Sequence[str], table: str, work_dir: str | None = None
) -> DataFrame:
    """Union Parquet shards with differing column sets and order, and save them as one raw table."""
    return Workspace(spark, work_dir).save(union_shards(spark, shards), table)


def save_profile(
    data: TrialData, tables: Sequence[str], workspace: Workspace, exact: bool = True
) -> DataFrame:
    """Profile ``tables`` and save the result as a flat table and as a per-table JSON summary."""
    if not tables:
        raise MissingTableError(f"There is no raw table in {data.folder}")
    data.open(*tables)
    profile = profiling.profile_columns(
        {name: data.raw(name) for name in tables},
        {name: data.stored(name).columns for name in tables},
        order="row_no",
        exact=exact,
    )
    saved_profile = workspace.save(profile, "column_profile")
    workspace.save_json(profiling.summarize_profile(saved_profile), "profile_summary")
    return saved_profile.drop("column_no")


def load_profile_summary(workspace: Workspace) -> DataFrame:
    """Load the JSON summary written by :func:`save_profile`."""
    return workspace.load_json("profile_summary", profiling.SUMMARY_SCHEMA)


def profile_raw_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tables: Sequence[str] = PRIORITY_TABLES,
) -> DataFrame:
    """Profile each column's type, fill rate, exact distinct count and first value before a build."""
    profile = save_profile(
        TrialData(spark, data_dir), tables, Workspace(spark, work_dir)
    )
    return profile.drop("filled_rows")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large tables cheaply, with one scan each and approximate distinct counts."""
    return union_all(
        profiling.approx_profile_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in STUDY_TABLES
    )


def study_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ``study_id`` join key for null, orphaned, duplicate and skewed values."""
    tables = {
        name: read_table(spark, data_dir, name) for name in (*STUDY_TABLES, "outcomes")
    }
    return audit_study_ids(tables, tables["studies"])


def quarantine_event_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split event rows into accepted and quarantined tables, and return the quarantine reasons.

    A row is quarantined if the build would silently drop it, or null out or cap one of its values.
    """
    workspace = Workspace(spark, work_dir)
    validated = with_validation_errors(TrialData(spark, data_dir).raw("adverse_events"))
    is_invalid = col("reasons").isNotNull()
    quarantined, _ = run_concurrently(
        spark,
        lambda: workspace.save(
            filter_without_pushdown(validated, is_invalid), "quarantined_events"
        ),
        lambda: workspace.save(
            filter_without_pushdown(validated, ~is_invalid).drop("reasons"),
            "accepted_events",
        ),
    )
    return quarantined.select("row_no", "study_id", "reasons")
