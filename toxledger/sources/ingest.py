"""Ingest an export's Parquet files into raw tables."""

from collections.abc import Iterable, Sequence
from enum import StrEnum
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from toxledger.concurrency import run_concurrently
from toxledger.operators.rows import union_all
from toxledger.reporting import log
from toxledger.sources import filesystem
from toxledger.sources.tables import table_path
from toxledger.sources.workspace import Workspace

# Supported file layouts for a table in an export. The first pattern with a match is used.
_SOURCE_PATH_PATTERNS = (
    "{table}.parquet",
    "{table}/*.parquet",
    "{table}/*/*.parquet",
    "{table}-*.parquet",
    "data/{table}/*.parquet",
    "data/{table}-*.parquet",
)


class Landing(StrEnum):
    """Ingestion status of a requested table."""

    LOADED = "loaded"
    SKIPPED = "skipped"
    MISSING = "missing"
    FAILED = "failed"


def union_shards(spark: SparkSession, shard_paths: Sequence[str]) -> DataFrame:
    """Union Parquet shards by column name, reading each with its own schema.

    Columns missing from a shard are null. ``shard_no`` is the shard's index in ``shard_paths``.
    """
    return union_all(
        spark.read.parquet(path).select(lit(shard_no).alias("shard_no"), "*")
        for shard_no, path in enumerate(shard_paths)
    )


def read_organ_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read organ rules from Parquet or from CSV with a header, and lowercase their keywords."""
    is_csv = path.lower().endswith(".csv")
    rules = (
        spark.read.csv(path, header=True, escape='"')
        if is_csv
        else spark.read.parquet(path)
    )
    keyword = lower("keyword").alias("keyword")
    return rules.select(col("rule_no").cast("long"), "organ_system", keyword).dropna()


def ingest_tables(
    source_dir: str, raw: Workspace, tables: Iterable[str]
) -> dict[str, Landing]:
    """Copy ``tables`` from an export into ``raw`` and return the ingestion status of each.

    Tables that were already ingested are skipped, so an interrupted run is safe to retry. A missing
    or unreadable table is logged and does not block the others.
    """
    tasks = {table: partial(_ingest_table, source_dir, raw, table) for table in tables}
    for table in tasks:
        if not table.isidentifier():
            raise ValueError(f"'{table}' is not a table name.")
    if filesystem.is_same_path(raw.spark, source_dir, raw.folder):
        raise ValueError("Landing an export in its own folder would replace its files.")
    statuses = dict(zip(tasks, run_concurrently(raw.spark, *tasks.values())))
    raw.report("ingest", statuses)
    return statuses


def _ingest_table(source_dir: str, raw: Workspace, table: str) -> Landing:
    spark = raw.spark
    # A single-file table was created manually or by another tool and must not be overwritten.
    if raw.has(table) or filesystem.is_file(spark, table_path(raw.folder, table)):
        return Landing.SKIPPED
    patterns = (
        filesystem.join(source_dir, template.format(table=table))
        for template in _SOURCE_PATH_PATTERNS
    )
    pattern = next(
        (pattern for pattern in patterns if filesystem.glob(spark, pattern)), None
    )
    if pattern is None:
        log.warning("%s has no files for the table '%s'", source_dir, table)
        return Landing.MISSING
    try:
        raw.save(
            _preserve_source_order(spark.read.parquet(pattern, mergeSchema=True)), table
        )
    except (PySparkException, Py4JJavaError):
        log.exception("could not land the table '%s'", table)
        return Landing.FAILED
    return Landing.LOADED


def _preserve_source_order(table: DataFrame) -> DataFrame:
    """Sort by source file and row index, unless a ``row_no`` column already records the order."""
    if "row_no" in table.columns:
        return table
    return table.orderBy("_metadata.file_path", "_metadata.row_index")
