"""Readers for the raw tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from toxledger.operators.ranking import with_rank
from toxledger.sources import filesystem
from toxledger.sources.scratch import materialize

# All tables in a registry export, and the subset that the jobs read.
ALL_TABLES = (
    "studies",
    "drugs",
    "drug_moa",
    "conditions",
    "adverse_events",
    "disposition",
    "endpoints",
    "outcomes",
    "results",
    "biomarkers",
    "relations",
)
PRIORITY_TABLES = (
    "studies",
    "drugs",
    "drug_moa",
    "conditions",
    "adverse_events",
    "disposition",
    "outcomes",
    "relations",
)

# Stored alongside the export: publication texts and user-defined organ system rules.
PUBLICATIONS_TABLE = "publications"
ORGAN_RULES_TABLE = "organ_keywords"

# Number of low bits in a generated row number reserved for the row index within a file.
_ROW_INDEX_BITS = 36


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist or was never committed."""


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return filesystem.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table without applying any transformations."""
    path = table_path(folder, name)
    if not filesystem.recover_interrupted_publish(spark, path):
        raise MissingTableError(f"The raw table '{name}' is missing: nothing at {path}")
    return spark.read.parquet(path)


def with_row_order(df: DataFrame) -> DataFrame:
    """Ensure that a DataFrame read directly from files has ``row_no``, which defines row order.

    If the column is missing, it is derived from the file path and the row index within the file,
    so the values do not depend on how Spark splits the files.
    """
    if "row_no" in df.columns:
        return df
    if len(df.inputFiles()) == 1:
        return df.withColumn(
            "row_no", col("_metadata.row_index") + (1 << _ROW_INDEX_BITS)
        )
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    files_df = materialize(
        with_rank(indexed_df.select("_file").distinct(), ["_file"], "_file_no")
    )
    row_no = shiftleft("_file_no", _ROW_INDEX_BITS) + col("_index")
    numbered_df = indexed_df.join(files_df, "_file", "left").withColumn(
        "row_no", row_no
    )
    return numbered_df.drop("_file", "_file_no", "_index")
