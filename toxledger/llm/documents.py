"""Deduplicate and filter documents by ID for the operators that compare documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct


def deduplicate_documents(
    docs: DataFrame, key: str = "doc_id", content: Column | str = "text"
) -> DataFrame:
    """Return one row per ``key``, keeping all columns.

    Among duplicates, the row with the greatest ``content`` is kept. Rows with a null key are
    dropped because results cannot reference them. The key column is checked for duplicates first,
    so no text is shuffled when the keys are already unique.
    """
    keyed_docs = docs.where(col(key).isNotNull())
    if keyed_docs.groupBy(key).count().where("count > 1").isEmpty():
        return keyed_docs
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(desc(content)))
    ranked = keyed_docs.select(struct("*").alias("row"), row_number.alias("place"))
    return ranked.where("place = 1").select("row.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, preserving the column order."""
    excluded_ids = excluded.select(col("doc_id").alias("unwanted_id"))
    return docs.join(
        excluded_ids, col("doc_id") == excluded_ids["unwanted_id"], "left_anti"
    )
