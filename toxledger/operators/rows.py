"""Helpers for unioning and filtering rows."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, which defaults to all columns.

    Unlike ``dropna``, this filter can be used by the optimizer and pushed down to the Parquet scan.
    """
    not_null_checks = (col(name).isNotNull() for name in columns or df.columns)
    return df.where(reduce(operator.and_, not_null_checks))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to compute, preventing predicate pushdown.

    Spark pushes a plain filter below the projection by inlining the column's whole expression once
    per reference. That re-evaluates every cleaning regex for no gain, as a scan cannot use such a
    filter. Exploding zero or one element filters the rows without being pushed down.
    """
    return df.withColumn("_keep", explode(when(condition, array(lit(0))))).drop("_keep")


def filter_computed_not_null(df: DataFrame, text_col: str) -> DataFrame:
    """Keep rows where the expensive string column ``text_col`` is not null; mark it non-nullable.

    Otherwise each later join on the column would push its own null check below the projection,
    which repeats the work and stops Spark from sharing one scan between the branches of a plan.
    """
    return filter_without_pushdown(df, col(text_col).isNotNull()).fillna({text_col: ""})
