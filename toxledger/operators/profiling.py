"""Column statistics of arbitrary tables."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    sort_array,
    stack,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, StringType, TimestampType

from toxledger.functions.numbers import percent, plain_decimal, round_half_even
from toxledger.functions.text import fingerprint, translate
from toxledger.functions.times import to_utc_ntz
from toxledger.operators.joins import lookup
from toxledger.operators.ranking import with_rank
from toxledger.operators.rows import union_all, drop_null_rows
from toxledger.sources.scratch import materialize

# Sample values in a profile are truncated to this many characters.
MAX_SAMPLE_LENGTH = 100

# The fields read from a stored summary when comparing summaries.
SUMMARY_SCHEMA = """table string, rows bigint,
    column_stats map<string, struct<null_pct: double, nunique: bigint>>"""

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def count_where(
    df: DataFrame, conditions: Mapping[str, Column], weight: Column
) -> DataFrame:
    """Return the ``count`` of rows matching each ``condition`` and the ``total``, in one pass.

    Each row is weighted by ``weight``.
    """

    def sum_weights(weights: Column) -> Column:
        return zeroifnull(F.sum(weights))

    counts = array(
        *(sum_weights(when(condition, weight)) for condition in conditions.values())
    )
    wide_df = df.agg(counts.alias("counts"), sum_weights(weight).alias("total"))
    counts_by_name = map_from_arrays(lit(list(conditions)), "counts")
    return wide_df.select(explode(counts_by_name).alias("condition", "count"), "total")


def profile_columns(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, list[str]],
    order: str,
    exact: bool = True,
) -> DataFrame:
    """Return the null rate, distinct count, type and a sample for each table's ``columns``.

    The sample is the non-null value with the lowest ``order``. One aggregation locates that row
    and counts the non-null values. If ``exact`` is false, HLL sketches in the same scan produce
    ``approx_nunique`` instead of ``nunique``, and no column values are shuffled.
    """
    id_counter = count()
    ids_by_table = {
        name: dict(zip(columns[name], id_counter)) for name in tables if columns[name]
    }
    inputs = [(tables[name], column_ids) for name, column_ids in ids_by_table.items()]
    stats_df = materialize(
        union_all(
            _compute_column_stats(*args, order, sketch=not exact) for args in inputs
        )
    )
    sample_positions = dict(stats_df.select("column_no", "position").collect())
    samples_df = union_all(
        _collect_column_samples(tables[name], name, column_ids, order, sample_positions)
        for name, column_ids in ids_by_table.items()
    )
    profile_df = samples_df.join(stats_df, "column_no")
    if exact:
        profile_df = profile_df.join(
            _count_distinct_values(inputs), "column_no", "left"
        )
    null_count = col("rows") - col("filled_rows")
    return profile_df.select(
        "column_no",
        "table_name",
        "column_name",
        col("rows").alias("row_count"),
        round_half_even(percent(null_count, col("rows")), 1).alias("null_pct"),
        coalesce("distinct", lit(0)).alias("nunique" if exact else "approx_nunique"),
        "dtype",
        "sample_value",
        "filled_rows",
    )


def _compute_column_stats(
    df: DataFrame, column_ids: Mapping[str, int], order: str, sketch: bool
) -> DataFrame:
    def build_stats(name: str) -> Column:
        value = _quoted_col(name)
        return struct(
            lit(column_ids[name]).alias("column_no"),
            F.count("*").alias("rows"),
            F.count(value).alias("filled_rows"),
            F.min(when(value.isNotNull(), col(order))).alias("position"),
            *([_approx_distinct_count(value).alias("distinct")] if sketch else []),
        )

    return df.agg(array(*map(build_stats, column_ids)).alias("columns")).select(
        inline("columns")
    )


def _collect_column_samples(
    df: DataFrame,
    table_name: str,
    column_ids: Mapping[str, int],
    order: str,
    sample_positions: Mapping[int, object],
) -> DataFrame:
    """Return each column's names, type and sample, using only the rows at ``sample_positions``."""

    def build_sample(name: str) -> Column:
        value = _quoted_col(name)
        data_type = df.schema[name].dataType
        sample = min_by(value, when(value.isNotNull(), col(order)))
        if isinstance(data_type, TimestampType):
            sample = to_utc_ntz(sample)
        return struct(
            lit(column_ids[name]).alias("column_no"),
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(data_type.simpleString()).alias("dtype"),
            substring(sample.cast("string"), 1, MAX_SAMPLE_LENGTH).alias(
                "sample_value"
            ),
        )

    positions = {sample_positions[column_id] for column_id in column_ids.values()} - {
        None
    }
    sample_df = df.where(col(order).isin(*sorted(positions)))
    return sample_df.agg(array(*map(build_sample, column_ids)).alias("columns")).select(
        inline("columns")
    )


def _count_distinct_values(
    tables: Sequence[tuple[DataFrame, Mapping[str, int]]],
) -> DataFrame:
    """Count the ``distinct`` values per column ID, omitting columns with no non-null values.

    Columns of the same type are unpivoted and counted together, so the number of shuffles does not
    grow with tables or columns. Only the values are shuffled, with long strings fingerprinted.
    """
    stacked_by_type: dict[DataType, list[DataFrame]] = defaultdict(list)
    for df, column_ids in tables:
        stack_args_by_type: dict[DataType, list[Column]] = defaultdict(list)
        for name, column_id in column_ids.items():
            stack_args_by_type[df.schema[name].dataType] += [
                lit(column_id),
                _quoted_col(name),
            ]
        for data_type, stack_args in stack_args_by_type.items():
            stacked = stack(lit(len(stack_args) // 2), *stack_args).alias(
                "column_no", "value"
            )
            stacked_by_type[data_type].append(df.select(stacked))

    def count_distinct_for_type(data_type: DataType) -> DataFrame:
        values_df = drop_null_rows(union_all(stacked_by_type[data_type]), "value")
        if isinstance(data_type, StringType):
            values_df = values_df.withColumn("value", fingerprint(col("value")))
        return (
            values_df.distinct()
            .groupBy("column_no")
            .agg(F.count("*").alias("distinct"))
        )

    return union_all(map(count_distinct_for_type, stacked_by_type))


def _approx_distinct_count(value: Column) -> Column:
    # Hashing lets the sketch accept any type and count empty strings, which it otherwise skips.
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _HLL_LG_CONFIG_K))


def summarize_profile(profile_df: DataFrame) -> DataFrame:
    """Aggregate a profile to one row per table: row count, ordered columns and column stats."""
    distinct_col = "nunique" if "nunique" in profile_df.columns else "approx_nunique"
    statistics = struct(
        "null_pct", distinct_col, "dtype", col("sample_value").alias("sample")
    )
    entry = struct("column_no", "column_name", statistics.alias("statistics"))
    nested_df = profile_df.groupBy("table_name").agg(
        F.max("row_count").alias("rows"),
        sort_array(collect_list(entry)).alias("entries"),
    )
    return nested_df.select(
        col("table_name").alias("table"),
        "rows",
        col("entries.column_name").alias("columns"),
        map_from_arrays("entries.column_name", "entries.statistics").alias(
            "column_stats"
        ),
    )


def compare_summaries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two :func:`summarize_profile` results and return each column's ``change_type``.

    A column has changed if its row count, null percentage or distinct count differs.
    Estimates are ignored: ``nunique`` is null in an approximate summary.
    """
    join_keys = ["table_name", "column_name"]
    metric_sides = product(("row_count", "null_pct", "nunique"), ("old", "new"))

    def explode_column_stats(summary_df: DataFrame, side: str) -> DataFrame:
        metrics = struct(
            col("rows").alias("row_count"), "value.null_pct", "value.nunique"
        )
        exploded_df = summary_df.select("table", "rows", explode("column_stats"))
        return exploded_df.select("table", "key", metrics).toDF(*join_keys, side)

    change_type = when(isnull("old"), "added").when(isnull("new"), "removed")
    change_type = change_type.when(col("old") == col("new"), "same").otherwise(
        "changed"
    )
    return (
        explode_column_stats(old_df, "old")
        .join(explode_column_stats(new_df, "new"), join_keys, "full")
        .select(
            *join_keys,
            change_type.alias("change_type"),
            *(
                col(side)[metric].alias(f"{side}_{metric}")
                for metric, side in metric_sides
            ),
            (col("new.nunique") == col("new.row_count")).alias("is_unique"),
        )
    )


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Return exact null counts and approximate distinct counts. Only sketches are shuffled."""

    def build_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(_quoted_col(name).isNull()).alias("null_count"),
            _approx_distinct_count(_quoted_col(name)).alias("approx_distinct"),
        )

    stats_df = df.agg(array(*map(build_stats, df.columns)).alias("columns"))
    return stats_df.select(inline("columns"))


def count_values(df: DataFrame, columns: list[str], weight: Column) -> DataFrame:
    """Return the ``row_count`` of each non-null ``field_value`` in each column (``field_name``).

    Each row is weighted by ``weight``.
    """

    def cast_to_string(name: str) -> Column:
        is_double = isinstance(df.schema[name].dataType, DoubleType)
        return (
            plain_decimal(_quoted_col(name))
            if is_double
            else _quoted_col(name).cast("string")
        )

    exploded = posexplode(array(*map(cast_to_string, columns))).alias(
        "column_no", "field_value"
    )
    long_df = df.select(exploded, weight.alias("weight"))
    grouped = drop_null_rows(long_df, "field_value").groupBy("column_no", "field_value")
    counts_df = grouped.agg(F.sum("weight").alias("row_count"))
    field_name = lit(columns)[col("column_no")].alias("field_name")
    return counts_df.select(field_name, "field_value", "row_count")


def rank_most_frequent_values(
    counts_df: DataFrame, limits: Mapping[str, int]
) -> DataFrame:
    """Rank :func:`count_values` output per field, keeping the top N for fields in ``limits``."""
    ranked_df = with_rank(
        counts_df, ["field_name", desc("row_count"), "field_value"], "place"
    )
    offsets_df = ranked_df.groupBy("field_name").agg(F.min("place").alias("start"))
    rank = col("place") - col("start") + 1
    limit = translate(col("field_name"), limits).cast("long")
    top_df = lookup(ranked_df, offsets_df, "field_name").where(
        limit.isNull() | (rank <= limit)
    )
    return top_df.select(*counts_df.columns, rank.cast("int").alias("value_rank"))
