"""Ranks and exact medians that never sort a whole table or group in one task.

Both split the sorted rows into ranges, count within each range, and add the total count of the
preceding ranges as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    when,
    zeroifnull,
)

from toxledger.operators.joins import lookup
from toxledger.operators.ordered import SortOrder
from toxledger.operators.rows import drop_null_rows
from toxledger.sources.scratch import materialize

# Values are bucketed on a logarithmic scale, with this many buckets per power of two.
_BUCKETS_PER_DOUBLING = 64


def with_rank(df: DataFrame, order: SortOrder, rank_col: str) -> DataFrame:
    """Add a global 1-based bigint rank. ``order`` must not produce ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "_slice": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the partitions before deriving anything from them.
    partitioned_df = materialize(sorted_df.withColumns(position_cols))

    # IDs are consecutive within a partition, so one offset per partition converts them to ranks.
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_rank = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_rank - first_id
        next_rank += row_count
    return partitioned_df.withColumn(
        rank_col, col("_id") + lit(offsets)[col("_slice")]
    ).drop(*position_cols)


def get_top_n_rows(df: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows with a 1-based bigint rank. Only these are ranked in one task."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(n).withColumn(rank_col, row_number)


def compute_exact_summary(
    df: DataFrame, by: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return each group's ``count``, ``min``, exact ``median`` and ``max`` of non-null values.

    Each row is weighted by ``weight``. For an even count, the median is the mean of the middle two.
    Spark's own ``median`` would hold all distinct values of a group in the memory of one task.
    """
    value = col(value_col)
    weight = lit(1) if weight is None else weight
    by_value = drop_null_rows(df, value_col).where(weight > 0).groupBy(*by, value_col)
    counts_df = by_value.agg(F.sum(weight).alias("_copies"))
    doubled_cumulative = 2 * col("_so_far")
    total = col("_total")
    lower_median = F.min(when(doubled_cumulative >= total, value))
    upper_median = F.min(when(doubled_cumulative > total, value))
    grouped = _with_cumulative_count(counts_df, by, value_col).groupBy(*by)
    return grouped.agg(
        zeroifnull(F.max(total)).alias("count"),
        F.min(value).alias("min"),
        ((lower_median + upper_median) / 2).alias("median"),
        F.max(value).alias("max"),
    )


def _with_cumulative_count(
    counts_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group's ``_total`` count and the cumulative count ``_so_far`` through each value."""
    value = col(value_col)
    bucket = floor(signum(value) * log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)
    bucketed_df = counts_df.withColumn("_slice", bucket)

    # This window sees one row per bucket, and the range of a double bounds the number of buckets.
    group_window = Window.partitionBy(*by)
    bucket_sizes_df = bucketed_df.groupBy(*by, "_slice").agg(
        F.sum("_copies").alias("_size")
    )
    offsets_df = bucket_sizes_df.select(
        *by,
        "_slice",
        (F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")).alias(
            "_before"
        ),
        F.sum("_size").over(group_window).alias("_total"),
    )
    local_count = F.sum("_copies").over(
        Window.partitionBy(*by, "_slice").orderBy(value_col)
    )
    joined_df = lookup(
        bucketed_df.withColumn("_in_slice", local_count), offsets_df, *by, "_slice"
    )
    return joined_df.withColumn("_so_far", col("_before") + col("_in_slice"))
