"""Split pairwise comparisons within buckets of any size into block pairs of bounded size.

Each bucket is partitioned into blocks. A block pair, identified by the ``meeting`` column, is two
blocks or one block paired with itself. Any two members of a bucket are compared in exactly one
block pair, unless both are in its largest ``clique``: a set whose members need not be compared with
each other. A very large clique with few members outside it therefore takes linear work.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from toxledger.operators.joins import lookup


def compute_comparable_bucket_sizes(
    members: DataFrame, key: Sequence[str], weight: Column
) -> DataFrame:
    """Return :func:`compute_all_bucket_sizes` for buckets with at least one pair to compare."""
    return (
        compute_all_bucket_sizes(members, key, weight)
        .where("parties > 1")
        .drop("parties")
    )


def compute_all_bucket_sizes(
    members: DataFrame, key: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``total``, ``strays``, ``main_clique`` and ``parties`` for each bucket.

    ``members`` needs a ``clique`` column, which is null for standalone members. ``total`` is the
    bucket's weight, ``main_clique`` its heaviest clique, and ``strays`` the weight outside that
    clique. ``parties`` counts the cliques plus the standalone members.
    """
    by_clique = members.groupBy(*key, "clique")
    clique_stats = by_clique.agg(F.sum(weight).alias("weight"), count("*").alias("n"))
    is_clique = col("clique").isNotNull()
    main_clique = F.max(when(is_clique, struct("weight", "clique")))
    return clique_stats.groupBy(*key).agg(
        F.sum("weight").alias("total"),
        (F.sum("weight") - zeroifnull(main_clique["weight"])).alias("strays"),
        main_clique["clique"].alias("main_clique"),
        F.sum(when(is_clique, 1).otherwise(col("n"))).alias("parties"),
    )


def with_bucket_sizes(
    members: DataFrame, sizes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner-join ``members`` to bucket ``sizes`` with a join that can split skewed buckets.

    Members often come from an explode, which Spark's size estimates ignore, so avoid broadcasting.
    """
    return lookup(members, sizes.hint("merge"), *key, how="inner")


def invite(sized: DataFrame, member: str, block_weight: float) -> DataFrame:
    """Assign each row a ``block`` and replicate it for each of its block pairs (``meeting``).

    ``sized`` is the output of :func:`with_bucket_sizes`.
    """
    is_small = col("total") <= block_weight
    n_other_blocks = ceil(col("strays") / block_weight)
    n_main_blocks = when(is_small, 0).otherwise(
        ceil(expr("total - strays") / block_weight)
    )
    in_main_clique = ~is_small & (col("clique") == col("main_clique"))
    member_hash = xxhash64(member)
    block = when(in_main_clique, n_other_blocks + pmod(member_hash, n_main_blocks))
    n_paired_blocks = when(in_main_clique, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )

    assigned = sized.withColumn(
        "block", block.otherwise(pmod(member_hash, n_other_blocks))
    )
    replicated = assigned.withColumn(
        "meeting", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    pair_id = shiftleft(least("block", "meeting"), 32) + greatest("block", "meeting")
    return replicated.withColumn("meeting", pair_id).drop(
        "total", "strays", "main_clique"
    )


def compare_block_pairs(
    replicated: DataFrame,
    key: Sequence[str],
    compare: Callable[[pa.Table, int], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call ``compare`` with the rows of each block pair and the row count of its first block.

    Rows of the first block come first. If there are no other rows, they are to be compared with
    each other; otherwise only with the second block. Most block pairs are small, so they are sent
    to Python as one sorted stream rather than one transfer per pair.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    partition_cols = [*key, "meeting"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_key_groups(batches, partition_cols):
            left_block, right_block = divmod(rows["meeting"][0].as_py(), 1 << 32)
            n_left = int(np.count_nonzero(rows["block"].to_numpy() == left_block))
            if (left_block == right_block or 0 < n_left < len(rows)) and len(
                matches := compare(rows, n_left)
            ):
                yield from matches.select(output_schema.names).to_batches()

    partitioned = replicated.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "block"
    )
    return partitioned.mapInArrow(compare_partition, output_schema)


def iter_key_groups(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per run of equal ``key`` values, across batches. Nulls compare equal."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        run_ends = (pc.run_end_encode(rows[name]).run_ends.to_numpy() for name in key)
        *starts, _ = np.unique(np.concatenate([[0], *run_ends])).tolist()
        for start, stop in pairwise(starts):
            yield pa.Table.from_batches([rows[start:stop]])
        pending = [rows[starts[-1] :]]
    if pending:
        yield pa.Table.from_batches(pending)
