"""Bloom filters that drop most non-matching rows before a join shuffles them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from toxledger.sources.scratch import materialize

# A filter has at most 2^19 64-bit words. Beyond a few million keys only the false positive rate
# rises, so this limits the broadcast size without affecting correctness.
_WORD_NO_BITS = 19
_BITS_PER_KEY = 3


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all ``rows`` that match ``keys_df`` on its columns, plus some false positives.

    This is a blocked Bloom filter: all bits of a key lie in one word. The key columns must have
    the same types on both sides. ``rows`` is not shuffled.
    """
    bloom_df, join_conditions = _build_bloom_filter(keys_df)
    return rows.join(bloom_df, join_conditions).drop(*bloom_df.columns)


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for the rows :func:`apply_bloom_filter` keeps."""
    bloom_df, join_conditions = _build_bloom_filter(keys_df)
    flagged_df = rows.join(bloom_df, join_conditions, "left").withColumn(
        flag_col, isnotnull("_word")
    )
    return flagged_df.drop(*bloom_df.columns)


def _build_bloom_filter(keys_df: DataFrame) -> tuple[DataFrame, list[Column]]:
    key_hash = xxhash64(*keys_df.columns)
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_NO_BITS)
    bits = (_bit(key_hash, i) for i in range(_BITS_PER_KEY))
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = materialize(
        keys_df.groupBy(word_index.alias("_word_no")).agg(bit_or(mask).alias("_word"))
    )
    join_conditions = [
        word_index == col("_word_no"),
        col("_word").bitwiseAND(mask) == mask,
    ]
    return broadcast(bloom_df), join_conditions


def _bit(key_hash: Column, number: int) -> Column:
    bit_index = shiftrightunsigned(key_hash, 6 * number).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
