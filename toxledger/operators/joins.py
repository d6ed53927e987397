"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from toxledger.operators.rows import filter_without_pushdown, union_all, drop_null_rows
from toxledger.operators.sieves import apply_bloom_filter
from toxledger.sources.scratch import materialize

# Target number of matches per input row within one task of a many-to-many join.
BLOCK_SIZE = 64

# Maximum number of hot keys to salt. Any other key has at most 1/10,000 of the rows and is joined
# unsalted, so this limits the broadcast size without affecting the result.
_MAX_SPLIT_KEYS = 10_000

# The connected-pair search expands all edges of a key whose degree is at most this.
_LOW_DEGREE_THRESHOLD = 256

# A substring join indexes each pattern by an n-gram (its anchor) of the longest length that fits.
_ANCHOR_LENGTHS = (0, 1, 2, 4, 8, 16, 32)


def lookup(
    rows: DataFrame, table: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to a ``table`` with one row, or a small fixed number, per key.

    Null-safe equality also makes Spark shuffle both sides directly below the join, even if
    ``table`` was just aggregated on the key. Adaptive query execution (AQE) needs that shuffle to
    split a hot key across tasks. If ``table`` turns out to be small, it is broadcast instead.
    """
    key_aliases = {name: f"_matched_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def full_outer_join_all(tables: Sequence[DataFrame], *key: str) -> DataFrame:
    """Null-safe full outer join any number of tables with one row per key, in one shuffle."""
    if len(tables) == 1:
        return tables[0]
    unioned = union_all(tables)
    value_cols = [name for name in unioned.columns if name not in key]
    return unioned.groupBy(*key).agg(*(F.max(name).alias(name) for name in value_cols))


def bucketed_join_all(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Like :func:`full_outer_join_all`, for co-bucketed tables where the first has every key.

    Spark only uses bucketing for joins on plain equality, so the null-key row is joined separately
    and is the only one shuffled.
    """
    joined = drop_null_rows(tables[0], key)
    for table in tables[1:]:
        joined = joined.join(table.hint("merge"), key, "left")
    return joined.unionByName(
        full_outer_join_all([table.where(isnull(key)) for table in tables], key)
    )


def fan_out(
    facts: DataFrame, members: DataFrame, key: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Join ``facts`` to ``members`` on ``key`` with a salted many-to-many inner join.

    AQE balances a join by input size, but here the output can be far larger. The members of a hot
    key are therefore salted into blocks, and its facts are replicated to each block. Each fact row
    then matches about ``block_size`` members, so input size is again a good estimate of the work.
    """
    hot_keys = _find_hot_keys(members, key, block_size)
    replicated = facts.join(hot_keys, key, "left").withColumn(
        "_block", _explode_blocks_from(lit(0))
    )
    salted = _salt_hot_keys(members, key, hot_keys).drop("_blocks")
    # Force a sort-merge join: a broadcast join would leave all replicas in the task that made them.
    return (
        replicated.drop("_blocks")
        .join(salted.hint("merge"), [key, "_block"])
        .drop("_block")
    )


def generate_pairs_by_key(
    df: DataFrame, key: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each unordered pair of distinct rows that share a ``key``, as structs ``a`` < ``b``.

    The structs contain the non-key columns. Hot keys are salted as in :func:`fan_out`, and each
    block is joined only to itself and later blocks.
    """
    rows = df.select(key, struct(*df.drop(key).columns).alias("a"))
    salted = _salt_hot_keys(rows, key, _find_hot_keys(rows, key, block_size))
    block = col("_block")
    replicated = salted.select(
        key, "a", block.alias("_own"), _explode_blocks_from(block).alias("_block")
    )
    joined = replicated.join(
        salted.select(key, block, col("a").alias("b")).hint("merge"), [key, "_block"]
    )
    ordered_pair = ["least(a, b) AS a", "greatest(a, b) AS b"]
    return joined.where("_own < _block OR a < b").selectExpr(f"`{key}`", *ordered_pair)


def _find_hot_keys(df: DataFrame, key: str, block_size: int) -> DataFrame:
    block_counts = df.groupBy(key).agg(ceil(count("*") / block_size).alias("_blocks"))
    hot_keys = block_counts.where(col("_blocks") > 1).orderBy(desc("_blocks"), key)
    return broadcast(hot_keys.limit(_MAX_SPLIT_KEYS))


def _salt_hot_keys(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    salt = pmod(xxhash64(*df.columns), coalesce("_blocks", lit(1)))
    return df.join(hot_keys, key, "left").withColumn("_block", salt)


def _explode_blocks_from(first: Column) -> Column:
    return explode(sequence(first, coalesce("_blocks", lit(1)) - 1))


def probe_index(
    probes: DataFrame, index: DataFrame, key: Sequence[str], predicate: Column
) -> DataFrame:
    """Join newly exploded ``probes`` to an ``index`` and keep the pairs satisfying ``predicate``.

    Spark's size estimates ignore an explode, so an inner join might broadcast the probes. The left
    side of a left outer join is never broadcast, and ``predicate`` drops the unmatched probes.
    """
    return filter_without_pushdown(probes.join(index, list(key), "left"), predicate)


def substring_join(
    texts: DataFrame,
    text: str,
    patterns: DataFrame,
    pattern: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each text to every pattern that is a literal substring of it and matches on ``by``."""
    return find_substring_candidates(texts, text, patterns, pattern, by).where(
        contains(text, pattern)
    )


def find_substring_candidates(
    texts: DataFrame,
    text: str,
    patterns: DataFrame,
    pattern: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the candidate pairs for :func:`substring_join` to verify.

    Each pattern is indexed by its rarest n-gram across all patterns, which separates names that
    differ only in a serial number. Each text probes the index with all of its n-grams.
    """

    def extract_ngrams(column: str, length: int) -> Column:
        return regexp_extract_all(column, lit(f"(?s)(?=(.{{{length}}}))"), 1)

    def explode_anchors(table: DataFrame, anchors: Column) -> DataFrame:
        exploded = table.withColumn("_anchor", explode(array_distinct(anchors)))
        return exploded.withColumn("_anchor", struct(*by, "_anchor"))

    valid_lengths = F.filter(
        lit(list(_ANCHOR_LENGTHS)), lambda length: length <= F.length(pattern)
    )
    patterns = drop_null_rows(patterns, pattern, *by)
    anchor_length = array_max(valid_lengths)
    lengths = patterns.agg(collect_set(anchor_length)).first()[0] or [0]

    pattern_ngrams = coalesce(
        *(when(anchor_length == n, extract_ngrams(pattern, n)) for n in lengths)
    )
    candidate_anchors = explode_anchors(patterns.select(*by, pattern), pattern_ngrams)
    anchor_counts = lookup(
        candidate_anchors,
        candidate_anchors.groupBy("_anchor").count().hint("merge"),
        "_anchor",
    )
    rarest_anchor = F.min(struct("count", "_anchor"))["_anchor"].alias("_anchor")
    index = lookup(
        patterns, anchor_counts.groupBy(*by, pattern).agg(rarest_anchor), *by, pattern
    ).drop(*by)
    probes = explode_anchors(
        texts, concat(*(extract_ngrams(text, length) for length in lengths))
    )
    return fan_out(probes, materialize(index), "_anchor").drop("_anchor")


def filter_connected_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Keep the ``pairs`` (a, c) for which some b has (a, b) in ``left`` and (b, c) in ``right``.

    Each table has two columns, matched by name, and only ``left`` may contain duplicates. Bloom
    filters prune non-matching rows before the shuffle, and a low-degree b is then joined directly.
    For a high-degree b, the search expands whichever is smaller: the rows of a in ``pairs`` or the
    rows of b in ``right``. This avoids a join explosion when either a or b is a hot key.
    """
    (a,), (b,) = (set(left.columns) & set(other.columns) for other in (pairs, right))
    (c,) = set(right.columns) - {b}
    pairs = materialize(pairs)
    right = materialize(apply_bloom_filter(right, pairs.select(c)))
    left = materialize(
        apply_bloom_filter(apply_bloom_filter(left, pairs.select(a)), right.select(b))
    )
    hot_keys = broadcast(
        materialize(_find_hot_keys(right, b, _LOW_DEGREE_THRESHOLD).select(b))
    )

    low_degree_sides = [
        drop_null_rows(side, b).join(hot_keys, b, "left_anti") for side in (left, right)
    ]
    reachable_pairs = (
        apply_bloom_filter(lookup(*low_degree_sides, b, how="inner"), pairs)
        .select(a, c)
        .distinct()
    )
    matches = [lookup(pairs, reachable_pairs, a, c, how="left_semi")]
    if not hot_keys.isEmpty():
        left, right = (side.join(hot_keys, b, "left_semi") for side in (left, right))
        matches += _join_via_lower_degree(pairs, left.distinct(), right, a, b, c)
    return union_all(matches).select(*pairs.columns).distinct()


def _join_via_lower_degree(
    pairs: DataFrame, left: DataFrame, right: DataFrame, a: str, b: str, c: str
) -> list[DataFrame]:
    for key, table, degree_col in ((a, pairs, "_asked"), (b, right, "_held")):
        left = lookup(
            left, table.groupBy(key).count().toDF(key, degree_col), key, how="inner"
        )
    left = materialize(left)

    via_pairs = fan_out(left.where("_asked <= _held").select(a, b), pairs, a)
    via_right = fan_out(left.where("_asked > _held").select(a, b), right, b)
    return [
        lookup(via_pairs, right, b, c, how="left_semi"),
        lookup(via_right, pairs, a, c, how="left_semi"),
    ]
