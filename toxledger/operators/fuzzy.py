"""Fuzzy join that finds all pairs of strings within an edit distance of two."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    length,
    levenshtein,
    substr,
    substring,
    xxhash64,
)

from toxledger.operators.joins import probe_index

MAX_EDITS = 2

# Number of segments per catalog entry. More segments make the blocking keys more selective.
_NUM_SEGMENTS = 5

_EDITED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), MAX_EDITS))

# All length changes that two edits can cause in the two edited segments.
_LENGTH_DELTAS = [
    (delta_i, delta_j)
    for delta_i in range(-MAX_EDITS, MAX_EDITS + 1)
    for delta_j in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(delta_i) + abs(delta_j) <= MAX_EDITS
]


def find_fuzzy_matches(texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every ``text`` and catalog ``entry`` pair with a Levenshtein ``distance`` up to two.

    Each input is a single column of distinct values. Two edits affect at most two segments of an
    entry, so its remaining segments appear unchanged in the text. Entries are indexed by a blocking
    key for each such remainder, and each text probes every remainder it could contain. The number
    of keys is independent of text length, and only pairs that share a key are compared.
    """
    index_variants = [(i, j, 0, 0) for i, j in _EDITED_SEGMENT_PAIRS]
    # Adjacent segments have no text between them, so only their combined length change matters.
    probe_variants = [
        (i, j, delta_i, delta_j)
        for i, j in _EDITED_SEGMENT_PAIRS
        for delta_i, delta_j in _LENGTH_DELTAS
        if j > i + 1 or delta_i == 0
    ]
    probes = _with_blocking_keys(texts.toDF("text"), "text", probe_variants)
    index = _with_blocking_keys(catalog.toDF("entry"), "entry", index_variants)
    # Spark exits early and returns -1 when the distance exceeds the threshold.
    distance = levenshtein("text", "entry", MAX_EDITS)
    matches = (
        probe_index(probes, index, ["key"], distance >= 0)
        .select("text", "entry")
        .distinct()
    )
    return matches.withColumn("distance", distance)


def _with_blocking_keys(
    df: DataFrame, text_col: str, variants: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Emit a key per variant by hashing the text without segments i and j, given their deltas."""
    structs_sql = ", ".join(
        f"struct({i} i, {j} j, {a} growth_i, {b} growth_j)" for i, j, a, b in variants
    )
    i = col("i")
    j = col("j")
    delta_i = col("growth_i")
    total_delta = delta_i + col("growth_j")
    entry_length = length(text_col) - total_delta

    def segment_start(segment: Column) -> Column:
        return floor(segment * entry_length / _NUM_SEGMENTS).cast("int")

    prefix = substring(text_col, 1, segment_start(i))
    middle = substring(
        text_col,
        segment_start(i + 1) + delta_i + 1,
        segment_start(j) - segment_start(i + 1),
    )
    suffix = substr(text_col, segment_start(j + 1) + total_delta + 1)
    key = xxhash64(entry_length, i, j, prefix, middle, suffix)
    return df.select(text_col, expr(f"inline(array({structs_sql}))")).select(
        text_col, key.alias("key")
    )
