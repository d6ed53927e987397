"""Phrase matching on word boundaries, against a dictionary of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    when,
)

from toxledger.operators.joins import lookup
from toxledger.operators.rows import filter_without_pushdown
from toxledger.operators.sieves import apply_bloom_filter
from toxledger.sources.scratch import materialize

# A match must not be directly preceded or followed by a word character.
WORD_CHAR_PATTERN = r"[\p{L}\p{Nd}_]"


def find_phrases(texts: DataFrame, text_col: str, phrases: DataFrame) -> DataFrame:
    """Return a row per literal occurrence of a ``phrase``, with ``start`` and exclusive ``end``.

    The other columns of ``texts`` identify a row and are preserved. ``phrases`` has one column.
    Both inputs should be materialized. Positions are token offsets, where a token is a whole word
    or a single non-word character.

    A token n-gram is looked up as a whole if some phrase may have the same first token and length,
    so phrases with a common prefix are never compared one by one. Bloom filters apply this check
    map-side, and only the n-grams that pass are shuffled for an exact comparison.
    """
    key_cols = [name for name in texts.columns if name != text_col]
    phrases = phrases.toDF("phrase").where(col("phrase") != "").distinct()
    signature_cols = {
        "atom": get(_tokenize("phrase"), 0),
        "size": size(_tokenize("phrase")),
    }
    phrases = materialize(phrases.withColumns(signature_cols))
    phrase_lengths = lit(phrases.agg(collect_set("size")).first()[0]).cast("array<int>")

    tokenized = texts.select(*key_cols, _tokenize(text_col).alias("atoms"))
    # A non-outer explode would make Spark tokenize the text again to check for an empty array.
    tokens = tokenized.select("*", posexplode_outer("atoms").alias("start", "atom"))
    candidate_starts = apply_bloom_filter(tokens, phrases.select("atom")).withColumn(
        "size", explode(phrase_lengths)
    )
    start = col("start")
    end = col("start") + col("size")
    adjacent_tokens = concat_ws("", get("atoms", start - 1), get("atoms", end))
    has_valid_boundaries = (end <= size("atoms")) & ~adjacent_tokens.rlike(
        WORD_CHAR_PATTERN
    )
    ngram = when(
        has_valid_boundaries,
        array(array_join(F.slice("atoms", start + 1, col("size")), "")),
    )
    ngrams = apply_bloom_filter(
        candidate_starts, phrases.select(*signature_cols)
    ).select(*key_cols, start, end.alias("end"), explode(ngram).alias("phrase"))

    dictionary = phrases.select("phrase", lit(True).alias("_known"))
    joined = lookup(
        apply_bloom_filter(ngrams, phrases.select("phrase")), dictionary, "phrase"
    )
    return filter_without_pushdown(joined, col("_known")).drop("_known")


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(f"(?s){WORD_CHAR_PATTERN}++|."), 0)
