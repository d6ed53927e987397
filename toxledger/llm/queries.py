"""Jobs that run each corpus operator on a directory of tables with production parameters."""

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from toxledger.concurrency import run_concurrently
from toxledger.llm import bpe
from toxledger.llm.documents import deduplicate_documents
from toxledger.llm.embeddings.groups import cluster_embeddings
from toxledger.llm.html.extraction import extract_main_text
from toxledger.llm.leaks.decontamination import find_leaks
from toxledger.llm.licenses.scan import scan_licenses
from toxledger.llm.manifest import build_manifest, concat_sibling_digests
from toxledger.llm.neardup.groups import find_near_duplicate_groups
from toxledger.llm.privacy.pseudonyms import pseudonymize, get_session_key
from toxledger.llm.quality.label_model import score_quality
from toxledger.llm.quality.measures import measure
from toxledger.llm.repeats.suffix_array import remove_repeated_bytes
from toxledger.llm.repeats.suffix_tree import remove_repeated_passages
from toxledger.llm.scoring.ppm import compute_code_lengths, train_trie
from toxledger.llm.scoring.unigrams import compute_unigram_scores
from toxledger.llm.search.ranking import rank_documents
from toxledger.sources.scratch import materialize
from toxledger.sources.tables import read_table

# DuckDB reference queries for the parts of these results that are exactly defined.
SQL_FOLDER = Path(__file__).parent / "sql"


def get_multilingual_ranks_path(tokenizer_dir: str | None = None) -> Path:
    """Return the multilingual BPE ranks path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each raw web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions and report key phrase positions."""
    phrases = F.filter("notices", lambda notice: notice["is_phrase"])
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        _format_distinct_values(phrases["label"]).alias("base_labels"),
        _format_distinct_values(col("notices.label")).alias("labels"),
        coalesce(array_max("notices.coverage"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count and maximum coverage."""
    docs = _read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    joined_df = docs.select("doc_id").dropna().distinct().join(leaks, "doc_id", "left")
    return joined_df.groupBy("doc_id").agg(
        (count("coverage") > 0).alias("contaminated"),
        count("coverage").alias("n_items"),
        coalesce(F.max("coverage"), lit(0.0)).alias("coverage"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with byte-level PPM and word unigram models trained on a 90% split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    docs = deduplicate_documents(_read_documents(spark, data_dir))
    train_docs = docs.where(~is_held_out)
    unigram_scores, ppm_scores = run_concurrently(
        spark,
        lambda: compute_unigram_scores(docs, train_docs),
        lambda: compute_code_lengths(docs, train_trie(train_docs)),
    )
    return unigram_scores.join(ppm_scores, "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("score").alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / (col("n_bytes") + 1)).alias("bits_per_symbol"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents sharing at least 85% of five-word shingles, keeping the first per group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir), min_percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents as suitable for training or not, using weighted quality rule votes."""
    metrics_df = materialize(measure(_read_documents(spark, data_dir)).drop("text"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(metrics_df).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests to verify a lossless round trip."""
    ranks_path = get_multilingual_ranks_path(tokenizer_dir)
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        "n_tokens",
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    return pseudonymize(
        _read_documents(spark, data_dir), get_session_key(spark)
    ).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        _format_distinct_values(col("replaced.kind")).alias("kinds"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occur earlier."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in earlier documents."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _sum_span_lengths("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def build_audit_report(released_docs: DataFrame, stored_docs: DataFrame) -> DataFrame:
    """Build a manifest of ``released_docs`` and verify each against its copy in ``stored_docs``."""
    manifest = build_manifest(released_docs)
    return manifest.audit(stored_docs).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(concat_sibling_digests(col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.93, keeping the first per group."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    items = read_table(spark, data_dir, "benchmark")
    return rank_documents(_read_documents(spark, data_dir), items, k=20)


JOBS = (
    page_texts,
    license_labels,
    benchmark_contamination,
    language_model_scores,
    near_duplicates,
    quality_verdicts,
    token_round_trip,
    pseudonymized_texts,
    repeated_bytes,
    repeated_passages,
    embedding_duplicates,
    benchmark_search,
)


def _sum_span_lengths(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_distinct_values(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
