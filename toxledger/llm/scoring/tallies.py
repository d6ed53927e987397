"""Count tokens in a corpus and sum token scores per document.

Models can be any size and are never pruned. The most frequent tokens are broadcast and scored
map-side. Only the remaining tokens are shuffled and joined, once per document they appear in.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, inline, length, lit, log2

from toxledger.llm import arrays
from toxledger.llm.documents import deduplicate_documents
from toxledger.llm.workers import (
    with_computed_columns,
    iter_chunk_slices,
    prepare_workers,
    encode_utf8,
)
from toxledger.operators.joins import lookup
from toxledger.sources.scratch import materialize

# Limits on the number and byte length of the tokens broadcast to executors.
MAX_BROADCAST_TOKENS = 250_000
_MAX_BROADCAST_TOKEN_BYTES = 64

# The broadcast tokens are rehashed for every chunk, so chunks are larger here than elsewhere.
_CHUNK_BYTES = 1 << 21
_MAX_BUFFERED_COUNTS = 600_000


class Tokenizer(NamedTuple):
    """``split`` maps texts to tokens and per-text offsets. ``type`` is the tokens' SQL type."""

    split: Callable[[list[bytes]], tuple[pa.Array, np.ndarray]]
    type: str


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each ``token`` with its ``count`` over all rows, pre-aggregating within each task."""
    prepare_workers(docs.sparkSession)

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(counts).group_by("token", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(["token", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                tokens, _ = tokenizer.split(texts[chunk])
                buffer.append(
                    pa.table(tokens.value_counts().flatten(), ["token", "count"])
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop(0).to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts_df = docs.select(encode_utf8("text")).mapInArrow(
        count_partition, f"token {tokenizer.type}, count long"
    )
    return materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )


def sum_token_scores(
    docs: DataFrame,
    tokenizer: Tokenizer,
    vocab_df: DataFrame,
    score_unknown: Callable[[DataFrame], DataFrame],
    common_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and the total ``score`` of each document.

    ``vocab_df`` has ``token``, ``count`` and ``score``. ``score_unknown`` adds ``score`` to a
    DataFrame of out-of-vocabulary tokens.
    """
    short_tokens_df = vocab_df.where(length("token") <= _MAX_BROADCAST_TOKEN_BYTES)
    common_vocab = (
        get_most_frequent_tokens(short_tokens_df, common_tokens).drop("count").toArrow()
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (
            common_vocab["token"].combine_chunks(),
            np.append(common_vocab["score"].to_numpy(), 0.0),
        )
    )

    def score_chunk(texts: list[bytes]) -> dict:
        (tokens, offsets), (vocab, scores) = (
            tokenizer.split(texts),
            broadcast_vocab.value,
        )
        vocab_indices = pc.index_in(tokens, vocab).fill_null(len(vocab)).to_numpy()
        is_rare = vocab_indices == len(vocab)
        encoded = tokens.filter(is_rare).dictionary_encode()
        doc_token_keys = (
            arrays.offsets_to_segment_ids(offsets)[is_rare] << 32
            | encoded.indices.to_numpy()
        )
        doc_token_keys, counts = np.unique(doc_token_keys, return_counts=True)
        rare_fields = [
            encoded.dictionary.take(doc_token_keys.astype(np.int32)),
            counts.astype(np.int32),
        ]
        return {
            "n_tokens": np.diff(offsets),
            "common_score": arrays.segment_sums(scores.take(vocab_indices), offsets),
            "rare": arrays.to_list_array(
                pa.StructArray.from_arrays(rare_fields, ["token", "uses"]),
                np.searchsorted(doc_token_keys >> 32, np.arange(len(offsets))),
            ),
        }

    docs = deduplicate_documents(docs.select("doc_id", "text"))
    token_count_type = f"struct<token: {tokenizer.type}, uses: int>"
    schema = f"n_tokens long, common_score double, rare array<{token_count_type}>"
    partial_scores_df = with_computed_columns(
        docs, [encode_utf8("text")], score_chunk, schema, _CHUNK_BYTES
    )
    partial_scores_df = materialize(partial_scores_df.drop("text"))

    rare_df = partial_scores_df.select("doc_id", inline("rare"))
    rare_df = materialize(lookup(rare_df, vocab_df.select("token", "score"), "token"))
    unknown_df = rare_df.where("score IS NULL").drop("score")
    unknown_df = lookup(
        unknown_df, score_unknown(unknown_df.select("token").distinct()), "token"
    )
    rare_df = rare_df.where("score IS NOT NULL").unionByName(
        unknown_df.withColumn("is_unknown", lit(True)), allowMissingColumns=True
    )
    rare_scores_df = rare_df.groupBy("doc_id").agg(
        expr("sum(score * uses) AS rare_score"),
        expr("sum(uses) FILTER (WHERE is_unknown) AS n_unknown"),
    )
    return (
        partial_scores_df.drop("rare")
        .join(rare_scores_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - coalesce(n_unknown, 0) AS n_known",
            "common_score + coalesce(rare_score, 0) AS score",
        )
    )


def get_most_frequent_tokens(vocab_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent tokens, using a filter to avoid a sort.

    The threshold comes from a log-scale histogram with 64 bins per doubling, so at most about
    4,000 bins are collected.
    """
    count_bin = floor(64 * log2("count"))
    for bin_index, n_tokens in sorted(
        vocab_df.groupBy(count_bin).count().collect(), reverse=True
    ):
        limit -= n_tokens
        if limit < 0:
            return vocab_df.where(count_bin > bin_index)
    return vocab_df
