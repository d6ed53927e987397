"""Unigram language model with additive smoothing, used as a baseline for stronger models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log10

from toxledger.llm.scoring.tallies import (
    MAX_BROADCAST_TOKENS,
    Tokenizer,
    count_tokens,
    sum_token_scores,
)
from toxledger.llm.words import Words


def compute_unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    common_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Score each document with a unigram model trained on ``train_docs``.

    The result has ``doc_id``, ``n_tokens``, ``n_known``, the log10 probability ``score`` and
    ``train_tokens``. Tokens are the ASCII-lowercased words of a text followed by an end marker.
    ``smoothing`` is added to every count, and all unknown words share one extra vocabulary entry.

    Null text is treated as empty, leaving only the end marker. Every row of ``train_docs`` is used.
    Rows of ``docs`` are deduplicated by id, keeping the greatest text, and rows with a null id are
    dropped. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer = Tokenizer(_tokenize_with_end_marker, "binary")
    counts_df = count_tokens(train_docs, tokenizer)
    total_tokens, vocab_size = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    def compute_log_prob(count: Column) -> Column:
        return log10(
            (count + smoothing) / (total_tokens + smoothing * (vocab_size + 1))
        )

    def score_unknown(tokens: DataFrame) -> DataFrame:
        return tokens.withColumn("score", compute_log_prob(lit(0)))

    vocab_df = counts_df.withColumn("score", compute_log_prob(col("count")))
    scores_df = sum_token_scores(
        docs, tokenizer, vocab_df, score_unknown, common_tokens
    )
    return scores_df.withColumn("train_tokens", lit(total_tokens).cast("long"))


def _tokenize_with_end_marker(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    # The end marker is uppercase, so it cannot collide with a lowercased word.
    words = Words([text.lower() + b" END" for text in texts])
    return words.strings(), words.bounds
