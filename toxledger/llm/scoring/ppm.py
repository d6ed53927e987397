"""Byte-level prediction by partial matching (Cleary and Witten, 1984), pretrained on a corpus.

Each byte is predicted from the longest context in the trie. If the byte never followed that
context, the model encodes an escape and backs off to the next shorter context, excluding bytes
already ruled out. The escape count is the context's number of distinct successors (Moffat's
method C).

The trie is stored as two DataFrames, so its size is unbounded. Each path is packed into one
integer: a leading 1 bit followed by nine bits per symbol, oldest first. Symbol 256 pads the start
of a text and marks its end.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log2,
    shiftright,
    sort_array,
    struct,
    when,
)

from toxledger.llm import arrays
from toxledger.llm.scoring.tallies import (
    MAX_BROADCAST_TOKENS,
    Tokenizer,
    count_tokens,
    sum_token_scores,
)
from toxledger.operators.joins import lookup
from toxledger.sources.scratch import materialize

MAX_ORDER = 5

_BOUNDARY_SYMBOL = 256
_ALPHABET_SIZE = 257
_SYMBOL_BITS = 9


@dataclass(frozen=True)
class ContextTrie:
    """Counts for contexts of up to ``order`` bytes.

    ``edges`` has the ``count`` of each ``path``, which is a context plus a successor symbol.
    ``nodes`` has one row per ``context`` with its ``total`` count, its number of distinct
    successors (``followers``), and their total count in the next shorter context (``excluded``).
    """

    order: int
    edges: DataFrame
    nodes: DataFrame


def train_trie(docs: DataFrame, order: int = 4) -> ContextTrie:
    """Count all contexts in each full ``text``. Every row is used; null text is treated as empty."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    paths_df = _explode_path_suffixes(count_tokens(docs, _make_tokenizer(order)), order)
    edges_df = materialize(
        paths_df.groupBy("path", "order").agg(F.sum("count").alias("count"))
    )

    backoff_counts_df = edges_df.select(
        col("path").alias("shorter"), col("count").alias("count_below")
    )
    keyed_edges_df = edges_df.withColumn(
        "shorter", _truncate_path(col("path"), col("order"))
    )
    nodes_df = (
        lookup(keyed_edges_df, backoff_counts_df, "shorter")
        .groupBy(_extract_context())
        .agg(
            F.sum("count").alias("total"),
            count("*").alias("followers"),
            F.sum(coalesce("count_below", lit(0))).alias("excluded"),
        )
    )
    return ContextTrie(order, edges_df, materialize(nodes_df))


def compute_code_lengths(
    docs: DataFrame, trie: ContextTrie, common_tokens: int = MAX_BROADCAST_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the ``bits`` to encode each full text and its end marker.

    ``common_tokens`` limits how many tokens are broadcast and does not affect the result.

    Null text is treated as empty, so only its end marker is encoded. A trie with no training text
    gives a uniform distribution over symbols. Rows are deduplicated by id, keeping the greatest
    text, and rows with a null id are dropped. Other columns are ignored, and empty input gives
    empty output.
    """
    max_order_edges_df = trie.edges.where(col("order") == trie.order).select(
        "*", _extract_context()
    )
    bits = log2(
        (col("total") + _escape_weight(col("followers"), lit(0))) / col("count")
    )
    vocab_df = max_order_edges_df.join(trie.nodes, "context")
    vocab_df = materialize(
        vocab_df.select(col("path").alias("token"), "count", bits.alias("score"))
    )
    score_unknown = partial(_compute_bits_with_escapes, trie)
    scores_df = sum_token_scores(
        docs, _make_tokenizer(trie.order), vocab_df, score_unknown, common_tokens
    )
    return scores_df.selectExpr("doc_id", "n_tokens - 1 AS n_bytes", "score AS bits")


def _compute_bits_with_escapes(trie: ContextTrie, tokens: DataFrame) -> DataFrame:
    """Score each token by backing off from its longest context until its last symbol is found."""
    backoff_df = _explode_path_suffixes(tokens, trie.order).select(
        "*", _extract_context()
    )
    backoff_df = lookup(
        lookup(backoff_df, trie.nodes, "context"), trie.edges.drop("order"), "path"
    )
    node = struct("order", "total", "followers", "excluded", "count")
    backoff_chain = sort_array(
        collect_list(when(col("total").isNotNull(), node)), asc=False
    )

    def make_state(
        bits: Column, found: Column, followers: Column, excluded: Column
    ) -> Column:
        fields = {
            "bits": bits,
            "found": found,
            "followers": followers,
            "excluded": excluded,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def back_off(acc: Column, node: Column) -> Column:
        escape_weight = _escape_weight(node["followers"], acc["followers"])
        total_weight = node["total"] - acc["excluded"] + escape_weight
        # If every successor is excluded, the escape has probability 1 and costs no bits.
        bits = when(
            total_weight > 0,
            log2(total_weight / coalesce(node["count"], escape_weight)),
        ).otherwise(0)
        found = node["count"].isNotNull()
        next_state = make_state(
            acc["bits"] + bits, found, node["followers"], node["excluded"]
        )
        return when(acc["found"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        uniform_bits = log2(_ALPHABET_SIZE - acc["followers"])
        return acc["bits"] + when(acc["found"], 0).otherwise(uniform_bits)

    zero = lit(0).cast("long")
    bits = aggregate(
        backoff_chain, make_state(lit(0.0), lit(False), zero, zero), back_off, finish
    )
    return backoff_df.groupBy("token").agg(bits.alias("score"))


def _escape_weight(n_successors: Column, n_excluded: Column) -> Column:
    """Return the escape weight, which is zero if every symbol has followed the context."""
    return when(n_successors < _ALPHABET_SIZE, n_successors - n_excluded).otherwise(0)


def _extract_context() -> Column:
    return shiftright("path", _SYMBOL_BITS).alias("context")


def _truncate_path(path: Column, n_symbols: Column) -> Column:
    leading_bit = call_function(
        "shiftleft", lit(1).cast("long"), n_symbols * _SYMBOL_BITS
    )
    return path.bitwiseAND(leading_bit - 1) + leading_bit


def _explode_path_suffixes(tokens: DataFrame, order: int) -> DataFrame:
    exploded_df = tokens.withColumn("order", explode(lit(list(range(order + 1)))))
    return exploded_df.withColumn(
        "path", _truncate_path(col("token"), col("order") + 1)
    )


def _make_tokenizer(order: int) -> Tokenizer:
    return Tokenizer(partial(_compute_longest_paths, order=order), "long")


def _compute_longest_paths(
    texts: list[bytes], order: int
) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and end marker with its full context. Return the paths and per-text offsets."""
    offsets = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16)
    symbols[offsets[1:] - 1] = _BOUNDARY_SYMBOL
    history = [symbols]
    for _ in range(order):
        history.append(np.roll(history[-1], 1))
        history[-1][offsets[:-1]] = _BOUNDARY_SYMBOL
    paths = np.ones(len(symbols), np.int64)
    for lagged_symbols in reversed(history):
        paths <<= _SYMBOL_BITS
        paths |= lagged_symbols
    return pa.array(paths), offsets
