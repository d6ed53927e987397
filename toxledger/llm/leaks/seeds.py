"""Compute seeds: hashes of minimum-length matches, used as the document-to-item join key."""

import math
import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    collect_set,
    explode,
    expr,
    least,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

from toxledger.llm import arrays
from toxledger.llm.words import ALPHANUMERIC, Words
from toxledger.llm.workers import with_computed_columns, encode_utf8

# Caps the Bloom filter at 2**MAX_FILTER_BITS 64-bit blocks (32 MB).
MAX_FILTER_BITS = 22

# Non-ASCII whitespace and punctuation.
_UNICODE_PUNCTUATION_PATTERN = re.compile("[\xa0-\xbf -⁯　-〿！-／：-＠]")

# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U000323af]")


def tokenize_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Compute each item's ``tokens``, ``seeds`` and an ``item_key`` shared by duplicate items.

    An item with fewer than ``min_match`` tokens gets a single seed covering all of its tokens.
    """

    def tokenize_batch(texts: list[bytes]) -> dict:
        tokens, offsets = _tokenize(texts)
        lengths = np.diff(offsets)
        widths = np.arange(1, min_match + 1)
        seeds, is_full_window = _compute_seeds(tokens, offsets, widths)
        seed_mask = is_full_window & (
            np.repeat(np.minimum(lengths, min_match), lengths)[:, None] == widths
        )
        return {
            "tokens": _to_list_array(tokens, offsets),
            "seeds": _to_filtered_list_array(seeds, seed_mask, offsets),
        }

    items = benchmark.select("item_id", "text")
    items = with_computed_columns(
        items,
        [encode_utf8("text")],
        tokenize_batch,
        "tokens array<long>, seeds array<long>",
    )
    return items.withColumn("item_key", xxhash64("tokens")).drop("text")


def extract_excerpts(docs: DataFrame, items: DataFrame, min_match: int) -> DataFrame:
    """Reduce each text to the ``seeds`` that may match an item and the ``excerpt`` they cover.

    ``positions`` holds the original index of each excerpt token. Tiles can only contain these
    tokens, so the full texts need not be shuffled. A benchmark that saturates the Bloom filter only
    makes the excerpts longer.
    """
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    item_widths = items.agg(collect_set(least(size("tokens"), lit(min_match)))).first()[
        0
    ]
    widths = sorted({*item_widths, min_match} - {0})

    def extract_batch(texts: list[bytes]) -> dict:
        tokens, offsets = _tokenize(texts)
        seeds, is_full_window = _compute_seeds(tokens, offsets, widths)
        block = bloom_filter.value[
            (seeds >> 18).view(np.int64) & (len(bloom_filter.value) - 1)
        ]
        probe1, probe2, probe3 = (
            block >> (seeds >> shift & 63) for shift in (0, 6, 12)
        )
        hits = is_full_window & (probe1 & probe2 & probe3 & 1).astype(bool)
        is_covered = np.any(
            [arrays.window_coverage_mask(*args) for args in zip(hits.T, widths)], axis=0
        )
        return {
            "seeds": _to_filtered_list_array(seeds, hits, offsets),
            "excerpt": _to_filtered_list_array(tokens, is_covered, offsets),
            "positions": _to_filtered_list_array(
                arrays.ranges(0, np.diff(offsets)), is_covered, offsets
            ),
        }

    schema = "seeds array<long>, excerpt array<long>, positions array<long>"
    return with_computed_columns(
        docs.select("doc_id", "text"), [encode_utf8("text")], extract_batch, schema
    ).drop("text")


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. Each seed sets the bits given by its three low 6-bit fields."""
    seeds = items.select(explode("seeds").alias("seed"))
    num_blocks = 1 << min(MAX_FILTER_BITS, (4 * seeds.count()).bit_length())
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    block_index = (
        shiftrightunsigned("seed", 18).bitwiseAND(num_blocks - 1).alias("number")
    )
    nonzero_blocks = (
        seeds.groupBy(block_index).agg(bit_or(expr(mask_expr)).alias("block")).toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[nonzero_blocks["number"].to_numpy()] = nonzero_blocks["block"].to_numpy()
    return blocks.view(np.uint64)


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets that delimit each text."""
    words = Words(
        [text if text.isascii() else _normalize_text(text) for text in texts],
        ALPHANUMERIC,
        True,
    )
    return words.hashes(), words.bounds


def _compute_seeds(
    tokens: np.ndarray, offsets: np.ndarray, widths: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return the seed for each start token and width, and a mask of the seeds within one text."""
    seeds = np.column_stack([arrays.window_hashes(tokens, width) for width in widths])
    return seeds, np.column_stack(
        [arrays.full_window_mask(offsets, width) for width in widths]
    )


def _normalize_text(text: bytes) -> bytes:
    normalized = _UNICODE_PUNCTUATION_PATTERN.sub(
        " ", text.decode(errors="replace").casefold()
    )
    return _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", normalized).encode()


def _to_list_array(values: np.ndarray, offsets: np.ndarray):
    return arrays.to_list_array(values.view(np.int64), offsets)


def _to_filtered_list_array(values: np.ndarray, mask: np.ndarray, offsets: np.ndarray):
    counts = arrays.segment_sums(mask.ravel(), offsets * math.prod(mask.shape[1:]))
    return _to_list_array(values[mask], arrays.lengths_to_offsets(counts))
