"""Join documents to benchmark items on shared seeds, then verify candidate pairs by tiling."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count_if,
    desc,
    explode,
    row_number,
    size,
)

from toxledger.llm.documents import deduplicate_documents, exclude_documents
from toxledger.llm.leaks.seeds import extract_excerpts, tokenize_items
from toxledger.llm.leaks.tiling import find_greedy_tiles
from toxledger.llm.workers import with_computed_columns
from toxledger.operators.joins import fan_out, lookup
from toxledger.sources.scratch import materialize

# A seed shared by more items than this is a common phrase, such as a question template.
_COMMON_PHRASE_ITEM_THRESHOLD = 8

_TILES_SCHEMA = (
    "covered long, tiles array<struct<item_start: long, doc_start: long, length: long>>"
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_percent: int = 50, min_match: int = 4
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs whose tiles cover at least ``min_percent`` of the item.

    Tokens are case-folded words without punctuation, or single characters in scripts without
    spaces. A tile is a match of at least ``min_match`` tokens, or a full match of a shorter item.
    Tiles never overlap. The result includes the covered fraction as ``coverage``, and the
    ``tiles``. Note that an item consisting of one common word matches most documents.

    Null and empty texts match nothing. Items with identical tokens are tiled once and reported
    under each of their ids. ``docs`` is deduplicated by id, keeping the maximum text, and rows with
    a null id are dropped. Other columns are ignored. If either input is empty, the result is empty.
    """
    items = materialize(tokenize_items(benchmark, min_match))
    leaks = _find_distinct_item_leaks(docs, items, min_percent, min_match)
    leaks_with_ids = fan_out(
        leaks, items.select("item_key", "item_id").distinct(), "item_key"
    )
    return leaks_with_ids.select("doc_id", "item_id", "coverage", "tiles")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, min_percent: int = 50, min_match: int = 4
) -> DataFrame:
    """Return the documents in which :func:`find_leaks` finds no leaks, keeping all columns."""
    docs = deduplicate_documents(docs)
    items = tokenize_items(benchmark, min_match)
    return exclude_documents(
        docs, _find_distinct_item_leaks(docs, items, min_percent, min_match)
    )


def _find_distinct_item_leaks(
    docs: DataFrame, items: DataFrame, min_percent: int, min_match: int
) -> DataFrame:
    """Find the leaks of each distinct item, keyed by ``item_key``."""
    items = materialize(items.drop("item_id").distinct())
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    candidate_docs = materialize(extract_excerpts(docs, items, min_match)).where(
        size("seeds") > 0
    )

    hits = candidate_docs.select(
        "doc_id", explode(array_distinct("seeds")).alias("seed")
    )
    hits = hits.join(_build_seed_index(items, min_percent, min_match), "seed")
    pairs = (
        hits.groupBy("doc_id", "item_key", "needed").count().where("count >= needed")
    )
    pairs = pairs.join(candidate_docs.drop("seeds"), "doc_id").join(
        items.drop("seeds"), "item_key"
    )

    def compute_tiles(*columns: list[np.ndarray]) -> dict:
        tiles = [_tile_excerpt(*pair, min_match) for pair in zip(*columns)]
        return {
            "covered": [
                sum(length for *_, length in pair_tiles) for pair_tiles in tiles
            ],
            "tiles": tiles,
        }

    tiled = with_computed_columns(
        pairs,
        [col(c) for c in ("excerpt", "positions", "tokens")],
        compute_tiles,
        _TILES_SCHEMA,
    )
    item_size = size("tokens").alias("size")
    tiled = materialize(
        tiled.select("doc_id", "item_key", item_size, "covered", "tiles")
    )
    leaks = tiled.where(100 * col("covered") >= min_percent * col("size"))
    return leaks.selectExpr("doc_id", "item_key", "covered / size AS coverage", "tiles")


def _build_seed_index(items: DataFrame, min_percent: int, min_match: int) -> DataFrame:
    """Build an inverted index of ``seed`` occurrences, with the hits ``needed`` for each item.

    Each matched occurrence covers at most ``min_match`` tokens, which gives a lower bound on the
    number of hits in a leak. Up to ``needed - 1`` occurrences can be pruned if the bound is lowered
    by the same amount. Pruning common phrases this way avoids a many-to-many join explosion between
    documents and items without missing any leaks.
    """
    min_hits = ceil(min_percent * size("tokens") / (100 * min_match)).alias("needed")
    postings = items.select("item_key", min_hits, explode("seeds").alias("seed"))
    postings = lookup(postings, postings.groupBy("seed").count(), "seed")
    item_window = Window.partitionBy("item_key")
    frequency_rank = row_number().over(item_window.orderBy(desc("count"), "seed"))
    is_pruned = (col("count") > _COMMON_PHRASE_ITEM_THRESHOLD) & (
        frequency_rank < col("needed")
    )
    postings = postings.withColumn("waived", is_pruned)
    postings = postings.withColumn(
        "needed", col("needed") - count_if("waived").over(item_window)
    )
    return postings.where("NOT waived").select("seed", "item_key", "needed")


def _tile_excerpt(
    excerpt: np.ndarray, positions: np.ndarray, item_tokens: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    doc_tokens = np.insert(excerpt.astype(object), gaps, None)
    doc_positions = np.insert(positions, gaps, -1)
    tiles = sorted(
        find_greedy_tiles(
            item_tokens.tolist(), doc_tokens, min(min_match, len(item_tokens))
        )
    )
    return [
        (item_start, int(doc_positions[text_start]), length)
        for item_start, text_start, length in tiles
    ]
