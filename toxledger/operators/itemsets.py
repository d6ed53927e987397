"""Exact frequent itemset mining for pairs and triples, without enumerating each basket's subsets."""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    product,
    shiftright,
    sort_array,
    struct,
)

from toxledger.operators.joins import lookup, generate_pairs_by_key
from toxledger.operators.rows import union_all
from toxledger.sources.scratch import materialize

# Limits on the number of frequent items and candidate triples broadcast to every task.
_MAX_BITMAP_ITEMS = 1_000
_MAX_CANDIDATES = 5_000_000

# Number of candidates a task intersects at once, which bounds its memory usage.
_CANDIDATES_PER_STEP = 2_048


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, min_percent: int
) -> DataFrame:
    """Return the item pairs and triples that meet both ``min_baskets`` and ``min_percent`` support.

    ``basket_items`` must contain distinct, non-null (basket, item) rows. The result has the sorted
    ``items``, the number of ``baskets`` containing them, that number as a fraction of all baskets
    (``support``), and the ``lift`` relative to independent items.
    """
    basket_items = materialize(basket_items.toDF("basket", "item"))
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(basket_count * min_percent / 100))
    item_counts = basket_items.groupBy("item").agg(count("*").alias("item_baskets"))
    frequent_items = materialize(item_counts.where(col("item_baskets") >= min_count))

    itemsets = _mine_itemsets_with_bitmaps(basket_items, frequent_items, min_count)
    if itemsets is None:
        itemsets = _mine_itemsets_with_joins(basket_items, frequent_items, min_count)

    support = col("baskets") / basket_count
    expected_support = product(col("item_baskets") / basket_count)
    exploded = itemsets.withColumn("item", explode("items")).join(
        frequent_items, "item", "left"
    )
    return exploded.groupBy("items", "baskets").agg(
        support.alias("support"), (support / expected_support).alias("lift")
    )


def _mine_itemsets_with_bitmaps(
    basket_items: DataFrame, frequent_items: DataFrame, min_count: int
) -> DataFrame | None:
    """Count all pairs of frequent items, then the triples whose pairs are all frequent.

    This is the fast path. Returns None if there are too many candidates to broadcast.
    """
    items = (
        frequent_items.select("item")
        .limit(_MAX_BITMAP_ITEMS + 1)
        .toArrow()
        .sort_by("item")
    )
    if len(items) > _MAX_BITMAP_ITEMS:
        return None
    item_ids = basket_items.sparkSession.createDataFrame(
        items.append_column("item_no", pa.array(range(len(items)), pa.int32()))
    )
    by_basket = basket_items.join(broadcast(item_ids), "item").groupBy("basket")
    baskets = materialize(
        by_basket.agg(collect_list("item_no").alias("item_nos")).drop("basket")
    )

    def filter_frequent(candidates: np.ndarray) -> DataFrame:
        return _count(baskets, candidates, len(items)).where(
            col("baskets") >= min_count
        )

    pairs = materialize(filter_frequent(np.transpose(np.triu_indices(len(items), 1))))
    triples = _find_candidate_triples([row.item_nos for row in pairs.collect()])
    if triples is None:
        return None
    exploded = pairs.union(filter_frequent(triples)).withColumn(
        "item_no", explode("item_nos")
    )
    by_itemset = exploded.join(broadcast(item_ids), "item_no").groupBy(
        "item_nos", "baskets"
    )
    return by_itemset.agg(sort_array(collect_list("item")).alias("items")).drop(
        "item_nos"
    )


def _find_candidate_triples(pairs: list[list[int]]) -> np.ndarray | None:
    """Return the sorted triples whose three pairs are all in ``pairs``, or None if too many."""
    successors = defaultdict(set)
    for low, high in pairs:
        successors[low].add(high)
    triples = ((a, b, c) for a, b in pairs for c in successors[a] & successors[b])
    candidates = np.fromiter(islice(triples, _MAX_CANDIDATES + 1), dtype=(np.int32, 3))
    return candidates if len(candidates) <= _MAX_CANDIDATES else None


def _count(baskets: DataFrame, candidates: np.ndarray, item_count: int) -> DataFrame:
    """Count the ``baskets`` that contain each itemset (row) in ``candidates``.

    Each task converts every batch of baskets into one bitmap per item, intersects the bitmaps, and
    emits a single partial count per candidate at the end of its partition.
    """
    broadcast_candidates = baskets.sparkSession.sparkContext.broadcast(
        candidates.astype(np.int32)
    )
    chunk_size = _CANDIDATES_PER_STEP

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        itemsets = broadcast_candidates.value
        counts = np.zeros(len(itemsets), dtype=np.int64)
        for batch in batches:
            item_lists = batch.column("item_nos")
            membership = np.zeros(
                (item_count, 64 * math.ceil(len(item_lists) / 64)), dtype=bool
            )
            membership[
                item_lists.flatten().to_numpy(),
                item_lists.value_parent_indices().to_numpy(),
            ] = True
            bitmaps = np.packbits(membership, axis=1).view(np.uint64)
            for offset in range(0, len(itemsets), chunk_size):
                intersection = np.bitwise_and.reduce(
                    bitmaps[itemsets[offset : offset + chunk_size].T]
                )
                counts[offset : offset + chunk_size] += np.bitwise_count(
                    intersection
                ).sum(axis=1, dtype=np.int64)
        nonzero_mask = counts > 0
        item_nos = pa.array(itemsets[nonzero_mask].tolist(), pa.list_(pa.int32()))
        yield pa.record_batch({"item_nos": item_nos, "baskets": counts[nonzero_mask]})

    partial_counts = baskets.mapInArrow(
        count_partition, "item_nos array<int>, baskets bigint"
    )
    return partial_counts.groupBy("item_nos").agg(F.sum("baskets").alias("baskets"))


def _mine_itemsets_with_joins(
    basket_items: DataFrame, frequent_items: DataFrame, min_count: int
) -> DataFrame:
    """Mine itemsets with Eclat (Zaki, 2000), the slower fallback for any number of frequent items.

    Each itemset has one ``bits`` row per 64 baskets. Candidates come from joining two frequent
    itemsets that differ only in their last item, so baskets are never collected into arrays.
    """
    basket_ids = (
        basket_items.select("basket")
        .distinct()
        .withColumn("no", monotonically_increasing_id())
    )
    occurrences = lookup(
        lookup(basket_items, frequent_items, "item", how="left_semi"),
        materialize(basket_ids),
        "basket",
    )
    itemsets = occurrences.groupBy(
        shiftright("no", 6).alias("word"), array("item").alias("items")
    ).agg(expr("bit_or(shiftleft(1L, int(no & 63))) AS bits"))
    frequent_by_size = []
    for size in (1, 2):
        prefix = struct("word", F.slice("items", 1, size - 1).alias("items")).alias(
            "stem"
        )
        candidates = generate_pairs_by_key(
            materialize(itemsets).select(prefix, "items", "bits"), "stem"
        ).selectExpr(
            "stem.word",
            "array_union(a.items, b.items) AS items",
            "a.bits & b.bits AS bits",
        )
        candidates = candidates.where("bits != 0")
        counts = candidates.groupBy("items").agg(
            F.sum(bit_count("bits")).alias("baskets")
        )
        frequent_by_size.append(materialize(counts.where(col("baskets") >= min_count)))
        itemsets = lookup(candidates, frequent_by_size[-1], "items", how="left_semi")
    return union_all(frequent_by_size)
