"""Candidate generation for hot buckets: many similar documents, mostly below the match threshold.

Pages generated from one template nearly all share LSH table keys, so their buckets are split
further by recursive prefix filtering. Shingles that occur in exactly the same documents form an
*atom*, and atoms are ordered by ascending document frequency. A pair belongs to the bucket keyed by
its first shared atoms, and a document can skip only a limited number of its atoms before too few
remain to reach the threshold. The split therefore loses no matches.

Within a bucket, documents are compared by parity bitmaps, whose Hamming distance is a lower bound
on that of their sets (Sandes, Teodoro and Melo, "Bitmap filter", 2020). Only documents that pass
this filter need their full shingle sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from toxledger.llm import arrays, meetings
from toxledger.llm.neardup.components import find_min_reachable_nodes
from toxledger.llm.neardup.signatures import join_buckets
from toxledger.llm.workers import with_computed_columns
from toxledger.operators.joins import lookup
from toxledger.operators.rows import union_all
from toxledger.sources.scratch import materialize

# Early splits multiply the entries before later ones pay off, so let work grow by this factor.
_WORK_BUDGET_FACTOR = 4.0

# A split must reduce the average bucket size per entry to at most this fraction.
_SPLIT_PROGRESS_RATIO = 0.75

_SHINGLES_PER_WORD = 32
_BUCKET_KEY = ["bucket"]


def build_candidate_cells(
    hot_docs: DataFrame, sets: DataFrame, min_percent: int, block_weight: float
) -> DataFrame:
    """Return ``cell`` and ``doc_id`` rows such that matching ``hot_docs`` share a cell.

    Documents already in the same ``component`` may not share one. A cell's weight is at most about
    twice ``block_weight``.
    """
    members = _with_root_buckets(hot_docs).join(
        sets.select("doc_id", "shingles"), "doc_id"
    )
    members = materialize(_with_bitmaps_and_atoms(members, min_percent))
    bitmaps = members.select("doc_id", "n_shingles", "bitmap")
    entries = lookup(_find_leaf_entries(members, block_weight), bitmaps, "doc_id")

    def compare(rows: pa.Table, n_left: int) -> pa.Table:
        return _cluster_by_bitmap(rows, n_left, min_percent)

    replicated = meetings.invite(entries, "doc_id", block_weight)
    return meetings.compare_block_pairs(
        replicated, _BUCKET_KEY, compare, "cell long, doc_id long"
    ).distinct()


def _with_root_buckets(hot_docs: DataFrame) -> DataFrame:
    """Merge ``party`` groups that share a rare shingle into one ``bucket`` and add set size stats."""
    rare_shingles = materialize(
        hot_docs.select("party", explode("rare").alias("shingle")).distinct()
    )
    links = join_buckets(
        rare_shingles, rare_shingles.groupBy("shingle").min("party"), "shingle"
    ).drop("shingle")
    bucketed = lookup(
        hot_docs.drop("rare"),
        find_min_reachable_nodes(links).toDF("party", "root"),
        "party",
    )
    bucketed = bucketed.withColumn("bucket", coalesce("root", "party"))
    size_stats = bucketed.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest"),
        ceil(avg("n_shingles") / _SHINGLES_PER_WORD).alias("words"),
    )
    return lookup(bucketed, size_stats, "bucket")


def _with_bitmaps_and_atoms(members: DataFrame, min_percent: int) -> DataFrame:
    """Add each document's ``bitmap``, ``atoms`` and the minimum overlap ``needed`` for a match.

    An atom's ``size`` is its shingle count, and ``rest`` is the total size of it and all later atoms.
    """
    members = materialize(members)
    doc_shingles = members.select("doc_id", explode("shingles").alias("shingle"))
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias("atom")
    )
    shared_shingles = join_buckets(
        doc_shingles, shingle_stats.where("holders > 1"), "shingle"
    )
    atoms = shared_shingles.groupBy("doc_id", "holders", "atom").agg(
        count("*").alias("size")
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(desc("holders"), desc("atom"))
    atoms = atoms.withColumn("rest", F.sum("size").over(suffix_window))
    sorted_atoms = sort_array(collect_list(struct("rest", "atom", "size")), asc=False)

    min_match_size = greatest("smallest", ceil(col("n_shingles") * min_percent / 100))
    min_overlap = ceil(
        (col("n_shingles") + min_match_size) * min_percent / (100 + min_percent)
    )
    inputs = [col("shingles"), col("words")]
    with_bitmaps = with_computed_columns(
        members, inputs, _build_bitmaps, "bitmap array<long>"
    ).drop("shingles")
    with_bitmaps = with_bitmaps.withColumns(
        {"needed": min_overlap, "clique": col("component")}
    )
    return with_bitmaps.join(
        atoms.groupBy("doc_id").agg(sorted_atoms.alias("atoms")), "doc_id"
    )


def _find_leaf_entries(members: DataFrame, block_weight: float) -> DataFrame:
    """Split buckets until they are small enough or splitting stops helping; return their entries."""
    entry_cols = ["bucket", "doc_id", "clique", "weight", "needed"]
    leaves = []
    entries = members.selectExpr(
        *entry_cols, "0 AS passed", "0 AS matched", f"{_WORK_BUDGET_FACTOR}D AS allowed"
    )
    sizes = materialize(
        meetings.compute_comparable_bucket_sizes(entries, _BUCKET_KEY, col("weight"))
    )
    while True:
        entries = materialize(meetings.with_bucket_sizes(entries, sizes, _BUCKET_KEY))
        oversized = entries.where(col("strays") > block_weight)
        if oversized.isEmpty():
            break
        children = _expand_child_entries(
            lookup(oversized, members.select("doc_id", "atoms"), "doc_id")
        )
        children = materialize(
            children.select("parent", *entry_cols, "passed", "matched")
        )
        sizes = materialize(
            meetings.compute_comparable_bucket_sizes(
                children, ["parent", *_BUCKET_KEY], col("weight")
            )
        )
        splits = materialize(_select_useful_splits(oversized, sizes, block_weight))
        leaves.append(
            lookup(entries, splits.selectExpr("parent AS bucket"), "bucket", how="anti")
        )
        entries, sizes = lookup(children, splits, "parent", how="inner"), sizes.drop(
            "parent"
        )
    output_cols = ["bucket", "doc_id", "clique", "total", "strays", "main_clique"]
    return union_all(df.select(*output_cols) for df in [*leaves, entries])


def _expand_child_entries(entries: DataFrame) -> DataFrame:
    """Emit a child entry for each atom that could be the next one shared with a matching document."""
    remaining_atoms = F.slice("atoms", col("passed") + 1, size("atoms"))
    candidate_atoms = F.filter(
        remaining_atoms, lambda atom: col("matched") + atom["rest"] >= col("needed")
    )
    return entries.select(
        "*", posexplode(candidate_atoms).alias("skipped", "next")
    ).withColumns(
        {
            "parent": col("bucket"),
            "bucket": xxhash64("bucket", "next.atom"),
            "passed": col("passed") + col("skipped") + 1,
            "matched": col("matched") + col("next.size"),
        }
    )


def _select_useful_splits(
    entries: DataFrame, child_sizes: DataFrame, block_weight: float
) -> DataFrame:
    """Return each ``parent`` worth splitting, with its children's work budget as ``allowed``."""

    def estimate_work() -> Column:
        # Shuffling an entry costs about as much as comparing it with a quarter of a block.
        return col("total").cast("double") * (col("strays") + block_weight / 4)

    # If the atoms shared so far suffice for a match, a pair may share no others, so do not split.
    is_complete = bool_or(col("matched") >= col("needed")).alias("is_complete")
    parents = entries.groupBy(
        col("bucket").alias("parent"), "total", "strays", "allowed"
    )
    avg_child_size = F.sum(col("total").cast("double") * col("strays")) / F.sum("total")
    child_stats = child_sizes.groupBy("parent").agg(
        F.sum(estimate_work()).alias("work"), avg_child_size.alias("usual")
    )
    split_stats = (
        parents.agg(is_complete)
        .join(child_stats, "parent", "left")
        .fillna(1, ["work", "usual"])
    )
    split_stats = split_stats.withColumn(
        "allowed", col("allowed") * estimate_work() / col("work")
    )
    is_useful = (col("allowed") >= 1) & (
        col("usual") <= _SPLIT_PROGRESS_RATIO * col("strays")
    )
    return split_stats.where(is_useful & ~col("is_complete")).select(
        "parent", "allowed"
    )


def _build_bitmaps(sets: list[np.ndarray], words: list[int]) -> dict:
    """Build a parity bitmap of ``words`` 64-bit words per set, flipping one bit per shingle."""
    offsets = arrays.lengths_to_offsets(words)
    shingles = np.concatenate(sets)
    set_ids = arrays.offsets_to_segment_ids(
        arrays.lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    )
    bitmaps = np.zeros(offsets[-1], np.int64)
    word_indices = offsets[set_ids] + (shingles >> 6) % np.array(words)[set_ids]
    np.bitwise_xor.at(bitmaps, word_indices, 1 << (shingles & 63))
    return {"bitmap": arrays.to_list_array(bitmaps, offsets)}


def _cluster_by_bitmap(rows: pa.Table, n_left: int, min_percent: int) -> pa.Table:
    """Cluster a block pair's documents into cells, connecting pairs that pass the bitmap filter."""
    ids, cliques, sizes = (
        rows[name].to_numpy() for name in ("doc_id", "clique", "n_shingles")
    )
    bitmaps = (
        rows["bitmap"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    right_start = n_left % len(rows)
    distances = np.zeros((n_left, len(rows) - right_start), np.int32)
    for word in bitmaps.view(np.uint64).T.copy():
        distances += np.bitwise_count(word[:n_left, None] ^ word[right_start:])

    slack = sizes * (100 - min_percent)
    max_distances = (slack[:n_left, None] + slack[right_start:]) // (100 + min_percent)
    left, right = np.nonzero(distances <= max_distances)
    is_cross_clique = cliques[left] != cliques[right + right_start]
    labels = arrays.connected_component_labels(
        np.arange(len(rows)),
        left[is_cross_clique],
        right[is_cross_clique] + right_start,
    )
    # Derive the cell id from its members, so a cell found in several buckets is verified only once.
    cell_ids = np.zeros(len(rows), np.uint64)
    np.add.at(cell_ids, labels, arrays.mix64(ids.view(np.uint64) + arrays.GOLDEN_GAMMA))
    cells = pa.table({"cell": cell_ids[labels].view(np.int64), "doc_id": ids})
    return cells.filter(np.bincount(labels)[labels] > 1)
