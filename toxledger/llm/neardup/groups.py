"""Turn MinHash candidates into verified near-duplicate groups without enumerating bucket pairs.

Each candidate joins the candidate group (``family``) led by the smallest document id it shares an
LSH table key with. Groups are partitioned into *cells* of bounded size, each with a copy of the
leader, and verified per cell. This resolves a duplicate group of any size in linear work.

Documents that still share a key with another component are serialized into *blocks*, which compress
well for near duplicates, and two blocks are compared if they could contain a matching pair. Blocks
from hot buckets, such as pages generated from one template, are not compared with each other:
:mod:`.crowds` generates their candidates per document instead. No candidate link is lost.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from toxledger.llm.documents import deduplicate_documents, exclude_documents
from toxledger.llm.neardup import signatures
from toxledger.llm.neardup.components import find_min_reachable_nodes
from toxledger.llm.neardup.crowds import build_candidate_cells
from toxledger.llm.neardup.signatures import (
    TensoredBanding,
    explode_table_keys,
    join_buckets,
)
from toxledger.llm.neardup.verification import VerificationCell
from toxledger.llm.packing import serialize_batch, unpack
from toxledger.operators.joins import fan_out, lookup
from toxledger.sources.scratch import materialize

# Added to a document's shingle count to get its weight. This also caps the documents per cell.
_DOCUMENT_BASE_WEIGHT = 200
_SMALL_CELL_WEIGHT = 10_000

# A probe-side ``party`` is a hot bucket if it would fill more than this many maximum-weight blocks.
_HOT_BUCKET_BLOCKS = 2

_LINKS_SCHEMA = "component long, merged long"


def find_near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
    cell_weight: int = 300_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_percent``. Every link is verified on the full sets of 64-bit shingle hashes. A pair exactly
    at the threshold is missed with ``miss_probability``, and more similar pairs far less often.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    ``cell_weight`` only limits task size.

    Null or empty texts are never linked. Rows are deduplicated by id, keeping the maximum text, and
    rows with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    docs = deduplicate_documents(docs.select(col("doc_id").cast("long"), "text"))
    banding = TensoredBanding.for_similarity(min_percent / 100, miss_probability)
    doc_signatures = materialize(
        signatures.compute_signatures(docs, shingle_words, banding)
    )
    canonical_ids = (
        doc_signatures.where("n_shingles > 0").groupBy("fingerprint").min("doc_id")
    )
    canonical_ids = canonical_ids.toDF("fingerprint", "original")
    canonical_docs = doc_signatures.join(
        canonical_ids, col("doc_id") == col("original"), "left_semi"
    )

    candidates = materialize(signatures.find_shared_half_keys(canonical_docs))
    members = materialize(
        _assign_candidate_groups(candidates).join(
            doc_signatures.drop("fingerprint"), "doc_id"
        )
    )
    members = _split_groups_by_weight(
        members, "family", min(cell_weight, _compute_balanced_cell_weight(members))
    )
    members = members.withColumn("cell", xxhash64("family", "part"))
    shingle_sets = materialize(
        signatures.with_shingles(docs.join(members, "doc_id"), shingle_words)
    )

    initial_components = find_min_reachable_nodes(
        _link_candidate_groups(shingle_sets, min_percent)
    )
    labeled = _relabel_components(
        candidates.withColumn("component", col("doc_id")), initial_components
    )
    unresolved = materialize(
        _with_rare_shingles(
            materialize(_find_unresolved_docs(labeled)), shingle_sets, min_percent
        )
    )
    links = _link_unresolved_docs(unresolved, shingle_sets, min_percent, cell_weight)

    groups = lookup(doc_signatures.drop("halves"), canonical_ids, "fingerprint")
    groups = groups.withColumn("component", coalesce("original", "doc_id"))
    groups = _relabel_components(
        _relabel_components(groups, initial_components), find_min_reachable_nodes(links)
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Drop near duplicates, keeping all columns. See :func:`find_near_duplicate_groups` for options."""
    docs = deduplicate_documents(docs)
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, **options).where("NOT kept")
    )


def _assign_candidate_groups(candidates: DataFrame) -> DataFrame:
    keys = explode_table_keys(candidates)
    buckets = keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    members = join_buckets(keys, buckets.where("size > 1"), "key")
    return members.groupBy("doc_id").agg(F.min("leader").alias("family"))


def _document_weight() -> Column:
    return col("n_shingles") + _DOCUMENT_BASE_WEIGHT


def _compute_total_weight(members: DataFrame) -> int:
    return members.agg(F.sum(_document_weight())).first()[0] or 0


def _compute_balanced_cell_weight(members: DataFrame) -> float:
    """Return the weight that yields one cell per shuffle partition, floored to avoid tiny cells."""
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(_SMALL_CELL_WEIGHT, _compute_total_weight(members) / n_partitions)


def _split_groups_by_weight(
    members: DataFrame, group_col: str, cell_weight: int
) -> DataFrame:
    """Hash-partition each group into ``parts`` of bounded weight and add each document's ``part``."""
    part_counts = members.groupBy(group_col).agg(
        ceil(F.sum(_document_weight()) / cell_weight).alias("parts")
    )
    return lookup(members, part_counts, group_col).withColumn(
        "part", pmod(xxhash64("doc_id"), "parts")
    )


def _link_candidate_groups(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Link each document to the smallest document id it is connected to within its cell."""
    cells = shingle_sets.select(
        col("family").alias("doc_id"), col("cell").alias("host")
    ).distinct()
    leaders = (
        shingle_sets.join(cells, "doc_id")
        .where("host != cell")
        .withColumn("cell", col("host"))
    )
    rows = shingle_sets.unionByName(leaders.drop("host"))
    return _link_cells(
        rows.withColumn("component", col("doc_id")), col("cell"), min_percent
    )


def _link_cells(rows: DataFrame, batch_key: Column, min_percent: int) -> DataFrame:
    """Find links within each ``cell``, verifying cells separately in one call per ``batch_key``."""

    def verify_cells(members: pa.Table) -> pa.Table:
        members = members.sort_by("cell")
        return VerificationCell(members, min_percent).links_within(
            members["cell"].to_numpy()
        )

    batched = rows.select(
        batch_key.alias("bundle"), "cell", "component", "halves", "shingles"
    )
    return batched.groupBy("bundle").applyInArrow(verify_cells, _LINKS_SCHEMA)


def _find_unresolved_docs(labeled: DataFrame) -> DataFrame:
    """Return documents that share a key with another component, with their component's ``rank``.

    Larger components rank higher, and only the lower-ranked side of a pair is the probe side
    (``asks``). A few outliers are thus compared against a very large group, but the group is never
    compared against itself. Documents that probe the same component share a ``party`` id, as do
    the non-probing documents of a component.
    """
    magnitude = shiftleft(floor(log2(count("*"))), 56)
    rank = magnitude + shiftrightunsigned(xxhash64("component"), 8)
    ranks = labeled.groupBy("component").agg(rank.alias("rank"))
    keys = explode_table_keys(materialize(lookup(labeled, ranks, "component")))
    buckets = keys.groupBy("key").agg(
        F.min("rank").alias("lowest"), F.max("rank").alias("highest")
    )
    cross_component = join_buckets(keys, buckets.where("lowest < highest"), "key")
    is_probe = col("rank") < F.max("highest")
    group_id = xxhash64(F.max("highest"), is_probe).alias("party")
    return cross_component.groupBy("doc_id", "component", "rank").agg(
        is_probe.alias("asks"), group_id
    )


def _with_rare_shingles(
    unresolved: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Add enough of each document's rarest shingles that any match must contain one of them.

    This is the prefix filter of Chaudhuri, Ganti and Kaushik (2006). Shingles unique to one document
    are omitted, and a document with an empty prefix cannot match and is dropped. This removes, for
    example, documents that only share a passage.
    """
    doc_shingles = shingle_sets.join(unresolved, "doc_id", "left_semi").select(
        "doc_id", explode("shingles")
    )
    doc_frequencies = doc_shingles.groupBy("col").count().where("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "col")))["col"]
    by_document = join_buckets(doc_shingles, doc_frequencies, "col").groupBy("doc_id")
    shared_shingles = by_document.agg(rarest_first.alias("rare"))
    prefix_length = size("rare") - ceil(col("n_shingles") * min_percent / 100) + 1
    joined = unresolved.join(
        shingle_sets.select("doc_id", "n_shingles"), "doc_id"
    ).join(shared_shingles, "doc_id")
    return joined.where(prefix_length > 0).withColumn(
        "rare", F.slice("rare", 1, prefix_length.cast("int"))
    )


def _link_unresolved_docs(
    unresolved: DataFrame, shingle_sets: DataFrame, min_percent: int, cell_weight: int
) -> DataFrame:
    """Find all links between the components that remain after verifying the candidate groups."""
    shingle_sets = shingle_sets.select("doc_id", "halves", "shingles")
    block_weight = min(cell_weight, _compute_balanced_cell_weight(unresolved))
    is_hot = col("asks") & (
        col("parts") * block_weight > _HOT_BUCKET_BLOCKS * cell_weight
    )
    partitioned = materialize(
        _split_groups_by_weight(unresolved, "party", block_weight).withColumn(
            "crowded", is_hot
        )
    )
    links = _link_blocks(materialize(_blocks(partitioned, shingle_sets)), min_percent)
    hot_docs = partitioned.where("crowded").withColumn("weight", _document_weight())
    if hot_docs.isEmpty():
        return links

    doc_metadata = hot_docs.select("doc_id", "component", "n_shingles")
    candidates = materialize(
        lookup(
            build_candidate_cells(hot_docs, shingle_sets, min_percent, block_weight),
            doc_metadata,
            "doc_id",
        )
    )
    # Most of these cells hold a single pair, so batch many cells per call.
    batch_key = pmod(
        "cell", lit(math.ceil((_compute_total_weight(candidates) + 1) / block_weight))
    )
    return links.union(
        _link_cells(lookup(candidates, shingle_sets, "doc_id"), batch_key, min_percent)
    )


def _blocks(partitioned: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Build one block per ``(party, part)``: serialized ``content``, rank range, distinct shingles."""
    block_members = partitioned.withColumn("block", xxhash64("party", "part")).join(
        shingle_sets, "doc_id"
    )

    def summarize_block(members: pa.Table) -> pa.Table:
        (batch,) = members.combine_chunks().to_batches()
        min_rank, max_rank = pc.min_max(batch["rank"]).values()
        summary = {name: batch[name][0] for name in ("block", "asks", "crowded")}
        summary |= {"lowest": min_rank, "highest": max_rank}
        summary |= {
            name: batch[name].flatten().unique().to_numpy()
            for name in ("shingles", "rare")
        }
        summary["content"] = serialize_batch(
            batch.select(["component", "halves", "shingles"])
        )
        return pa.Table.from_pylist([summary])

    schema = """block long, asks boolean, crowded boolean, lowest long, highest long,
        shingles array<long>, rare array<long>, content binary"""
    return block_members.groupBy("block").applyInArrow(summarize_block, schema)


def _link_blocks(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Link components by comparing each probe block to higher-ranked blocks with its rare shingles."""
    probes = blocks.where("asks").withColumn("shingle", explode("rare"))
    # The join key includes the target's ``crowded`` flag, so two hot blocks are never paired.
    target_flags = explode(array_distinct(array(lit(False), ~col("crowded"))))
    join_key = "xxhash64(shingle, crowded) AS key"
    probes = probes.withColumn("crowded", target_flags).selectExpr(
        "block AS guest", "lowest", join_key
    )
    block_shingles = blocks.withColumn("shingle", explode("shingles"))
    hits = fan_out(
        block_shingles.selectExpr("block AS host", "highest", join_key), probes, "key"
    )
    block_pairs = hits.where("lowest < highest").select("guest", "host").distinct()
    for side in ("guest", "host"):
        contents = blocks.select("block", "content").toDF(side, f"{side}_content")
        block_pairs = lookup(block_pairs, contents.hint("merge"), side)

    def verify_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for contents in zip(batch["guest_content"], batch["host_content"]):
                smaller, larger = sorted(map(unpack, contents), key=len)
                cell = VerificationCell(
                    pa.Table.from_batches([smaller, larger]), min_percent
                )
                yield from cell.links_across(len(smaller)).to_batches()

    return block_pairs.mapInArrow(verify_block_pairs, _LINKS_SCHEMA)


def _relabel_components(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = lookup(df, label_mapping.toDF("component", "smallest"), "component")
    return joined.withColumn("component", coalesce("smallest", "component")).drop(
        "smallest"
    )
