"""Merkle manifest of a dataset: a root digest plus an inclusion proof for each row.

Each source has a tree with its rows as leaves, and the roots of those trees are the leaves of a
top-level tree. Each level is built by pivoting a parent's children into one slot column each with
conditional aggregates. The parent hashes the concatenated slots, and a child's siblings are all
slots except its own. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from toxledger.operators.joins import lookup
from toxledger.operators.running import with_row_number
from toxledger.sources.scratch import materialize
from toxledger.sources.workspace import Workspace

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

# Each proof step holds a node's concatenated left siblings and concatenated right siblings.
PROOF_TYPE = "array<struct<before: string, after: string>>"


def compute_leaf_digest(fields: Sequence[str]) -> Column:
    """Return a row's SHA-256, encoding each value as ``<byte length>:<value>`` and null as ``-``."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _hash_parts(*(coalesce(value, lit("-")) for value in length_prefixed))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a ``leaf`` digest and its ``proof``."""
    return aggregate(
        proof, leaf, lambda acc, step: _hash_parts(step["before"], acc, step["after"])
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's digests from leaf to root, left to right within each step."""
    steps = transform(proof, lambda step: concat(step["before"], step["after"]))
    return array_join(steps, "")


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fanout: int = FANOUT,
) -> "Manifest":
    """Hash the ``fields`` of every row and write the trees to ``folder``, without shuffling text.

    Leaves are sorted by ``doc_id`` within each ``source``, and sources are sorted in byte order.
    Each group of ``fanout`` consecutive nodes, including a partial last group, is hashed into a
    parent until one node remains.

    Every row becomes a leaf, including duplicates, and text is hashed in full regardless of length.
    Null and empty text hash differently. Null sources and ids sort first, and ties on id are broken
    by digest. Other columns are ignored. An empty table has no leaves, and its root is None.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    workspace = Workspace(docs.sparkSession, folder)
    if workspace.has("header"):
        raise FileExistsError(f"{workspace.folder} holds a manifest already")
    leaves = materialize(
        docs.select("source", "doc_id", compute_leaf_digest(fields).alias("digest"))
    )
    row_forest = _Forest.grow(leaves, fanout, workspace, "rows")
    subroots = row_forest.levels[-1].select(lit(0), "tree", "digest")
    source_forest = _Forest.grow(subroots, fanout, workspace, "sources")
    header = source_forest.levels[-1].agg(
        F.max("digest").alias("root"),
        lit(list(fields)).alias("fields"),
        lit(fanout).alias("fanout"),
        lit(len(row_forest.levels)).alias("row_levels"),
        lit(len(source_forest.levels)).alias("source_levels"),
    )
    workspace.save(header, "header")
    return Manifest(workspace)


def open_manifest(spark: SparkSession, folder: str) -> "Manifest":
    """Load the manifest that :func:`build_manifest` wrote to ``folder``."""
    return Manifest(Workspace(spark, folder))


class Manifest:
    """A dataset's persisted Merkle trees and their ``root`` digest."""

    def __init__(self, workspace: Workspace) -> None:
        header = workspace.load("header").first()
        self.root: str | None = header.root
        self._fields = header.fields
        self._rows = _Forest.load(header.row_levels, header.fanout, workspace, "rows")
        self._sources = _Forest.load(
            header.source_levels, header.fanout, workspace, "sources"
        )

    def proofs(self) -> DataFrame:
        """Return ``source``, ``doc_id``, ``leaf``, ``subroot`` and ``proof`` per manifest row."""
        return self._proved(self._rows.levels[0])

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with a ``folded_root`` recomputed from each current row in ``docs``.

        A row is ``verified`` if ``folded_root`` equals the manifest root. If ``docs`` has several
        rows with the same id, an unchanged one is preferred, then the one with the smallest digest.
        If the id is missing from ``docs``, ``folded_root`` is null.
        """
        current_digests = docs.select(
            col("doc_id").alias("key"),
            compute_leaf_digest(self._fields).alias("digest"),
        )
        current_digests = materialize(current_digests.distinct())
        unchanged = current_digests.selectExpr("*", "digest AS same")
        leaves = lookup(self._rows.levels[0], unchanged, "key", "digest")
        leaves = lookup(
            leaves,
            current_digests.groupBy("key").agg(F.min("digest").alias("other")),
            "key",
        )

        recomputed_root = compute_root_from_proof(
            coalesce("same", "other"), col("proof")
        )
        audited = (
            self._proved(leaves)
            .withColumn("folded_root", recomputed_root)
            .drop("same", "other")
        )
        return audited.withColumn("verified", col("folded_root").eqNullSafe(self.root))

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for the new or modified rows in ``docs``."""
        current_leaves = docs.select(
            "doc_id", compute_leaf_digest(self._fields).alias("leaf")
        )
        manifest_leaves = (
            self._rows.levels[0].select(col("digest").alias("leaf")).distinct()
        )
        return lookup(current_leaves, manifest_leaves, "leaf", how="left_anti")

    def _proved(self, leaves: DataFrame) -> DataFrame:
        root = self._sources.levels[-1].select(
            "tree", array().cast(PROOF_TYPE).alias("proof")
        )
        subroots = self._sources.descend(root, self._sources.levels[0])
        subroots = subroots.selectExpr("key AS tree", "digest AS subroot", "proof")
        renames = {"tree": "source", "key": "doc_id", "digest": "leaf"}
        return (
            self._rows.descend(subroots, leaves)
            .drop("position")
            .withColumnsRenamed(renames)
        )


@dataclass(frozen=True)
class _Forest:
    """Merkle trees stored as one table per level, with ``tree``, ``position`` and ``digest``.

    The first level holds the leaves and the last holds one root per tree. The root of a shorter
    tree is propagated upward unchanged, through pass-through nodes flagged ``is_relay``.
    """

    levels: list[DataFrame]
    fanout: int

    @classmethod
    def grow(
        cls, leaves: DataFrame, fanout: int, workspace: Workspace, name: str
    ) -> "_Forest":
        """Build and save all levels from ``leaves``, whose columns are tree, sort key and digest."""
        # A unique tiebreaker lets even identical leaves be distributed across tasks.
        tiebreaker = monotonically_increasing_id()
        leaves = leaves.toDF("tree", "key", "digest").withColumn("copy", tiebreaker)
        numbered = with_row_number(
            leaves, ["tree"], ["key", "digest", "copy"], "position"
        )
        numbered = numbered.withColumn("position", col("position") - 1).drop("copy")
        forest = cls([workspace.save(numbered, f"{name}_0")], fanout)
        last_position = forest.levels[0].agg(F.max("position")).first()[0]
        while last_position:
            parents = forest._pivot(forest.levels[-1])
            forest.levels.append(
                workspace.save(parents, f"{name}_{len(forest.levels)}")
            )
            last_position //= fanout
        return forest

    @classmethod
    def load(
        cls, height: int, fanout: int, workspace: Workspace, name: str
    ) -> "_Forest":
        """Load the levels saved by :meth:`grow`."""
        return cls(
            [workspace.load(f"{name}_{level}") for level in range(height)], fanout
        )

    def descend(self, roots: DataFrame, leaves: DataFrame) -> DataFrame:
        """Propagate the columns of each tree's row in ``roots`` down to its ``leaves``.

        Each level prepends its step to ``proof``, so a proof is shuffled once per parent rather
        than once per child, and leaf proofs are never shuffled.
        """
        inherited_cols = roots.drop("tree", "proof").columns
        *lower_levels, top_level = leaves, *self.levels[1:]
        nodes = lookup(top_level, roots, "tree")
        for level in reversed(lower_levels):
            child_slots = struct("is_relay", *self._slots()).alias("run")
            parents = nodes.select(
                "tree",
                col("position").alias("parent"),
                child_slots,
                *inherited_cols,
                "proof",
            )
            joined = lookup(
                level.withColumn("parent", self._parent()), parents, "tree", "parent"
            )
            extended_proof = array_prepend("proof", self._step(col("run")))
            proof = when(col("run.is_relay"), col("proof")).otherwise(extended_proof)
            nodes = joined.select(*level.columns, *inherited_cols, proof.alias("proof"))
        return nodes

    def _pivot(self, children: DataFrame) -> DataFrame:
        slots = self._slots()
        slot_aggs = (
            F.max(when(self._own_slot() == index, col("digest"))).alias(slot)
            for index, slot in enumerate(slots)
        )
        parents = children.groupBy("tree", self._parent().alias("position")).agg(
            *slot_aggs
        )
        is_relay = (col("position") == 0) & col(slots[1]).isNull()
        digest = when(is_relay, col(slots[0])).otherwise(
            _hash_parts(concat_ws("", *slots))
        )
        return parents.withColumns({"is_relay": is_relay, "digest": digest})

    def _step(self, child_slots: Column) -> Column:
        node_index = self._own_slot()
        slots = list(enumerate(self._slots()))
        before = concat_ws(
            "", *(when(node_index > index, child_slots[slot]) for index, slot in slots)
        )
        after = concat_ws(
            "", *(when(node_index < index, child_slots[slot]) for index, slot in slots)
        )
        return struct(before.alias("before"), after.alias("after"))

    def _slots(self) -> list[str]:
        return [f"slot_{index}" for index in range(self.fanout)]

    def _own_slot(self) -> Column:
        return col("position") % self.fanout

    def _parent(self) -> Column:
        return expr(f"position div {self.fanout}")


def _hash_parts(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)
