"""Co-occurrence graph analysis that avoids expanding large groups into all item pairs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from toxledger.operators.joins import BLOCK_SIZE, fan_out, lookup, generate_pairs_by_key
from toxledger.sources.scratch import materialize


class HotGroupSplit(NamedTuple):
    """Memberships split by group size, so items with the same hot groups are processed once.

    ``peers`` maps each item in a hot group to its ``largest`` group and to a ``peer``, the
    representative of all items with the same hot groups (the one with the fewest groups overall).
    ``further`` lists each peer's other hot groups and their ``size``. ``small`` holds the
    memberships of groups that are not hot.
    """

    peers: DataFrame
    further: DataFrame
    small: DataFrame


def split_hot_groups(members: DataFrame, crowded_size: int) -> HotGroupSplit:
    """Split materialized, distinct (item, group) rows by group size, preserving column names."""
    item, group = members.columns
    hot_sizes = members.groupBy(group).count().where(col("count") > crowded_size)
    with_sizes = lookup(members, materialize(hot_sizes), group)
    is_hot = col("count").isNotNull()
    hashes = (when(is_hot, xxhash64(lit(seed), group)) for seed in (1, 2))
    items = with_sizes.groupBy(item).agg(
        F.max(when(is_hot, struct("count", group)))[group].alias("largest"),
        array(*map(bit_xor, hashes)).alias("crowds"),
        count("*").alias("groups"),
    )
    items = items.where(col("largest").isNotNull())
    representatives = items.groupBy("crowds").agg(
        F.min(struct("groups", item))[item].alias("peer")
    )
    peers = materialize(
        lookup(items, representatives, "crowds").select(item, "peer", "largest")
    )

    peer_groups = lookup(
        with_sizes.where(is_hot),
        peers.where(col(item) == col("peer")),
        item,
        how="inner",
    )
    other_hot = peer_groups.where(col(group) != col("largest"))
    other_hot = other_hot.select("peer", "largest", group, col("count").alias("size"))
    return HotGroupSplit(
        peers, other_hot, with_sizes.where(~is_hot).select(item, group)
    )


def sum_through_groups(members: DataFrame, values: DataFrame) -> DataFrame:
    """Return each ``item``'s ``total`` of member ``value`` across its groups, including its own.

    Values are aggregated per group first, so the cost is linear in the number of memberships.
    """
    member_values = lookup(members, values.hint("shuffle_hash"), "item")
    group_sums = (
        member_values.groupBy("group")
        .agg(F.sum("value").alias("pool"))
        .hint("shuffle_hash")
    )
    return (
        lookup(members, group_sums, "group")
        .groupBy("item")
        .agg(F.sum("pool").alias("total"))
    )


class CoOccurrence:
    """A co-occurrence graph built from distinct, non-null (item, group) membership rows.

    Groups with more than ``crowded_size`` members are treated as hot. The threshold only selects
    the execution strategy; results are exact for any value.
    """

    def __init__(self, members: DataFrame, crowded_size: int = BLOCK_SIZE) -> None:
        members = members.toDF("item", "group")
        sizes = members.groupBy("group").agg(count("*").alias("size"))
        self._members = materialize(
            lookup(members, sizes, "group").where(col("size") > 1)
        )
        self._crowded_size = crowded_size

    def repeated_pairs(self, measures: DataFrame) -> DataFrame:
        """Return pairs ``item_a`` < ``item_b`` sharing two or more groups, counted in ``shared``.

        ``measures`` has a group column followed by counts, which are summed over shared groups.

        Pair generation skips each item's largest hot group. Two items with two groups in common
        are still paired through the smaller one, and at most one shared group is missed: the
        smaller of their two skipped groups. A single lookup per pair adds it back.
        """
        counts = measures.columns[1:]
        members = lookup(self._members, measures.toDF("group", *counts), "group")
        hot_members = members.where(col("size") > self._crowded_size)
        skipped = hot_members.groupBy("item").agg(
            F.max(struct("size", "group")).alias("sat_out")
        )
        not_skipped = ~col("group").eqNullSafe(col("sat_out.group"))
        pairs = _count_cooccurrences(
            lookup(members, skipped, "item").where(not_skipped), counts
        )
        return _add_skipped_group(pairs, hot_members, counts).where(col("shared") > 1)

    def partner_counts(self) -> DataFrame:
        """Return each ``item``'s degree: the exact number of ``partners`` it shares a group with.

        An item's largest hot group contributes its size. Additional partners from its other hot
        groups are computed once per peer, and only partners in small groups are listed per item.
        """
        members = self._members.select("item", "group")
        peers, other_hot, small = split_hot_groups(members, self._crowded_size)
        partners = members.toDF("partner", "group")
        largest_members = members.toDF("partner", "largest")

        def find_extra_partners(groups: DataFrame) -> DataFrame:
            candidates = fan_out(groups, partners, "group")
            return lookup(
                candidates, largest_members, "largest", "partner", how="left_anti"
            )

        group_pair = struct("largest", "group").alias("both")
        extra_partners = find_extra_partners(
            other_hot.drop("peer", "size").distinct()
        ).select(group_pair, "partner")
        hot_partners = fan_out(
            other_hot.select("peer", group_pair), materialize(extra_partners), "both"
        )
        hot_partners = materialize(hot_partners.drop("both").distinct())
        small_partners = find_extra_partners(lookup(small, peers, "item")).select(
            "item", "peer", "partner"
        )

        sizes = self._members.select(col("group").alias("largest"), "size").distinct()
        small_only = lookup(
            small_partners.distinct(), hot_partners, "peer", "partner", how="left_anti"
        )
        partial_counts = (
            lookup(peers, sizes, "largest")
            .select("item", "size")
            .union(
                lookup(peers, hot_partners.groupBy("peer").count(), "peer").select(
                    "item", "count"
                )
            )
            .union(small_only.select("item", lit(1)))
        )
        # Every item is counted as its own partner exactly once, so subtract one.
        return partial_counts.groupBy("item").agg((F.sum("size") - 1).alias("partners"))

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Return each ``item``'s PageRank ``score``, with edges weighted by shared group count.

        Scores are propagated through groups rather than along edges: each item contributes an
        equal share to each of its groups and receives the other members' contributions. Items and
        groups get numeric ids first, so that no iteration has to shuffle or sort their names.
        """
        items = self._members.groupBy("item").agg(
            (1 / F.sum(col("size") - 1)).alias("share"), count("*").alias("groups")
        )
        row_id = monotonically_increasing_id()
        item_index = materialize(items.withColumn("item_no", row_id))
        group_index = (
            self._members.select("group").distinct().withColumn("group_no", row_id)
        )
        members = lookup(
            lookup(self._members, item_index, "item"), materialize(group_index), "group"
        )
        members = materialize(
            members.selectExpr("item_no AS item", "group_no AS `group`")
        )
        items = item_index.selectExpr("item_no AS item", "share", "groups")
        uniform_score = 1 / max(items.count(), 1)

        contribution = col("score") * col("share")
        new_score = (1 - damping) * uniform_score + damping * (
            col("total") - col("groups") * contribution
        )
        scores = items.withColumn("score", lit(uniform_score))
        for _ in range(iterations):
            totals = sum_through_groups(
                members, scores.select("item", contribution.alias("value"))
            )
            updated = scores.join(totals, "item").withColumn("score", new_score)
            scores = materialize(updated.drop("total"))
        scores = scores.selectExpr("item AS item_no", "score")
        return item_index.join(scores, "item_no").select("item", "score")


def _count_cooccurrences(members: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Count shared groups and sum ``counts`` per item pair, keeping each item's skipped group."""
    pairs = generate_pairs_by_key(
        members.select("group", "item", "sat_out", *counts), "group"
    )
    pair_keys = (
        col(side)[name].alias(f"{name}_{side}")
        for name in ("item", "sat_out")
        for side in "ab"
    )
    totals = (F.sum(col("a")[name]).alias(name) for name in counts)
    return pairs.groupBy(*pair_keys).agg(count("*").alias("shared"), *totals)


def _add_skipped_group(
    pairs: DataFrame, hot_members: DataFrame, counts: Sequence[str]
) -> DataFrame:
    """Add the smaller of a pair's two skipped groups to its totals if both items belong to it."""
    a_is_smaller = col("sat_out_a") <= col("sat_out_b")
    # Null unless both items skipped a group: an item that skipped none is not in any hot group.
    group = when(a_is_smaller, col("sat_out_a.group")).when(
        ~a_is_smaller, col("sat_out_b.group")
    )
    other_item = when(a_is_smaller, col("item_b")).otherwise(col("item_a"))
    probes = pairs.withColumns({"group": group, "item": other_item})
    candidates = probes.where((col("shared") > 1) | col("group").isNotNull())

    increment = struct(lit(1).alias("shared"), *counts).alias("missed")
    joined = lookup(
        candidates, hot_members.select("group", "item", increment), "group", "item"
    )
    totals = (
        (zeroifnull(name) + zeroifnull(f"missed.{name}")).alias(name)
        for name in ("shared", *counts)
    )
    return joined.select("item_a", "item_b", *totals)
