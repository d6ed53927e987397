"""Tests for graph algorithms against brute-force results on chains, hubs, cycles and skewed groups."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from tests.support import make_df, rows
from toxledger.operators import cooccurrence
from toxledger.operators.cooccurrence import CoOccurrence
from toxledger.operators.graphs import connected_components, find_roots


def test_connected_components_handles_long_chain_hub_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    hub, cycle = range(300, 500), range(500, 510)
    edges = [*pairwise(chain), *((leaf, 400) for leaf in hub), *pairwise([*cycle, 500])]
    edges += [(600, 601), (601, 600), (600, 601), (700, 700)]

    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(hub),
        set(cycle),
        {600, 601},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_find_roots_resolves_any_depth_and_excludes_cycles(spark):
    chain = [(node + 1, node) for node in range(70)]
    leaf_edges = [(node, 70) for node in range(100, 140)]
    cycles = [
        (200, 201),
        (201, 202),
        (202, 200),
        (203, 200),
        (204, 203),
        (210, 211),
        (211, 210),
    ]
    roots_df = find_roots(
        make_df(spark, "node int, parent int", chain + leaf_edges + cycles)
    )
    assert rows(roots_df) == [(node, 0, node) for node, _ in chain] + [
        (node, 0, 71) for node, _ in leaf_edges
    ]


@pytest.fixture(scope="module")
def groups() -> list[set[int]]:
    rng = random.Random(3)
    sizes = [40, 30, 30, 12, *rng.choices(range(1, 6), k=40)]
    sampled_groups = [set(rng.sample(range(60), size)) for size in sizes]
    for group in sampled_groups[1::2]:
        group.add(0)
    return [*sampled_groups, {99}]


@pytest.fixture(scope="module")
def members(spark, groups):
    return make_df(
        spark,
        "item int, group int",
        [(item, i) for i, group in enumerate(groups) for item in group],
    )


@pytest.mark.parametrize("crowded_size", [1, 10, 100])
def test_pair_and_partner_counts_are_exact_for_any_skew_threshold(
    spark, groups, members, crowded_size
):
    graph = CoOccurrence(members, crowded_size)
    groups_by_pair = defaultdict(list)
    for group_id, group in enumerate(groups):
        for pair in combinations(sorted(group), 2):
            groups_by_pair[pair].append(group_id)

    odd_groups_df = make_df(
        spark, "group int, odd bigint", [(i, 1) for i in range(1, len(groups), 2)]
    )
    assert rows(graph.repeated_pairs(odd_groups_df)) == sorted(
        (*pair, len(group_ids), sum(group_id % 2 for group_id in group_ids))
        for pair, group_ids in groups_by_pair.items()
        if len(group_ids) > 1
    )
    items = sorted({item for pair in groups_by_pair for item in pair})
    assert rows(graph.partner_counts()) == [
        (item, sum(item in pair for pair in groups_by_pair)) for item in items
    ]


def test_page_rank_matches_power_iteration_on_pair_weights(groups, members):
    items = sorted({item for group in groups if len(group) > 1 for item in group})
    incidence = np.array(
        [[item in group for group in groups] for item in items], dtype=float
    )
    weights = incidence @ incidence.T * (1 - np.eye(len(items)))
    scores = np.full(len(items), 1 / len(items))
    for _ in range(6):
        scores = 0.15 / len(items) + 0.85 * weights @ (scores / weights.sum(axis=0))

    actual = dict(CoOccurrence(members).page_rank(iterations=6, damping=0.85).collect())
    assert actual == pytest.approx(dict(zip(items, scores)), rel=1e-10)


def test_page_rank_iterates_on_integer_ids_instead_of_strings(spark, monkeypatch):
    sum_spy = Mock(wraps=cooccurrence.sum_through_groups)
    monkeypatch.setattr(cooccurrence, "sum_through_groups", sum_spy)
    members_df = make_df(
        spark, "drug string, study string", [("a", "S"), ("", "S"), ("alone", "T")]
    )
    actual = dict(
        CoOccurrence(members_df).page_rank(iterations=1, damping=0.85).collect()
    )
    assert actual == pytest.approx({"a": 0.5, "": 0.5})
    assert sum_spy.call_args.args[0].dtypes == [("item", "bigint"), ("group", "bigint")]
