"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    assign_random_ids,
    utf8,
)
from tests.support import make_df, rows
from toxledger.llm import meetings
from toxledger.llm.neardup.components import find_min_reachable_nodes
from toxledger.llm.neardup.groups import find_near_duplicate_groups
from toxledger.llm.neardup.signatures import TensoredBanding, compute_shingle_sets
from toxledger.llm.neardup.verification import VerificationCell


def brute_force_groups(texts: dict[int, str | None], min_percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple(utf8(text).lower().split())
        shingles[doc_id] = {
            words[start : start + 5] for start in range(max(1, len(words) - 4))
        } - {()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= min_percent * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted(
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in texts
    )


@pytest.mark.parametrize(
    "min_percent, cell_weight", [(85, 300_000), (85, 2_500), (80, 2_500)]
)
def test_groups_match_brute_force(spark, min_percent, cell_weight):
    rng = random.Random(7)
    original = prose(rng, 150)
    passage = prose(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one  TWO",
        "two one",
        "one two three four five",
    ]
    texts += [original] * 30 + [
        replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(150)
    ]
    texts += [f"{passage} {prose(rng, rng.randint(5, 60))}" for _ in range(60)]
    texts += [prose(rng, 200)]
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts = assign_random_ids(rng, texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), min_percent, cell_weight=cell_weight
    )
    assert rows(groups_df) == brute_force_groups(texts, min_percent)


def generate_templated_pages(
    rng: random.Random, num_pages: int, num_slots: int, num_values: int
) -> list[str]:
    """Generate 240-word pages from one template, filling each slot with a random value."""
    words, pages = prose(rng, 240).split(), []
    for _ in range(num_pages):
        for slot in range(num_slots):
            words[7 + 15 * slot] = f"slot{slot}value{rng.randrange(num_values)}"
        pages.append(" ".join(words))
    return pages


@pytest.mark.parametrize(
    "min_percent, first, second", [(85, (11, 5), (16, 2)), (80, (14, 4), (15, 3))]
)
def test_templated_pages_match_brute_force(spark, min_percent, first, second):
    rng = random.Random(8)
    texts = generate_templated_pages(rng, 700, *first) + generate_templated_pages(
        rng, 300, *second
    )
    texts += [" ".join(text.split()[rng.randrange(30) :]) for text in texts[-60:]]
    texts = assign_random_ids(rng, texts)
    expected = brute_force_groups(texts, min_percent)
    assert 100 < sum(kept for *_, kept in expected) < 900
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), min_percent, cell_weight=20_000
    )
    assert rows(groups_df) == expected


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def invite_spy(entries_df, *args):
        comparison_counts.append(
            entries_df.agg(F.sum("total")).first()[0] / (236 + 200)
        )
        return original_invite(entries_df, *args)

    num_pages = 4_000
    comparison_counts = []
    original_invite = meetings.invite
    monkeypatch.setattr(meetings, "invite", invite_spy)
    docs_df = documents(
        spark,
        dict(enumerate(generate_templated_pages(random.Random(9), num_pages, 16, 4))),
    )
    assert (
        find_near_duplicate_groups(docs_df, 85, cell_weight=15_000)
        .where("NOT kept")
        .count()
        > 10
    )
    assert comparison_counts[0] < num_pages**2 / 8


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    texts = {
        1: make_text("a", 104),
        2: make_text("a", 89),
        3: make_text("b", 104),
        4: make_text("b", 88),
    }
    actual = rows(find_near_duplicate_groups(documents(spark, texts), min_percent=85))
    assert actual == [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 100, 3, True),
        (4, 84, 4, True),
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sets(st.integers(0, 4), min_size=1)), min_size=1
    ),
    st.integers(0, 5),
)
def test_verification_cell_links_only_candidate_pairs(members, split):
    labels, shingles = zip(*sorted(members, key=lambda member: member[0]))
    ids, split = range(len(shingles)), min(split, len(shingles))
    columns = {
        "component": ids,
        "halves": [[1, 2]] * len(ids),
        "shingles": list(map(list, shingles)),
    }
    cell = VerificationCell(pa.table(columns), 60)
    cases = [
        (cell.links_within(np.array(labels)), lambda a, b: labels[a] == labels[b]),
        (cell.links_across(split), lambda a, b: a < split <= b),
    ]
    for actual, is_candidate in cases:
        roots = list(ids)
        for a, b in combinations(ids, 2):
            if is_candidate(a, b) and 100 * len(shingles[a] & shingles[b]) >= 60 * len(
                shingles[a] | shingles[b]
            ):
                low, high = sorted((roots[a], roots[b]))
                roots = [low if root == high else root for root in roots]
        expected = [(node, root) for node, root in enumerate(roots) if node != root]
        assert list(zip(*actual.to_pydict().values())) == expected


def test_tensored_banding_reduces_minhash_count():
    banding = TensoredBanding.for_similarity(0.85, 1e-6)
    assert (banding.halves * banding.rows, banding.tables * 2 * banding.rows) == (
        57,
        1_026,
    )
    assert TensoredBanding(banding.halves - 1).miss_probability(0.85) > 1e-6


def test_half_key_collision_rate_matches_theory():
    rng = random.Random(1)
    banding = TensoredBanding(6)
    texts = [prose(rng, 104).encode().split() for _ in range(2_000)]
    keys = []
    for length in (104, 74):
        shingles, offsets = compute_shingle_sets(
            [b" ".join(words[:length]) for words in texts], 5
        )
        keys.append(banding.half_keys(shingles, offsets[:-1]))
    collisions = (keys[0] == keys[1]).sum(axis=1)
    assert collisions.mean() / banding.halves == pytest.approx(0.7**3, abs=0.015)
    assert np.mean(collisions < 2) == pytest.approx(
        banding.miss_probability(0.7), abs=0.03
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
    ]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert (
        rows(find_min_reachable_nodes(make_df(spark, "a long, b long", edges)))
        == expected
    )
