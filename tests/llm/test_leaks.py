"""Test benchmark decontamination against brute-force greedy string tiling of all pairs."""

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    write_corpus,
)
from tests.support import make_df, rows
from toxledger.llm.leaks import seeds
from toxledger.llm.leaks.decontamination import find_leaks
from toxledger.llm.leaks.tiling import find_greedy_tiles
from toxledger.llm.queries import benchmark_contamination


def reference_greedy_tiling(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        lengths = {}
        for pattern_pos in reversed(range(len(pattern))):
            for text_pos, token in enumerate(text):
                if token is not None and token == pattern[pattern_pos]:
                    lengths[pattern_pos, text_pos] = 1 + lengths.get(
                        (pattern_pos + 1, text_pos + 1), 0
                    )
        longest = max(lengths.values(), default=0)
        if longest < min_match:
            return sorted(tiles)
        pattern_pos, text_pos = min(
            positions for positions, length in lengths.items() if length == longest
        )
        tiles.append((pattern_pos, text_pos, longest))
        pattern[pattern_pos : pattern_pos + longest] = text[
            text_pos : text_pos + longest
        ] = [None] * longest


tokens = st.lists(st.sampled_from([1, 1, 1, 1, 2, -3, None]), max_size=60)


@given(tokens, tokens, st.integers(1, 5))
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_match):
    assert sorted(
        find_greedy_tiles(pattern, text, min_match)
    ) == reference_greedy_tiling(pattern, text, min_match)


def test_leaks_match_all_pairs_tiling(spark, monkeypatch, tmp_path):
    rng = random.Random(9)
    question = "Which of the following statements is true?"
    items = [f"{question} {prose(rng, rng.randint(5, 40))}" for _ in range(12)]
    words = items[3].split()
    third = len(words) // 3
    injected_passages = [
        items[0],
        items[1].upper().replace(" ", " — "),
        replace_random_words(rng, items[2], 2),
        " ".join(
            [
                *words[2 * third :],
                "then",
                *words[:third],
                "so",
                *words[third : 2 * third],
            ]
        ),
        f"{items[4]} {items[5]} {items[4]}",
        " ".join(items[6].split()[-6:] * 9),
        question,
    ]
    texts = [
        f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for passage in injected_passages
    ]
    texts = dict(enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 200)]))

    edge_case_items = [
        (90, None),
        (91, ""),
        (92, "word word"),
        (93, items[0]),
        (94, "X"),
        (95, question),
    ]
    items = [*enumerate(items), *edge_case_items]
    expected = []
    for doc_id, text in texts.items():
        for item_id, item in (item for item in items if item[1]):
            pattern = re.findall(r"\w+", item.lower())
            min_match = min(4, len(pattern))
            tiles = reference_greedy_tiling(
                pattern, re.findall(r"\w+", (text or "").lower()), min_match
            )
            if (coverage := sum(tile[2] for tile in tiles) / len(pattern)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    assert {(n, n) for n in range(5)} | {(4, 5), (0, 93)} <= {
        row[:2] for row in expected
    }
    assert {92, 94} <= {row[1] for row in expected}

    benchmark_df = make_df(spark, "item_id long, text string", [*items, items[0]])
    for filter_bits in (seeds.MAX_FILTER_BITS, 0):
        monkeypatch.setattr(seeds, "MAX_FILTER_BITS", filter_bits)
        assert (
            sorted(find_leaks(documents(spark, texts), benchmark_df).collect())
            == expected
        )

    report_df = benchmark_contamination(
        spark, write_corpus(tmp_path, list(texts.items()), items)
    )
    coverages_by_doc = {
        doc_id: [row[2] for row in expected if row[0] == doc_id] for doc_id in texts
    }
    assert rows(report_df) == [
        (n, bool(coverages), len(coverages), max(coverages, default=0))
        for n, coverages in coverages_by_doc.items()
    ]


def test_detects_short_and_unsegmented_items_for_every_item_id(spark):
    chinese = "河水在夜里上涨，清晨田地被淹没。"
    items = [(1, chinese), (None, chinese), (2, "Three small words")]
    texts = {
        1: f"据报道{chinese}农民离开了",
        2: "Just three small words.",
        3: "three small 河水",
    }
    leaks_df = find_leaks(
        documents(spark, texts), make_df(spark, "item_id long, text string", items)
    )
    assert rows(leaks_df.drop("tiles")) == [(1, None, 1), (1, 1, 1), (2, 2, 1)]


def test_leak_requires_at_least_half_coverage(spark):
    benchmark_df = make_df(
        spark, "item_id long, text string", [(None, "a b c d e f g h i j")]
    )
    docs = documents(spark, {1: "x c d e f g y", 2: "x c d e f y"})
    assert rows(find_leaks(docs, benchmark_df).drop("tiles")) == [(1, None, 0.5)]
    assert find_leaks(docs, benchmark_df.limit(0)).isEmpty()
