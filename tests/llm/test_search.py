"""Tests for BM25 ranking against a reference using exact Python ints. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, assign_random_ids, utf8
from tests.support import make_df, rows
from toxledger.llm.search.ranking import BM25, rank_documents
from toxledger.llm.search.tiles import IMPACT_BITS, Entries, ItemTile, TileShape


def terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", utf8(text).lower()))


def brute_force_bm25(
    texts: dict, items: dict, k: int = 20, k1: int = 12, b: int = 25
) -> list[tuple]:
    terms_by_doc = {
        doc_id: doc_terms
        for doc_id, text in texts.items()
        if (doc_terms := terms(text))
    }
    num_docs = len(terms_by_doc)
    total_length = sum(doc_terms.total() for doc_terms in terms_by_doc.values())
    doc_freqs = Counter(
        term for doc_terms in terms_by_doc.values() for term in doc_terms
    )

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 100 - b + b * doc_terms.total() * num_docs // total_length
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + k1 * length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    ranked = []
    for item_id, query_terms in sorted(
        (item_id, terms(text)) for item_id, text in items.items()
    ):
        top_k = sorted(
            (-score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in terms_by_doc.items()
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score < 0
        ]
    return ranked


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize(
    "options",
    [{}, {"shape": TileShape(items=3, terms=16, documents=7), "wave_bytes": 3_000}],
)
def test_rankings_match_brute_force(spark, options):
    rng = random.Random(5)
    duplicate_text = prose(rng, 30)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(120)]
    texts = assign_random_ids(
        rng, [*texts, *[duplicate_text] * 70, *EDGE_CASE_TEXTS, prose(rng, 60_000)]
    )
    items = [
        *(prose(rng, 25) for _ in range(12)),
        *EDGE_CASE_TEXTS,
        duplicate_text.upper(),
        "unheard_of x",
    ]
    ranked_df = rank_documents(
        documents(spark, texts), benchmark(spark, enumerate(items)), **options
    )
    assert rows(ranked_df) == brute_force_bm25(texts, dict(enumerate(items)))


def test_score_is_exact_beyond_double_precision(spark):
    texts = {
        1: "a a a a a a a b c",
        2: "a b b",
        **dict.fromkeys(range(3, 3_000), "filler"),
    }
    items = {7: "a " * 3_000_001 + "b c"}
    actual = rows(
        rank_documents(documents(spark, texts), benchmark(spark, items.items()))
    )
    assert actual == brute_force_bm25(texts, items)
    assert actual[0][3] > 2**53


def test_full_tile_partial_sums_have_no_rounding_error():
    shape, rng = TileShape(), np.random.default_rng(0)
    num_terms = shape.terms + 5
    weights = (1 << shape.weight_bits + 6) - rng.integers(1, 99, num_terms)
    impacts = (1 << IMPACT_BITS) - rng.integers(1, 99, num_terms)
    exact_score = sum(map(int.__mul__, weights.tolist(), impacts.tolist()))
    assert int(weights.astype(float) @ impacts.astype(float)) != exact_score

    indices = np.zeros(num_terms, int), np.arange(num_terms)
    tile = ItemTile(Entries(*indices, weights), 1, 1, shape)
    assert tile.multiply(Entries(*indices, impacts), 1).tolist() == [[exact_score]]


def test_ties_are_broken_by_lowest_doc_id_across_tiles():
    tile = ItemTile(Entries(*np.array([[0], [0], [5]])), 1, 3, TileShape())
    for doc_ids in (
        np.random.default_rng(1).permutation(np.arange(-20, 30)).reshape(5, 10)
    ):
        tile.meet(
            Entries(np.arange(10), np.zeros(10, int), 7 + (doc_ids == 29)), doc_ids
        )
    assert (tile.doc_ids.tolist(), tile.scores.tolist()) == (
        [[29, -20, -19]],
        [[40, 35, 35]],
    )


def test_custom_bm25_parameters_with_duplicate_or_null_ids(spark):
    texts = {1: "red fox", 2: "red red hen and more", 3: "fox"}
    docs_df = make_df(
        spark, "doc_id int, text string", [*texts.items(), (1, "a"), (None, "red fox")]
    )
    items_df = make_df(
        spark, "item_id string, text string", [("q", "red fox")] * 2 + [(None, "hen")]
    )
    actual = rows(
        rank_documents(docs_df, items_df, k=2, model=BM25(k1_tenths=20, b_percent=75))
    )
    expected = brute_force_bm25(texts, {"q": "red fox", "": "hen"}, k=2, k1=20, b=75)
    assert actual == [(item_id or None, *rest) for item_id, *rest in expected]
    assert rank_documents(docs_df.limit(0), items_df).isEmpty()
    assert rank_documents(docs_df, items_df.limit(0)).isEmpty()
