"""Tests for language model scores against reference implementations of the standard formulas."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose, utf8
from toxledger.llm.scoring.ppm import compute_code_lengths, train_trie
from toxledger.llm.scoring.tallies import get_most_frequent_tokens
from toxledger.llm.scoring.unigrams import compute_unigram_scores

END = 256


class ReferencePPM:
    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def events(self, text: bytes) -> list[tuple]:
        padded = (*[END] * self.order, *text, END)
        return [
            (padded[i : i + self.order], padded[i + self.order])
            for i in range(len(text) + 1)
        ]

    def probability(self, context: tuple, symbol: int) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n
                for s, n in self.followers[context[start:]].items()
                if s not in excluded
            }
            excluded |= counts.keys()
            escapes = len(counts) if len(excluded) <= END else 0
            if symbol in counts:
                return probability * counts[symbol] / (sum(counts.values()) + escapes)
            if counts:
                probability *= escapes / (sum(counts.values()) + escapes)
        return probability / (END + 1 - len(excluded))

    def bits(self, text: bytes) -> float:
        return -sum(math.log2(self.probability(*event)) for event in self.events(text))


@pytest.fixture(scope="module")
def training() -> dict[int, str | None]:
    rng = random.Random(3)
    return dict(enumerate([None, "", *(prose(rng, 120) for _ in range(30))]))


@pytest.fixture(scope="module")
def scored(training) -> dict[int, str | None]:
    held_out = prose(random.Random(4), 200)
    return dict(enumerate([held_out, held_out[::-1], training[5], *EDGE_CASE_TEXTS]))


def test_probabilities_sum_to_one_with_escapes_and_exclusions(training):
    model = ReferencePPM([*map(utf8, training.values()), bytes(range(256))], 3)
    for context in (b"the", b"qhe", b"\xff\xff\xff"):
        total = sum(
            model.probability(tuple(context), symbol) for symbol in range(END + 1)
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order, common_tokens", [(4, 250_000), (5, 20), (0, 3)])
def test_code_lengths_match_reference_model(
    spark, training, scored, order, common_tokens
):
    trie = train_trie(documents(spark, training), order)
    actual = collect_by_id(
        compute_code_lengths(documents(spark, scored), trie, common_tokens)
    )
    model = ReferencePPM(map(utf8, training.values()), order)
    for doc_id, text in scored.items():
        assert actual[doc_id][1:] == (
            len(utf8(text)),
            pytest.approx(model.bits(utf8(text))),
        )
    assert order == 0 or actual[0].bits < actual[1].bits / 2


@pytest.mark.parametrize("texts", [[], [bytes(range(256))]])
def test_trie_trained_on_empty_corpus_or_full_alphabet(spark, texts):
    trie = train_trie(
        spark.createDataFrame([(text,) for text in texts], "text binary"), 2
    )
    actual = compute_code_lengths(documents(spark, {1: "abd"}), trie).first()
    assert actual.bits == pytest.approx(ReferencePPM(texts, 2).bits(b"abd"))


@pytest.mark.parametrize("common_tokens", [250_000, 5])
def test_unigram_scores_match_formula(spark, training, scored, common_tokens):
    counts = Counter(
        w for text in training.values() for w in [*utf8(text).lower().split(), END]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    docs_df = documents(spark, scored | {99: "END"})
    training_df = documents(spark, training)
    actual = collect_by_id(
        compute_unigram_scores(docs_df, training_df, common_tokens=common_tokens)
    )
    for doc_id, text in (scored | {99: "END"}).items():
        token_counts = [counts[token] for token in [*utf8(text).lower().split(), END]]
        score = pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts)
        )
        assert actual[doc_id][1:] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            score,
            counts.total(),
        )


def test_most_frequent_tokens_are_selected_without_global_sort(spark, capsys):
    token_counts_df = spark.range(1, 5_001).selectExpr(
        "id AS token", "id div 2 + 1 AS count"
    )
    top_tokens_df = get_most_frequent_tokens(token_counts_df, 1_000)
    tokens = sorted(row.token for row in top_tokens_df.collect())
    assert 900 < len(tokens) <= 1_000 and tokens == list(range(tokens[0], 5_001))
    top_tokens_df.explain()
    assert not re.search("TakeOrdered|Sort|Exchange", capsys.readouterr().out)
