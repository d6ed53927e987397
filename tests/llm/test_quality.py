"""Tests for quality metrics, the label model, and its predictions against held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose, utf8
from toxledger.llm.quality.label_model import (
    estimate_accuracies,
    fit_label_model,
    score_quality,
)
from toxledger.llm.quality.measures import measure
from toxledger.llm.quality.rules import RULES
from toxledger.llm.queries import quality_verdicts
from toxledger.sources.tables import read_table


def test_metrics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "a b",
        "c a b c",
        "x\n\nx\n x\nx\r\n \n \n#*$%&|<>!",
    ]
    texts += ["".join(rng.choices("ab é\n|", k=300)) for _ in range(20)]
    texts += [prose(rng, 90_000)]
    actual = collect_by_id(measure(documents(spark, dict(enumerate(texts)))))
    for doc_id, text in enumerate(texts):
        words, row = utf8(text).split(), actual[doc_id]
        lines = [line for line in utf8(text).split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        repeated_positions = {start + offset for start in starts for offset in range(3)}
        assert row.n_words == len(words)
        assert row.word_chars == len(b"".join(words).decode())
        assert row.n_symbols == sum(char in "#*$%&|<>" for char in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated_positions)
        assert row.n_top_word == max(Counter(words).values(), default=0)


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    class_prior, estimates = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert class_prior == pytest.approx(0.7, abs=0.02)
    assert estimates == pytest.approx(accuracies, abs=0.02)


def test_single_negative_vote_does_not_reject_prose(spark):
    rng = random.Random(2)
    texts = {doc_id: prose(rng, 150) for doc_id in range(40)}
    # Deliberately corrupted copies of synthetic prose.
    corrupted_texts = [
        texts[1].upper().replace(" ", "!! "),
        texts[2].replace(" ", " | "),
        "so " * 80,
    ]
    bulleted_text = "\n".join(f"- {line}" for line in texts[0].split("\n"))
    texts |= {50: bulleted_text, 51: prose(rng, 50), 52: prose(rng, 49)} | dict(
        enumerate(corrupted_texts, 60)
    )
    metrics_df = measure(documents(spark, texts))
    bullets_rule = next(rule for rule in RULES if rule.name == "bullets")
    actual = collect_by_id(
        score_quality(metrics_df).withColumn("vote", bullets_rule.vote())
    )
    assert {doc_id for doc_id, row in actual.items() if not row.kept} == {
        52,
        60,
        61,
        62,
    }
    assert {doc_id for doc_id, row in actual.items() if row.base_failed} == {52, 62}
    assert actual[50].vote == -1
    assert score_quality(metrics_df.where("doc_id < 40")).where("NOT kept").isEmpty()


def test_predictions_agree_with_human_labels(spark, medium_export):
    labels_df = read_table(spark, medium_export, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    predictions_df = (
        quality_verdicts(spark, medium_export)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter((row.good, row.kept) for row in predictions_df.collect())
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] < 0.05 * confusion_matrix[False, False]


def test_label_model_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="At most"):
        fit_label_model(measure(documents(spark, {})), RULES * 2)
