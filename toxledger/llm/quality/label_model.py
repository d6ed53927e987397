"""Weak supervision label model that estimates each rule's accuracy from agreement between rules.

Each document has a latent label, good or bad. A rule that votes is correct with a rule-specific
probability (its accuracy), independently of the other rules (Dawid and Skene, 1979).
Expectation-maximisation only needs the document count per vote pattern, which Spark aggregates
over the full corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from toxledger.llm.quality.rules import RULES, Rule

# Bounds the number of distinct vote patterns at 3 ** MAX_RULES, regardless of corpus size.
MAX_RULES = 12

# Prior used to smooth the estimates: a pseudo-count of votes and the fraction that are correct.
_PRIOR_VOTES = 10
_PRIOR_ACCURACY = 0.8

_MAX_ACCURACY = 0.99
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good documents and the accuracy of each rule."""

    rules: Sequence[Rule]
    good_share: float
    accuracies: Sequence[float]

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metric columns."""
        log_odds = lit(float(_logit(self.good_share)))
        for rule, accuracy in zip(self.rules, self.accuracies):
            log_odds += rule.vote() * float(_logit(accuracy))
        return 1 / (1 + exp(-log_odds))


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the model to the rule votes on all rows. Empty input yields the priors."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules are supported, not {len(rules)}")
    vote_pattern = array(*(rule.vote().cast("byte") for rule in rules)).alias("votes")
    pattern_counts = metrics_df.groupBy(vote_pattern).count().toArrow()
    votes = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
    )
    order = np.lexsort(votes.T)
    good_share, accuracies = estimate_accuracies(
        votes[order], pattern_counts["count"].to_numpy()[order]
    )
    return LabelModel(rules, good_share, accuracies.tolist())


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run expectation-maximisation over vote patterns weighted by ``counts``.

    Accuracies are clipped to at least 0.5 to prevent label switching between good and bad.
    """
    good_votes = (votes > 0).astype(float)
    bad_votes = (votes < 0).astype(float)
    total_votes = counts @ (good_votes + bad_votes) + _PRIOR_VOTES
    good_share = 0.5
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts / (
            1 + np.exp(-_logit(good_share) - votes @ _logit(accuracies))
        )
        correct_votes = (
            expected_good @ good_votes
            + (counts - expected_good) @ bad_votes
            + _PRIOR_VOTES * _PRIOR_ACCURACY
        )
        previous_params = np.append(accuracies, good_share)
        accuracies = np.clip(correct_votes / total_votes, 0.5, _MAX_ACCURACY)
        good_share = (expected_good.sum() + _PRIOR_VOTES / 2) / (
            counts.sum() + _PRIOR_VOTES
        )
        good_share = float(np.clip(good_share, 1 - _MAX_ACCURACY, _MAX_ACCURACY))
        if (
            np.abs(np.append(accuracies, good_share) - previous_params).max()
            < _TOLERANCE
        ):
            break
    return good_share, accuracies


def score_quality(
    metrics_df: DataFrame,
    model: LabelModel | None = None,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``quality``, ``base_failed`` and ``kept`` columns to the output of ``measure``.

    ``quality`` is the posterior probability under ``model``, which is fitted to the input by
    default. ``base_failed`` flags texts that are too short or too repetitive, including null and
    empty texts. Other texts are kept if ``quality`` is at least ``min_probability``, even if some
    rules voted against them. Duplicate rows each count toward the fit and get the same result.
    Empty input produces empty output.
    """
    quality = (model or fit_label_model(metrics_df)).probability()
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored_df = metrics_df.withColumns({"quality": quality, "base_failed": base_failed})
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def _logit(probability):
    return np.log(probability / (1 - probability))
