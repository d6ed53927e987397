"""Tokenization of HTML attribute values, and a model that scores elements by those tokens."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

Tokens = tuple[str, ...]

# Absolute score beyond which an element is considered content or boilerplate.
SIGNIFICANT_WEIGHT = 1.0

_WORD_PATTERN = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+(?![a-z])")

# Suffixes that only indicate a container, as in "commentlist".
_CONTAINER_SUFFIX_PATTERN = re.compile(
    "(?<=..)(?:area|block|box|container|list|section|wrap|wrapper)$"
)

_NUM_ITERATIONS = 300
_REGULARIZATION = 0.3
_MIN_CURVATURE = 0.05


@lru_cache(maxsize=4_096)
def tokens_of(value: str, is_anchor: bool = False) -> Tokens:
    """Split an attribute value into lowercase word tokens, stripping container suffixes.

    The id of a section or heading often just repeats its title. For these anchors, also emit ``#``
    and a ``#``-prefixed copy of each word, so the model can learn separate weights for them.
    """
    words = [
        _CONTAINER_SUFFIX_PATTERN.sub("", word.lower())
        for word in _WORD_PATTERN.findall(value)
    ]
    return (*words, "#", *(f"#{word}" for word in words)) if is_anchor else tuple(words)


@dataclass(frozen=True)
class NameModel:
    """Per-token contributions to the log odds that an element contains main text."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, samples: Sequence[Tokens], labels: np.ndarray) -> "NameModel":
        """Fit a logistic regression with no intercept, so that unknown tokens are neutral."""
        rows = np.repeat(np.arange(len(samples)), [len(tokens) for tokens in samples])
        vocabulary, columns = np.unique(
            [t for tokens in samples for t in tokens], return_inverse=True
        )
        weights = np.zeros(len(vocabulary))
        row_lengths = np.bincount(rows)[rows]
        for _ in range(_NUM_ITERATIONS):
            predicted = 1 / (1 + np.exp(-np.bincount(rows, weights[columns])[rows]))
            gradient = (
                np.bincount(columns, labels[rows] - predicted)
                - _REGULARIZATION * weights
            )
            curvatures = row_lengths * np.maximum(
                predicted * (1 - predicted), _MIN_CURVATURE
            )
            weights += gradient / (np.bincount(columns, curvatures) + _REGULARIZATION)
        return cls(dict(zip(vocabulary.tolist(), weights.tolist())))

    def scores(self, tokens: Tokens) -> tuple[float, float, float]:
        """Return the sum, minimum and maximum of an element's token weights."""
        weights = [self.weights.get(token, 0.0) for token in tokens] or [0.0]
        return sum(weights), min(weights), max(weights)

    def is_suspect(self, tokens: Tokens) -> bool:
        """Return whether the tokens mark an element as boilerplate."""
        return self.scores(tokens)[0] < -SIGNIFICANT_WEIGHT
