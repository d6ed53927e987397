"""Gradient-boosted decision trees for binary classification (Friedman, 2001), as NumPy arrays.

This lets a task score a page's nodes in the same process that parsed them. MLlib's trees would
require one JVM row per node, and a shuffle to reassemble the pages.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_REGULARIZATION = 5.0

# Subsample the features for each tree so that the model does not rely on any single one.
_FEATURE_FRACTION = 0.35
_MIN_FEATURES = 8

# Examples whose absolute gradient is at most this are excluded from split finding.
_MIN_GRADIENT = 3e-3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row.

    Split ``i`` routes values above its threshold to node ``2i + 1`` and the rest to node ``2i``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each example (column) of ``feature_matrix``."""
        scores = np.zeros(feature_matrix.shape[1])
        for split_features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            scores += leaf_values[
                _get_leaf_indices(feature_matrix, split_features, thresholds)
            ]
        return scores


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 7,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton steps on the logistic loss. ``feature_matrix`` has a row per feature."""
    quantiles = np.arange(1, _NUM_BINS) / _NUM_BINS
    bin_edges = np.array(
        [
            np.quantile(np.unique(row), quantiles, method="lower")
            for row in feature_matrix
        ]
    )
    bin_edges[:, 0] = feature_matrix.min(axis=1)
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix)], np.uint8
    )
    bin_edges = np.pad(bin_edges, [(0, 0), (0, 1)], constant_values=np.inf)

    scores = np.zeros(len(labels))
    fitted_trees = []
    rng = np.random.default_rng(0)
    for _ in range(trees):
        probabilities = 1 / (1 + np.exp(-scores))
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        is_active = np.abs(gradients) > _MIN_GRADIENT
        feature_subset = rng.permutation(len(bins))[
            : max(_MIN_FEATURES, int(_FEATURE_FRACTION * len(bins)))
        ]
        sampled_bins = bins[feature_subset].compress(is_active, axis=1)
        subset_indices, split_bins = _grow_tree(
            sampled_bins, gradients[is_active], hessians[is_active], depth
        )
        split_features = feature_subset[subset_indices]
        thresholds = bin_edges[split_features, split_bins]
        leaf_indices = _get_leaf_indices(feature_matrix, split_features, thresholds)
        gradient_sums, hessian_sums = (
            np.bincount(leaf_indices, w, 1 << depth) for w in (gradients, hessians)
        )
        leaf_values = learning_rate * gradient_sums / (hessian_sums + _REGULARIZATION)
        scores += leaf_values[leaf_indices]
        fitted_trees.append((split_features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree level by level and return each split's feature and last left-hand bin."""
    split_features, split_bins = np.zeros((2, 1 << depth), np.int64)
    nodes = np.ones(len(gradients), np.int64)
    example_indices = np.arange(len(gradients))
    for width in 1 << np.arange(depth):
        offsets = (nodes - width) * _NUM_BINS
        histograms = [
            [np.bincount(offsets + row, weights, width * _NUM_BINS) for row in bins]
            for weights in (gradients, hessians)
        ]
        left_sums = (
            np.array(histograms, float)
            .reshape(2, len(bins), width, _NUM_BINS)
            .cumsum(axis=3)
        )
        gains = sum(
            g**2 / (h + _REGULARIZATION)
            for g, h in (left_sums, left_sums[..., -1:] - left_sums)
        )
        best_splits = gains.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
        split_features[width : 2 * width], split_bins[width : 2 * width] = np.divmod(
            best_splits, _NUM_BINS
        )
        nodes = 2 * nodes + (
            bins[split_features[nodes], example_indices] > split_bins[nodes]
        )
    return split_features, split_bins


def _get_leaf_indices(
    feature_matrix: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    num_examples = feature_matrix.shape[1]
    values = feature_matrix.ravel()
    nodes = np.ones(num_examples, np.int64)
    columns = np.arange(num_examples)
    row_starts = split_features * num_examples
    for _ in range(len(split_features).bit_length() - 1):
        nodes = 2 * nodes + (values[row_starts[nodes] + columns] > thresholds[nodes])
    return nodes - len(split_features)
