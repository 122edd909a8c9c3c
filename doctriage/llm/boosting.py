"""Gradient-boosted trees for binary classification (Friedman, 2001), fitted on a bounded sample.

The trees are oblivious: all nodes at a level share the same split. A tree can therefore score a
whole batch with one comparison per level, inside the task that processes the page.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from doctriage.llm.logistic import sigmoid

_BINS = 16
_LEARNING_RATE, _PENALTY = 0.3, 5.0
_FEATURE_SHARE, _ROW_SHARE = 0.4, 0.1


class BoostedTrees(NamedTuple):
    """A fitted ensemble: each tree's split feature and threshold per level, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log odds of each sample; ``feature_matrix`` has one row per feature."""
        scores = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(*self):
            scores += leaf_values.take(
                _compute_leaf_indices(feature_matrix, features, thresholds)
            )
        return scores


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Minimise the logistic loss with Newton boosting, adding one tree of depth <= 8 per step.

    Splits are chosen on a subsample drawn by gradient magnitude. Leaf values are fitted on all
    samples.
    """
    rng = np.random.default_rng(seed)
    bin_thresholds = np.array(
        [_compute_bin_thresholds(column) for column in feature_matrix]
    )
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_thresholds, feature_matrix)],
        np.uint8,
    )
    scores, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        predicted = sigmoid(scores)
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        errors = np.abs(gradients)
        sample_probs = np.clip(_ROW_SHARE * errors / (errors.mean() + 1e-12), 0.01, 1)
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        weighted = (
            gradients[sampled] / sample_probs[sampled],
            hessians[sampled] / sample_probs[sampled],
        )
        features, splits = _choose_splits(bins[:, sampled], *weighted, depth, rng)
        leaf_indices = _compute_leaf_indices(bins, features, splits)
        grad_sum, hess_sum = (
            np.bincount(leaf_indices, values, 2**depth)
            for values in (gradients, hessians)
        )
        leaf_values = _LEARNING_RATE * grad_sum / (hess_sum + _PENALTY)
        scores += leaf_values.take(leaf_indices)
        trees.append((features, bin_thresholds[features, splits], leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return thresholds that split a feature's distinct values evenly into bins."""
    values = np.unique(column)
    indices = np.linspace(0, max(len(values) - 2, 0), _BINS - 1).astype(int)
    return (values[indices] + values.take(indices + 1, mode="clip")) / 2


def _choose_splits(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the feature and bin threshold with the highest split gain at each level."""
    leaf_indices = np.zeros(len(gradients), np.int64)
    best_splits = []
    for level in range(depth):
        features = rng.permutation(len(bins))[
            : max(1, round(_FEATURE_SHARE * len(bins)))
        ]
        shape = (len(features), 2**level, _BINS)
        histogram_ids = np.arange(len(features))[:, None] * 2**level + leaf_indices
        flat_bins = (histogram_ids * _BINS + bins[features]).ravel()
        grad_sum, hess_sum = (
            np.bincount(flat_bins, np.tile(values, shape[0]), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for values in (gradients, hessians)
        )
        gains = grad_sum**2 / (hess_sum + _PENALTY)
        gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _PENALTY
        )
        best, split = divmod(int(gains.sum(axis=1)[:, :-1].argmax()), _BINS - 1)
        best_splits.append((features[best], split))
        leaf_indices = 2 * leaf_indices + (bins[features[best]] > split)
    return np.array(best_splits).T


def _compute_leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(feature_matrix.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds):
        leaf_indices += leaf_indices + (feature_matrix[feature] > threshold)
    return leaf_indices
