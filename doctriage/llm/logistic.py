"""Logistic regression with soft labels on a sparse matrix that fits in one task."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from doctriage.llm.arrays import segment_sums

_NEWTON_STEPS, _CONJUGATE_STEPS = 8, 10


class SparseRows(NamedTuple):
    """CSR matrix: ``offsets[i]:offsets[i + 1]`` slices row ``i`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``, whose last entry is the intercept."""
        return (
            segment_sums(self.values * weights[self.columns], self.offsets)
            + weights[-1]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Return ``X.T @ row_weights``, with ``row_weights.sum()`` appended for the intercept."""
        entries = self.values * np.repeat(row_weights, np.diff(self.offsets))
        return np.append(
            np.bincount(self.columns, entries, self.width), row_weights.sum()
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: SparseRows, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise L2-regularised cross-entropy and return the weights followed by the intercept."""
    weights = np.zeros(features.width + 1)

    def loss(candidate: np.ndarray) -> float:
        margins = features.times(candidate)
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + l2_penalty * np.sum(candidate**2) / 2
        )

    def hessian_product(variances: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return (
            features.transposed_times(variances * features.times(vector))
            + l2_penalty * vector
        )

    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features.times(weights))
        gradient = features.transposed_times(predicted - targets) + l2_penalty * weights
        step = _solve_conjugate_gradient(
            partial(hessian_product, predicted * (1 - predicted)), gradient
        )
        weights = min(
            (weights - step_size * step for step_size in (1, 0.5, 0.1)), key=loss
        )
    return weights


def _solve_conjugate_gradient(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_STEPS):
        if (squared_norm := np.sum(residual**2)) < 1e-18:
            break
        product = matvec(direction)
        step_size = squared_norm / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + np.sum(residual**2) / squared_norm * direction
    return solution
