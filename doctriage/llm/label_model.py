"""Estimate the accuracy of labelling functions from their agreement, without ground truth.

Each labeller is assumed to have its own accuracy when it does not abstain, and to make errors
independently of the others (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from doctriage.llm.logistic import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

# The prior assumes every labeller is better than chance, which also breaks the class symmetry.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_MAX_STEPS, _TOLERANCE = 500, 1e-9


class LabelModel(NamedTuple):
    """The prior probability of the good class and the accuracy of each labeller."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns and their counts."""
    model = LabelModel(0.5, np.full(patterns.shape[1], _PRIOR_ACCURACY))
    vote_counts = counts @ (patterns != ABSTAIN)
    for _ in range(_MAX_STEPS):
        expected_good = counts * model.posterior(patterns)
        expected_correct = expected_good @ (patterns == GOOD) + (
            counts - expected_good
        ) @ (patterns == BAD)
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            vote_counts + _PRIOR_VOTES
        )
        max_delta = np.abs(accuracies - model.accuracies).max()
        model = LabelModel((expected_good.sum() + 1) / (counts.sum() + 2), accuracies)
        if max_delta < _TOLERANCE:
            break
    return model


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
