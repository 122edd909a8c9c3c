"""Numeric expressions for scores and weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores and weights are published, ranked and compared at six decimal places.
SCORE_SCALE = 1_000_000


def round_score(value: Column) -> Column:
    """Round to six decimal places, avoiding the slow per-value decimal conversion of ``round``."""
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(value * SCORE_SCALE) / SCORE_SCALE + 0.0


def to_probability(log_odds: Column) -> Column:
    """Convert log odds to a rounded probability with the logistic function."""
    return round_score(1 / (1 + F.exp(-log_odds)))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute a numerically stable per-document log loss that is finite for any finite log odds."""
    negative_margin = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
