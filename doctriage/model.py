"""Classifier parameters, stored as fixed-length vectors independent of the corpus size."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np

# Size of the hashed feature space, and the minimum document frequency for a nonzero weight.
NUM_BUCKETS = 10_000
MIN_DOC_FREQ = 5

# A document is classified as a form when its probability exceeds this threshold.
FORM_THRESHOLD = 0.5


@dataclass(frozen=True, eq=False)
class DocumentFrequencies:
    """The total document count and the document frequency of each hash bucket."""

    documents: int
    doc_freq: np.ndarray

    @property
    def idf(self) -> np.ndarray:
        """Smoothed inverse document frequency per bucket; 0 for buckets below ``MIN_DOC_FREQ``."""
        smoothed = np.log((self.documents + 1) / (self.doc_freq + 1))
        return np.where(self.doc_freq >= MIN_DOC_FREQ, smoothed, 0.0)


@dataclass(frozen=True, eq=False)
class FormModel:
    """A logistic regression model over hashed TF-IDF features, with its featurization settings.

    If ``frequencies`` is None, they are fitted on each batch being scored. A model trained on a
    single class has an infinite intercept, so it always predicts that class.
    """

    intercept: float
    coefficients: np.ndarray
    stop_words: tuple[str, ...]
    frequencies: DocumentFrequencies | None = None
    parameters: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len(self.coefficients) != NUM_BUCKETS:
            raise ValueError(
                f"a model needs {NUM_BUCKETS} coefficients, this one has {len(self.coefficients)}"
            )
        if math.isnan(self.intercept) or not np.isfinite(self.coefficients).all():
            raise ValueError(
                "a model's intercept must be a number and its coefficients finite"
            )

    @property
    def saw_both_classes(self) -> bool:
        """Whether the training data contained both forms and non-forms."""
        return math.isfinite(self.intercept)

    @property
    def bucket_weights(self) -> np.ndarray:
        """The contribution of one token in each bucket to a document's log odds."""
        if self.frequencies is None:
            raise ValueError("the model holds no document frequencies")
        return self.frequencies.idf * self.coefficients

    def digest(self) -> str:
        """Return a SHA-256 hash of all model state that affects scoring."""
        weights = self.coefficients if self.frequencies is None else self.bucket_weights
        metadata = repr((self.intercept, self.stop_words, self.frequencies is None))
        return hashlib.sha256(metadata.encode() + weights.tobytes()).hexdigest()

    def with_frequencies(self, frequencies: DocumentFrequencies | None) -> FormModel:
        """Return a copy with the document frequencies replaced, or cleared if None."""
        return replace(self, frequencies=frequencies)
