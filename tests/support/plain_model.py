"""Reference feature extraction and an exact logistic regression solver, without Spark."""

import functools
import hashlib
from dataclasses import dataclass

import numpy as np

from doctriage.plans.shared_sql import terms_cte
from tests.support import rows


@dataclass(frozen=True)
class Documents:
    records: list
    counts: np.ndarray

    def column(self, name):
        return np.array([record[name] for record in self.records])

    def drawn(self, num_buckets):
        digests = (
            hashlib.md5(f"100:{key}".encode()).hexdigest()
            for key in self.column("pdf_id")
        )
        return np.array([int(digest[:8], 16) % num_buckets for digest in digests])

    def idf(self, subset=slice(None)):
        doc_freq = (self.counts[subset] > 0).sum(axis=0)
        return np.log((len(self.counts[subset]) + 1) / (doc_freq + 1)) * (doc_freq >= 5)


@functools.cache
def documents(folder, table="pdf_corpus", longer_than=10):
    records = rows.run_sql(
        folder,
        f"""WITH {terms_cte(table, longer_than)}
        SELECT * EXCLUDE (document) FROM documents LEFT JOIN (
            SELECT document, list([bucket, uses::INT]) AS used FROM counts GROUP BY document
        ) USING (document)""",
    ).to_pylist()
    counts = np.zeros((len(records), 10_000))
    for index, record in enumerate(records):
        for bucket, term_freq in record["used"] or []:
            counts[index, bucket] = term_freq
    return Documents(records, counts)


@dataclass(frozen=True)
class FittedModel:
    intercept: float
    coefficients: np.ndarray

    def prob(self, features):
        return 1 / (1 + np.exp(-(features @ self.coefficients + self.intercept)))

    def log_loss(self, features, labels):
        log_odds = features @ self.coefficients + self.intercept
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    def objective(self, features, labels, reg_param=0.3):
        scaled_coefs = self.coefficients * features.std(axis=0, ddof=1)
        return (
            self.log_loss(features, labels)
            + reg_param / 2 * scaled_coefs @ scaled_coefs
        )


def fit_logistic_regression(features, labels, reg_param=0.3, balanced=False):
    """Fit to convergence with Newton's method in the row space of the standardised features."""
    weights = 1 / np.bincount(labels)[labels] if balanced else np.ones(len(labels))
    weights = weights / weights.sum()
    mean = weights @ features
    std = np.sqrt(weights @ (features - mean) ** 2 / (1 - weights @ weights))
    has_variance = std > 1e-12
    scaled_features = (features - mean)[:, has_variance] / std[has_variance]
    basis, _ = np.linalg.qr(scaled_features.T)
    design = np.column_stack([np.ones(len(labels)), scaled_features @ basis])
    penalty = np.diag([0.0] + [reg_param] * basis.shape[1])

    solution = np.zeros(design.shape[1])
    for _ in range(50):
        prob = 1 / (1 + np.exp(-design @ solution))
        gradient = design.T @ (weights * (prob - labels)) + penalty @ solution
        if np.abs(gradient).max() < 1e-10:
            break
        hessian = (design.T * (weights * prob * (1 - prob))) @ design + penalty
        solution -= np.linalg.solve(hessian, gradient)

    coefficients = np.zeros(features.shape[1])
    coefficients[has_variance] = basis @ solution[1:] / std[has_variance]
    return FittedModel(solution[0] - mean @ coefficients, coefficients)


def auc(scores, labels):
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (np.sign(pairwise_diffs).mean() + 1) / 2
