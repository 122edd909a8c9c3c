"""A weakly supervised quality classifier that needs no manual labels.

Each text is scored on two aspects: form (prose or junk) and tone (civil or abusive). For each
aspect, heuristic labelling functions vote on every document, and Spark counts the vote patterns. A
label model estimates each function's accuracy from these counts. Its posteriors are the soft labels
for a logistic regression over hashed features, which generalises to texts on which every function
abstains. The regression is fitted on several folds in parallel, and their weights are averaged.

The aspects share every pass over the text but use separate label models: abusive text is mostly
well-formed, so the form labellers would outvote the tone labellers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.llm import arrays
from doctriage.llm.columns import sanitize_text
from doctriage.llm.label_model import LabelModel, fit_label_model
from doctriage.llm.labellers import (
    FORM_LABELLERS,
    Aspect,
    HashedFeatures,
    WordProfile,
    votes,
)
from doctriage.llm.logistic import SparseRows, fit_logistic, sigmoid
from doctriage.llm.tone import TONE_LABELLERS, ToneProfile, learn_toxic_stems
from doctriage.llm.words import WORD, iter_chunk_slices
from doctriage.operators.partitions import repartition_small_input
from doctriage.session import get_shuffle_partitions
from doctriage.sources.scratch import stage_to_parquet

HASH_BUCKETS = 1 << 16
MAX_TRAINING_DOCUMENTS = 20_000
MIN_SCORE = 0.5

_LABELLERS = FORM_LABELLERS, TONE_LABELLERS
_L2_PENALTY = 0.02
_DOCUMENTS_PER_FOLD = 2000
_VOTES_SCHEMA = "draw long, aspect int, votes array<tinyint>"
_FOLD_WEIGHTS_SCHEMA = "fold long, weights array<double>"


@dataclass(frozen=True)
class Scorer:
    """The label model for one aspect and the linear scorer trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, aspect: Aspect) -> np.ndarray:
        """Return the probability that each text is acceptable, or 0 if it has no words."""
        features = aspect.features()
        word_weights = self.weights[features.buckets(len(self.weights))].sum(axis=0)
        margins = arrays.segment_sums(word_weights, features.offsets) * features.scales
        return sigmoid(self.intercept + margins) * (aspect.words.counts() > 0)


@dataclass(frozen=True)
class QualityModel:
    """The form and tone scorers, and the word ``stems`` treated as abusive."""

    form: Scorer
    tone: Scorer
    stems: tuple[str, ...]

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeller, keyed by name."""
        estimates = np.concatenate(
            [self.form.labels.accuracies, self.tone.labels.accuracies]
        )
        names = (labeller.name for labellers in _LABELLERS for labeller in labellers)
        return dict(zip(names, estimates.tolist()))


def fit_quality_model(
    documents: DataFrame,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
    reports: DataFrame | None = None,
) -> QualityModel:
    """Train a quality model on the ``doc_id`` and ``text`` columns.

    The label models use the votes on all documents. The scorers are fitted on a hash-based sample
    of at most ``max_training_documents``, excluding duplicate rows and texts without words. If the
    sample is empty, every text with words scores 0.5.

    If moderator ``reports`` are given, at most ``max_training_documents`` of them are used to extend
    the tone labellers' built-in list of English insults; see ``tone.learn_toxic_stems``.
    """
    stems = (
        ()
        if reports is None
        else learn_toxic_stems(documents, reports, max_training_documents)
    )
    df = documents.select(F.xxhash64("doc_id", "text").alias("draw"), sanitize_text())
    df = df.filter(F.col("text").rlike(WORD))
    votes_df = stage_to_parquet(
        repartition_small_input(df).mapInArrow(
            partial(_apply_labellers, stems), _VOTES_SCHEMA
        )
    )
    label_models = _fit_label_models(votes_df)

    sample_hashes = (
        votes_df.select("draw").distinct().orderBy("draw").limit(max_training_documents)
    )
    sample_size, max_hash = sample_hashes.agg(F.count("*"), F.max("draw")).first()
    mean_weights = np.zeros((len(label_models), HASH_BUCKETS + 1))
    if sample_size:
        fold_id = F.pmod("draw", F.lit(math.ceil(sample_size / _DOCUMENTS_PER_FOLD)))
        folds = (
            df.filter(F.col("draw") <= max_hash).distinct().withColumn("fold", fold_id)
        )
        folds = folds.repartition(
            get_shuffle_partitions(documents.sparkSession), "fold"
        )
        weights_df = folds.groupBy("fold").applyInArrow(
            lambda fold: _fit_fold(label_models, stems, fold), _FOLD_WEIGHTS_SCHEMA
        )
        fold_weights = arrays.flatten_lists(
            weights_df.toArrow().sort_by("fold")["weights"]
        )
        mean_weights = fold_weights.reshape(-1, *mean_weights.shape).mean(axis=0)
    scorers = (
        Scorer(model, weights[:-1], weights[-1])
        for model, weights in zip(label_models, mean_weights)
    )
    return QualityModel(*scorers, stems)


def score_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace ``quality_score``, ``tone_score`` and ``kept`` (both scores >= ``min_score``).

    ``quality_score`` is near 1 for prose and near 0 for junk. ``tone_score`` is near 1 for civil
    text and near 0 for abusive text. Scores depend only on the row's full ``text``, so duplicate
    rows get the same scores. Null texts and texts without words score 0 on both.
    """
    scores = F.col("quality_score")
    scored = repartition_small_input(documents).withColumn(
        "quality_score", _score_text(model)
    )
    meets_threshold = F.array_min(scores) >= min_score
    return scored.withColumns(
        {"quality_score": scores[0], "tone_score": scores[1], "kept": meets_threshold}
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    return repartition_small_input(documents).filter(
        F.array_min(_score_text(model)) >= min_score
    )


def _build_aspects(texts: pa.Array, stems: tuple[str, ...]) -> tuple[Aspect, Aspect]:
    profile = WordProfile(texts)
    return profile, ToneProfile(profile, stems)


def _score_text(model: QualityModel) -> Column:
    """Return the form and tone scores of ``text``, evaluated once even if referenced repeatedly."""

    @F.arrow_udf("array<double>")
    def quality_scores(texts: pa.Array) -> pa.Array:
        scores = np.empty((len(texts), 2))
        for chunk in iter_chunk_slices(texts):
            form, tone = _build_aspects(texts[chunk], model.stems)
            scores[chunk] = np.column_stack(
                [model.form.score(form), model.tone.score(tone)]
            )
        return _matrix_to_list_array(scores.round(6))

    return quality_scores.asNondeterministic()(sanitize_text())


def _apply_labellers(
    stems: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            hashes = batch["draw"][chunk]
            for aspect_id, aspect in enumerate(
                _build_aspects(batch["text"][chunk], stems)
            ):
                aspect_ids = np.full(len(hashes), aspect_id, np.int32)
                vote_lists = _matrix_to_list_array(votes(_LABELLERS[aspect_id], aspect))
                yield pa.record_batch(
                    {"draw": hashes, "aspect": aspect_ids, "votes": vote_lists}
                )


def _fit_label_models(votes_df: DataFrame) -> list[LabelModel]:
    """Fit one label model per aspect; ``n`` labellers produce at most ``3 ** n`` vote patterns."""
    pattern_counts = sorted(votes_df.groupBy("aspect", "votes").count().collect())
    models = []
    for aspect_id, labellers in enumerate(_LABELLERS):
        aspect_rows = [row for row in pattern_counts if row.aspect == aspect_id]
        patterns = np.array([row.votes for row in aspect_rows]).reshape(
            -1, len(labellers)
        )
        models.append(
            fit_label_model(patterns, np.array([row["count"] for row in aspect_rows]))
        )
    return models


def _fit_fold(
    label_models: Sequence[LabelModel], stems: tuple[str, ...], fold: pa.Table
) -> pa.Table:
    """Fit one fold and return each aspect's weights and intercept, concatenated in aspect order."""
    texts = fold.sort_by("draw")["text"].combine_chunks()
    examples = [[] for _ in label_models]
    for chunk in iter_chunk_slices(texts):
        for aspect_id, aspect in enumerate(_build_aspects(texts[chunk], stems)):
            targets = label_models[aspect_id].posterior(
                votes(_LABELLERS[aspect_id], aspect)
            )
            examples[aspect_id].append((*_to_sparse(aspect.features()), targets))
    weights = []
    for aspect_examples in examples:
        row_lengths, buckets, values, targets = map(
            np.concatenate, zip(*aspect_examples)
        )
        features = SparseRows(
            arrays.lengths_to_offsets(row_lengths), buckets, values, HASH_BUCKETS
        )
        weights.append(fit_logistic(features, targets, _L2_PENALTY))
    return pa.table(
        {
            "fold": fold["fold"][:1],
            "weights": _matrix_to_list_array(np.hstack(weights)[None]),
        }
    )


def _to_sparse(features: HashedFeatures) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct buckets per text, the bucket indices and their values."""
    counts = np.diff(features.offsets)
    row_starts = np.repeat(np.arange(len(counts)), counts) * HASH_BUCKETS
    flat_indices, frequencies = np.unique(
        row_starts + features.buckets(HASH_BUCKETS), return_counts=True
    )
    row_indices, buckets = np.divmod(flat_indices, HASH_BUCKETS)
    return (
        np.bincount(row_indices, minlength=len(counts)),
        buckets,
        frequencies * features.scales[row_indices],
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
