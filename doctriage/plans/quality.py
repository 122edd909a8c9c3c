"""Queries that evaluate the saved model against the weak labels of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doctriage.operators import evaluation, features, scoring
from doctriage.plans.ranking import select_scoring_documents, score_corpus_documents
from doctriage.sources.folder import DataFolder


def _compute_confusion(spark: SparkSession, data_dir: str, *group: str) -> DataFrame:
    scored = score_corpus_documents(DataFolder(spark, data_dir), *group, "label")
    return evaluation.confusion_by_threshold(scored, group)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return evaluation.area_under_roc(_compute_confusion(spark, data_dir))


def auc_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per site to identify where the model ranks forms poorly."""
    return evaluation.area_under_roc(
        _compute_confusion(spark, data_dir, "site"), ["site"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(_compute_confusion(spark, data_dir))


def binned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the ROC curve to at most 1,000 points for plotting."""
    return evaluation.binned_roc_curve(_compute_confusion(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve, which is most useful when forms are rare."""
    return evaluation.pr_curve(_compute_confusion(spark, data_dir))


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F-measure at every threshold."""
    return evaluation.f_measure_curve(_compute_confusion(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the threshold with the highest F-measure against the default of 0.5."""
    return evaluation.find_best_threshold(_compute_confusion(spark, data_dir))


def review_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the known forms found by reviewing the top N% of the ranking."""
    return evaluation.cumulative_gains(_compute_confusion(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess calibration by comparing each bin's mean score with its fraction of fillable PDFs."""
    return evaluation.calibration_curve(
        score_corpus_documents(DataFolder(spark, data_dir), "label")
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction changes between the previous and current saved models."""
    data = DataFolder(spark, data_dir)
    corpus, current_model = data.corpus_and_model()
    scored, frequencies = features.count_terms_and_fit_frequencies(
        select_scoring_documents(corpus, "label"), current_model.stop_words
    )
    for model, prob_col in (
        (data.model("previous"), "previous_prob"),
        (current_model, "prob"),
    ):
        scored = scoring.with_probability(
            scored, model.with_frequencies(frequencies), prob_col
        )
    return evaluation.count_prediction_changes(scored)
