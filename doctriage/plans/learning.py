"""Queries that train the classifier and evaluate how well it generalises."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.functions import sampling, text, urls
from doctriage.jobs import train
from doctriage.operators import (
    cleaning,
    evaluation,
    features,
    reports,
    scoring,
    training,
)
from doctriage.operators.training import TrainingSet, in_training_split
from doctriage.sources.folder import DataFolder
from doctriage.sources.models import load_model
from doctriage.sources.scratch import resolve_output_dir


def _build_training_set(
    data: DataFolder, *columns: str | Column, frequencies_from: Column | None = None
) -> TrainingSet:
    corpus, stop_words = data.corpus_and_stop_words()
    documents = cleaning.with_split(cleaning.prepare_training_documents(corpus))
    documents = documents.select(*columns, "label", "text")
    return TrainingSet.from_documents(documents, stop_words, frequencies_from)


def train_form_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the classifier, rank the test documents and save the model."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_dir(spark, output)
    scores = train.train_classifier(
        *data.corpus_and_stop_words(), f"{output}/model", output
    )
    return scores.select("pdf_id", "pdf_url", "label", "split", "prob", "prediction")


def fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients fitted on the training split, with the intercept as bucket -1."""
    dataset = _build_training_set(DataFolder(spark, data_dir), "split")
    return training.build_coefficient_table(
        spark, training.fit(dataset.where(in_training_split()))
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and log loss per split, fitting IDF and the model on the training split only."""
    dataset = _build_training_set(
        DataFolder(spark, data_dir), "split", frequencies_from=in_training_split()
    )
    return training.compute_split_metrics(
        dataset.rows, training.fit(dataset.where(in_training_split()))
    )


def holdout_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and compute ROC, precision and F-measure by threshold for each split."""
    dataset = _build_training_set(
        DataFolder(spark, data_dir), "split", frequencies_from=in_training_split()
    )
    scored = training.apply(
        dataset.rows, training.fit(dataset.where(in_training_split()))
    )
    return evaluation.compute_curve_points(
        evaluation.confusion_by_threshold(scored, ["split"]), ["split"]
    )


def preview_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and return the 50 highest-scoring test documents for manual review."""
    preview = text.truncate_text(F.col("text")).alias("preview")
    dataset = _build_training_set(
        DataFolder(spark, data_dir), "pdf_id", "pdf_url", preview, "split"
    )
    model = training.fit(dataset.where(in_training_split()))
    return reports.top_documents(
        training.apply(dataset.rows.filter(~in_training_split()), model)
    )


def train_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights, since forms are rare, and return the scores."""
    dataset = _build_training_set(
        DataFolder(spark, data_dir), "pdf_id", "pdf_url", "split"
    )
    model = training.fit(
        dataset.where(in_training_split()), training.Settings(balanced=True)
    )
    return training.apply(dataset.rows, model).select(
        "pdf_id", "pdf_url", "label", "split", "prob"
    )


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default regularization strength with others by three-fold cross-validation."""
    fold = sampling.assign_fold(F.col("pdf_id"), training.FOLDS).alias("fold")
    return training.cross_validate(
        _build_training_set(DataFolder(spark, data_dir), fold)
    )


def score_unseen_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold score for each PDF, with folds grouped by site."""
    site = urls.site(F.col("pdf_url")).alias("site")
    dataset = _build_training_set(
        DataFolder(spark, data_dir), "pdf_id", "pdf_url", site
    )
    dataset = replace(dataset, rows=training.with_group_folds(dataset.rows, "site"))
    scored = training.compute_out_of_fold_scores(dataset)
    return scored.select("pdf_id", "pdf_url", "site", "label", "fold", "prob")


def train_save_and_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the full corpus and score new extracts with both the fitted and reloaded model."""
    data = DataFolder(spark, data_dir)
    model_path = f"{resolve_output_dir(spark, output)}/model"
    corpus, stop_words = data.corpus_and_stop_words()
    texts = cleaning.prepare_scoring_documents(data.table("pdf_extracts")).select(
        "extract_id", "text"
    )
    fitted_model = train.train_final_model(corpus, stop_words, model_path)
    reloaded_model = fitted_model and load_model(spark, model_path)
    term_counts = features.compute_term_counts(
        texts, reloaded_model.stop_words if reloaded_model else stop_words
    )
    scored = training.apply(
        training.apply(term_counts, reloaded_model), fitted_model, "prob_before_save"
    )
    # Deduplicate after scoring to avoid shuffling the text column.
    return scored.drop("counts").distinct()


def export_spark_ml_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a pipeline of built-in Spark ML stages, reload it and score the test documents."""
    corpus, stop_words = DataFolder(spark, data_dir).corpus_and_stop_words()
    documents = cleaning.with_split(cleaning.prepare_training_documents(corpus))
    model_path = f"{resolve_output_dir(spark, output)}/spark_ml_model"
    exported_path = train.export_model(
        documents.filter(in_training_split()), stop_words, model_path
    )
    test_documents = documents.filter(~in_training_split()).select(
        "pdf_id", "pdf_url", "label", "text"
    )
    return scoring.score_with_spark_ml(
        test_documents, exported_path and PipelineModel.load(exported_path)
    )
