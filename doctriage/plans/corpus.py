"""Queries that validate, profile and prepare the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doctriage.jobs import corpus as jobs
from doctriage.operators import cleaning, profiling, validation
from doctriage.sources.folder import DataFolder
from doctriage.sources.scratch import resolve_output_dir


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("pdf_corpus")


def reindex_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the corpus keyed by pdf_id, dropping the leftover positional index."""
    return jobs.reindex_corpus(
        _load_corpus(spark, data_dir), resolve_output_dir(spark, output)
    )


def validate_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the violations of each validation rule and write the invalid rows."""
    return jobs.validate_corpus(
        _load_corpus(spark, data_dir), resolve_output_dir(spark, output)
    )


def repeated_pdf_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate IDs, distinguishing exact duplicates from conflicting records."""
    return validation.summarize_duplicate_ids(_load_corpus(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PDFs that failed extraction, are too short, or remain for training and scoring."""
    return profiling.compute_cleaning_funnel(_load_corpus(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PDFs by trimmed text length, to help choose the threshold for empty extractions."""
    return profiling.length_histogram(_load_corpus(spark, data_dir))


def near_empty_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the texts excluded from training for being too short."""
    return profiling.near_empty_texts(_load_corpus(spark, data_dir))


def fillable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training documents by fillable flag to show the class imbalance."""
    return profiling.fillable_counts(_load_corpus(spark, data_dir))


def extraction_quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, empty and partial PDF extractions per site."""
    return profiling.extraction_quality_by_site(_load_corpus(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length percentiles for fillable and non-fillable PDFs."""
    return profiling.length_quantiles(
        cleaning.prepare_training_documents(_load_corpus(spark, data_dir))
    )


def labelled_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned, weakly labelled documents and register them as a SQL view."""
    return jobs.publish_training_set(
        _load_corpus(spark, data_dir), resolve_output_dir(spark, output)
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 70/30 train/test split that is deterministic across clusters."""
    return jobs.split_corpus(
        _load_corpus(spark, data_dir), resolve_output_dir(spark, output)
    )
