"""Queries for corpus term statistics and the features derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doctriage.operators import cleaning, features, vocabulary
from doctriage.sources.folder import DataFolder
from doctriage.sources.scratch import resolve_output_dir
from doctriage.sources.tables import publish


def _load_training_texts(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, tuple[str, ...]]:
    corpus, stop_words = DataFolder(spark, data_dir).corpus_and_stop_words()
    return (
        cleaning.prepare_training_documents(corpus).select(*columns, "text"),
        stop_words,
    )


def _load_training_tokens(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return features.tokenize(*_load_training_texts(spark, data_dir, *columns))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each training document into lowercase tokens and remove stop words."""
    return _load_training_tokens(spark, data_dir, "pdf_id")


def bucket_idf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store the inverse document frequencies of the hashed features."""
    term_counts = features.compute_term_counts(*_load_training_texts(spark, data_dir))
    output_path = f"{resolve_output_dir(spark, output)}/bucket_idf"
    return publish(features.compute_bucket_statistics(term_counts), output_path).drop(
        "documents"
    )


def tfidf_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each training document's labelled TF-IDF vector and return the exploded entries."""
    documents, stop_words = _load_training_texts(spark, data_dir, "pdf_id", "label")
    term_counts, frequencies = features.count_terms_and_fit_frequencies(
        documents, stop_words
    )
    vectors = features.scale_counts(term_counts, frequencies.idf, "features")
    stored_vectors = publish(vectors, f"{resolve_output_dir(spark, output)}/features")
    return features.explode_features(stored_vectors, "pdf_id")


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact vocabulary with frequencies, IDF and the number of terms per hash bucket."""
    return vocabulary.vocabulary(_load_training_tokens(spark, data_dir))


def form_indicative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's log odds ratio between fillable forms and other PDFs."""
    return vocabulary.find_indicative_terms(
        _load_training_tokens(spark, data_dir, "label")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms in the corpus as candidate stop words."""
    return vocabulary.find_frequent_terms(_load_training_tokens(spark, data_dir))


def top_terms_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF weight for each PDF."""
    corpus, stop_words = DataFolder(spark, data_dir).corpus_and_stop_words()
    documents = cleaning.prepare_scoring_documents(corpus).select("pdf_id", "text")
    return vocabulary.find_top_terms(features.tokenize(documents, stop_words))


def coefficient_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved model's coefficients and map each to the terms in its hash bucket."""
    corpus, model = DataFolder(spark, data_dir).corpus_and_model()
    documents = cleaning.prepare_scoring_documents(corpus).select("text")
    return vocabulary.coefficient_terms(
        features.tokenize(documents, model.stop_words), model
    )
