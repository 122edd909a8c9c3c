"""Summary statistics for profiling a corpus before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.functions import text, urls
from doctriage.operators import cleaning
from doctriage.operators.cleaning import (
    SCORING_LENGTH_THRESHOLD,
    TRAINING_LENGTH_THRESHOLD,
    text_longer_than,
)
from doctriage.operators.ordering import with_row_number
from doctriage.sources.scratch import checkpoint

PERCENTILES = (5, 25, 50, 75, 95, 99)


def compute_cleaning_funnel(corpus: DataFrame) -> DataFrame:
    """Return one row counting PDFs that failed, are too short, or remain for training and scoring."""
    return corpus.agg(*funnel_aggregates())


def funnel_aggregates() -> tuple[Column, ...]:
    """Return the aggregate expressions used by ``compute_cleaning_funnel``."""
    is_training_row = text_longer_than(TRAINING_LENGTH_THRESHOLD)
    return (
        F.count("*").alias("total_rows"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.count_if(~is_training_row).alias("too_short"),
        F.count_if(is_training_row).alias("training_rows"),
        F.count_if(text_longer_than(SCORING_LENGTH_THRESHOLD)).alias("scoring_rows"),
        F.count_if(is_training_row & text.is_blank(F.col("text"))).alias("blank_kept"),
        F.count_if(is_training_row & (F.col("is_fillable") == text.FILLABLE)).alias(
            "positives"
        ),
    )


def length_histogram(corpus: DataFrame) -> DataFrame:
    """Count PDFs by trimmed text length, numbering the rows in ascending order with nulls first."""
    counts = corpus.groupBy(F.length(F.trim("text")).alias("len")).agg(
        F.count("*").alias("num_pdfs")
    )
    return with_row_number(counts, "position", ["len"]).select(
        "position", "len", "num_pdfs"
    )


def near_empty_texts(corpus: DataFrame) -> DataFrame:
    """Return the distinct trimmed texts that are too short for training."""
    return (
        corpus.filter(~text_longer_than(TRAINING_LENGTH_THRESHOLD))
        .groupBy(F.trim("text").alias("trimmed_text"))
        .agg(F.count("*").alias("num_pdfs"), F.min("pdf_id").alias("example_pdf_id"))
    )


def fillable_counts(corpus: DataFrame) -> DataFrame:
    """Count training documents by ``is_fillable``, with each value's share and label."""
    documents = cleaning.filter_by_text_length(corpus, TRAINING_LENGTH_THRESHOLD)
    counts = checkpoint(
        documents.groupBy("is_fillable").agg(F.count("*").alias("num_pdfs"))
    )
    total = counts.agg(F.sum("num_pdfs")).scalar()
    return cleaning.with_label(counts.withColumn("share", F.col("num_pdfs") / total))


def extraction_quality_by_site(corpus: DataFrame) -> DataFrame:
    """Count PDFs per site with failed, too short, usable or partial text extraction."""
    num_scraped = F.col("num_pages_scraped")
    num_pages = F.col("num_pages")
    is_partial = (num_scraped >= 0) & (num_scraped < num_pages)
    return (
        corpus.groupBy(urls.site(F.col("pdf_url")).alias("site"))
        .agg(
            F.count("*").alias("pdfs"),
            F.count_if(F.col("text").isNull()).alias("failed"),
            F.count_if(~text_longer_than(SCORING_LENGTH_THRESHOLD)).alias("too_short"),
            F.count_if(text_longer_than(SCORING_LENGTH_THRESHOLD)).alias("usable"),
            F.count_if(is_partial).alias("partly_read"),
            F.sum(F.when(is_partial, num_pages - num_scraped).otherwise(0)).alias(
                "unread_pages"
            ),
        )
        .withColumn("usable_share", F.col("usable") / F.col("pdfs"))
    )


def length_quantiles(
    documents: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate text length percentiles per ``label``, with relative rank error <= 0.001."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        documents.groupBy("label")
        .agg(
            F.count("*").alias("n_docs"),
            F.percentile_approx(F.length("text"), probabilities, accuracy=1000).alias(
                "lengths"
            ),
        )
        .select(
            "label", "n_docs", F.posexplode("lengths").alias("index", "approx_length")
        )
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("label", "percentile", "n_docs", "approx_length")
    )
