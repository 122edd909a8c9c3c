"""Filter and label corpus rows for training and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions import sampling, text

# Untrimmed text must exceed these lengths, in code points, to be used for training or scoring.
TRAINING_LENGTH_THRESHOLD = 10
SCORING_LENGTH_THRESHOLD = 20


def text_longer_than(length: int) -> Column:
    """Check whether ``text`` has more than ``length`` code points; null for a failed extraction."""
    # A code point is at most four bytes, so the byte length check short-circuits for most texts.
    return (F.octet_length("text") > 4 * length) | (F.length("text") > length)


def filter_by_text_length(
    df: DataFrame, length: int, *, flag: str | None = None
) -> DataFrame:
    """Keep rows whose extracted text is non-null and longer than ``length`` code points.

    If ``flag`` is set, keep all rows and add the result as a boolean column of that name.
    """
    is_valid = F.col("text").isNotNull() & text_longer_than(length)
    return df.withColumn(flag, is_valid) if flag else df.filter(is_valid)


def with_label(df: DataFrame) -> DataFrame:
    """Add ``label``: 1 for a PDF with input fields, else 0."""
    return df.withColumn("label", text.weak_label(F.col("is_fillable")))


def with_split(df: DataFrame, seed: int = sampling.SEED) -> DataFrame:
    """Add ``split``: 70% ``train`` and 30% ``test``, with all rows of a ``pdf_id`` in one split."""
    return df.withColumn("split", sampling.split(F.col("pdf_id"), seed=seed))


def prepare_training_documents(corpus: DataFrame) -> DataFrame:
    """Keep rows with enough text for training and add their labels."""
    return with_label(filter_by_text_length(corpus, TRAINING_LENGTH_THRESHOLD))


def prepare_scoring_documents(df: DataFrame, *, flag: str | None = None) -> DataFrame:
    """Keep rows with enough text for scoring; see ``filter_by_text_length`` for ``flag``."""
    return filter_by_text_length(df, SCORING_LENGTH_THRESHOLD, flag=flag)
