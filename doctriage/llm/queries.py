"""Queries that run this package's operators on a data folder with default parameters.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). An optional
``labels`` table (doc_id, toxic) holds moderator reports for some of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.llm import (
    decontamination,
    embeddings,
    language,
    main_text,
    mixing,
    quality,
    simhash,
    substrings,
)
from doctriage.llm.words import WHITESPACE_PATTERN
from doctriage.sources import files
from doctriage.sources.folder import DataFolder
from doctriage.sources.inputs import read_dataset


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data folder with all its columns."""
    return read_dataset(spark, DataFolder(spark, data_dir).path(table))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read ``doc_id`` and ``toxic`` from ``labels``, or return None if the table is missing."""
    if not files.exists(spark, DataFolder(spark, data_dir).path("labels")):
        return None
    return read(spark, data_dir, "labels").select("doc_id", "toxic")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduplicated = substrings.remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    irregular_whitespace = rf"[\x09-\x0D]{WHITESPACE_PATTERN}*+| {WHITESPACE_PATTERN}++"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), irregular_whitespace, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and locate the closest match in each."""
    documents = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(documents, benchmark)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group within its label."""
    return embeddings.find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.fit_language_model(documents.filter(~F.col("held_out")))
    texts = documents.select("doc_id", "held_out", "text")
    return language.identify_language(texts, model).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    extracted = main_text.extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's form and tone scores, and whether it passes the quality filter."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(documents, reports=read_reports(spark, data_dir))
    return quality.score_quality(documents, model).drop("text")
