"""Term-level statistics that feature hashing loses. Inputs have a ``tokens`` column."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions import text
from doctriage.functions.numbers import round_score
from doctriage.model import MIN_DOC_FREQ, FormModel
from doctriage.operators import features
from doctriage.operators.joins import lookup_join
from doctriage.operators.ordering import top_n_per_group
from doctriage.sources.scratch import checkpoint

# Sentinel term added to every document, so its document frequency is the total document count.
# Tokens are never empty, so it cannot collide with a real term.
_DOC_COUNT_TERM = ""

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_SKETCH_GROUPS = 256


def _explode_distinct_terms(tokenized: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each document into one row per distinct ``term``, plus a ``_DOC_COUNT_TERM`` row."""
    terms = F.array_append(F.array_distinct("tokens"), _DOC_COUNT_TERM)
    return tokenized.select(*extra_columns, F.explode(terms).alias("term"))


def _corpus_total(term_counts: DataFrame, column: str) -> Column:
    """Return ``column`` from the ``_DOC_COUNT_TERM`` row as a scalar subquery."""
    return term_counts.filter(F.col("term") == _DOC_COUNT_TERM).select(column).scalar()


def vocabulary(tokenized: DataFrame) -> DataFrame:
    """Return each term with its hash bucket, frequencies, IDF and the bucket's term count."""
    # Concatenate each document's distinct terms with all its tokens, so a single aggregation
    # computes both document frequency and total occurrences.
    term_arrays = tokenized.withColumn(
        "held", F.array_append(F.array_distinct("tokens"), _DOC_COUNT_TERM)
    ).select(F.size("held").alias("n_held"), F.concat("held", "tokens").alias("terms"))
    in_distinct_prefix = F.col("index") < F.col("n_held")
    counts = (
        term_arrays.select("n_held", F.posexplode_outer("terms").alias("index", "term"))
        .groupBy("term")
        .agg(
            F.count_if(~in_distinct_prefix).alias("occurrences"),
            F.count_if(in_distinct_prefix).alias("doc_freq"),
        )
    )
    counts = checkpoint(features.with_bucket(counts))
    terms = counts.filter(F.col("term") != _DOC_COUNT_TERM)
    bucket_sizes = terms.groupBy("bucket").agg(F.count("*").alias("bucket_terms"))
    return terms.join(F.broadcast(bucket_sizes), "bucket").select(
        "term",
        "bucket",
        "occurrences",
        "doc_freq",
        features.idf(F.col("doc_freq"), _corpus_total(counts, "doc_freq")).alias("idf"),
        "bucket_terms",
    )


def find_top_terms(tokenized: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` terms with the highest TF-IDF weight in each document."""
    # Rows that share a pdf_id are separate documents, so assign each a surrogate key.
    document_id = F.monotonically_increasing_id().alias("document")
    term_counts = text.count_terms(F.col("tokens")).alias("counted")
    documents = checkpoint(tokenized.select(document_id, "pdf_id", term_counts))
    doc_freq = checkpoint(
        documents.select(
            F.explode(F.array_append("counted.term", _DOC_COUNT_TERM)).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"))
        .filter(F.col("doc_freq") >= MIN_DOC_FREQ)
    )
    idf_weights = doc_freq.select(
        "term",
        features.idf(F.col("doc_freq"), _corpus_total(doc_freq, "doc_freq")).alias(
            "idf"
        ),
    )
    term_freq = documents.select("document", "pdf_id", F.inline("counted"))
    tf_idf = (
        lookup_join(term_freq, idf_weights, ["term"])
        .withColumn("weight", round_score(F.col("uses") * F.col("idf")))
        .filter(F.col("weight") > 0)
    )
    top_terms = top_n_per_group(tf_idf, top_n, [F.desc("weight"), "term"], ["document"])
    return top_terms.select("pdf_id", "position", "term", "weight")


def find_indicative_terms(tokenized: DataFrame) -> DataFrame:
    """Compute each common term's smoothed log odds ratio between the two ``label`` classes."""
    counts = checkpoint(
        _explode_distinct_terms(tokenized, "label")
        .groupBy("term")
        .agg(
            F.count_if(F.col("label") == 1).alias("form_docs"),
            F.count_if(F.col("label") == 0).alias("other_docs"),
        )
        .filter(F.col("form_docs") + F.col("other_docs") >= MIN_DOC_FREQ)
    )
    form_log_odds, other_log_odds = (
        F.log(
            (F.col(freq_col) + 0.5)
            / (_corpus_total(counts, freq_col) - F.col(freq_col) + 0.5)
        )
        for freq_col in ("form_docs", "other_docs")
    )
    terms = counts.filter(F.col("term") != _DOC_COUNT_TERM)
    return terms.withColumn("log_odds", round_score(form_log_odds - other_log_odds))


def coefficient_terms(tokenized: DataFrame, model: FormModel) -> DataFrame:
    """Return each coefficient with its ascending rank and its bucket's term count and top term."""
    occurrences = (
        tokenized.select(F.explode_outer("tokens").alias("term"))
        .groupBy("term")
        .agg(F.count("term").alias("uses"))
        .filter(F.col("uses") > 0)
    )
    bucket_stats = (
        features.with_bucket(occurrences)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_terms"),
            F.min_by("term", F.struct(-F.col("uses"), "term")).alias("top_term"),
            F.max("uses").alias("top_term_count"),
        )
    )
    ranks = (
        np.argsort(np.argsort(model.coefficients, kind="stable")).astype(np.int32) + 1
    )
    coefficients = features.vectors_to_bucket_table(
        tokenized.sparkSession, coefficient=model.coefficients, position=ranks
    )
    joined = coefficients.join(bucket_stats, "bucket", "left")
    return joined.fillna(0, ["n_terms", "top_term_count"])


def find_frequent_terms(tokenized: DataFrame, support: float = 0.001) -> DataFrame:
    """Return terms with a relative frequency of at least ``support``, and none below half of it.

    Uses a frequent-items sketch to avoid shuffling the whole vocabulary. With ``k`` counters, the
    count error is at most ``3.5 / k`` of the total tokens, here under a quarter of ``support``.
    """
    num_counters = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    sketches = (
        tokenized.select(F.explode_outer("tokens").alias("term"))
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(term, {num_counters}) FILTER (WHERE term IS NOT NULL)"
            ).alias("sketch"),
            F.count("term").alias("tokens"),
        )
        .filter(F.col("tokens") > 0)
    )
    # Spark cannot combine zero sketches; grouping by a constant returns no rows on empty input.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("tokens").alias("total_tokens"),
    )
    heavy_hitters = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        merged.select(F.inline(heavy_hitters), "total_tokens")
        .toDF("term", "approx_count", "total_tokens")
        .filter(F.col("approx_count") >= 0.75 * support * F.col("total_tokens"))
    )
