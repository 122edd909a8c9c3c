"""Hashed TF-IDF features.

Each document remains a single row: its tokens become a sparse count vector, which is scaled by a
fixed-length weight vector. Only the 10,000 document frequencies are shuffled, unless they are
fitted per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    RegexTokenizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doctriage.functions import text
from doctriage.model import MIN_DOC_FREQ, NUM_BUCKETS, DocumentFrequencies
from doctriage.operators.joins import split_by_hot_keys
from doctriage.operators.partitions import repartition_small_input
from doctriage.session import get_shuffle_partitions
from doctriage.sources.scratch import checkpoint

# Sentinel bucket added to every document, so the same aggregation also counts the documents.
DOC_COUNT_BUCKET = -1

# Spark map lookups are linear scans, so bucket weights are sharded into this many small maps.
_MAP_PARTS = 100

# A task that aggregates entire groups holds both the partial and final counts in memory, so it
# gets only a fraction of a normal shuffle partition.
_TASKS_PER_PARTITION = 4


def vector_indices(vector_col: str) -> Column:
    """Return the bucket indices of a sparse vector column in ascending order."""
    return F.unwrap_udt(vector_col)["indices"]


def compact_vector_indices(vector_col: str) -> Column:
    """Cast ``vector_indices`` to the narrowest type that fits all buckets, for smaller shuffles."""
    return vector_indices(vector_col).cast("array<smallint>")


def vector_values(vector_col: str) -> Column:
    """Return the values of a sparse vector column, aligned with ``vector_indices``."""
    return F.unwrap_udt(vector_col)["values"]


def idf(doc_freq: Column, num_docs: Column | int) -> Column:
    """Compute smoothed inverse document frequency; 0 if ``doc_freq`` is below ``MIN_DOC_FREQ``."""
    return F.when(
        doc_freq >= MIN_DOC_FREQ, F.log((num_docs + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def tokenize(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Replace ``text`` with ``tokens`` and ``n_words``, the word count before stop word removal."""
    words = repartition_small_input(documents).withColumn(
        "_words", text.words(F.col("text"))
    )
    tokens = text.remove_stop_words("_words", stop_words)
    return words.withColumns({"n_words": F.size("_words"), "tokens": tokens}).drop(
        "text", "_words"
    )


def hash_tokens(
    df: DataFrame, input_col: str = "tokens", output_col: str = "counts"
) -> DataFrame:
    """Add a sparse vector of token counts per bucket (MurmurHash3, seed 42)."""
    return _build_hashing_tf(input_col, output_col).transform(df)


def _build_hashing_tf(input_col: str, output_col: str) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=NUM_BUCKETS)


def compute_term_counts(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Replace ``text`` with ``counts``, a sparse vector of token counts per bucket."""
    return hash_tokens(tokenize(documents, stop_words)).drop("n_words", "tokens")


def with_bucket(terms: DataFrame) -> DataFrame:
    """Add the ``bucket`` of each ``term``. SQL's ``hash`` pads strings and would not match."""
    vectors = hash_tokens(
        terms.withColumn("_term", F.array("term")), "_term", "_vector"
    )
    # If nullable, a later join would push a null check below any aggregation and hash every token.
    bucket = F.coalesce(vector_indices("_vector")[0], F.lit(0))
    return vectors.select(*terms.columns, bucket.alias("bucket"))


def compute_bucket_doc_freq(term_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``doc_freq`` per group for each non-empty bucket and for ``DOC_COUNT_BUCKET``."""
    buckets = F.explode(
        F.array_append(vector_indices("counts"), DOC_COUNT_BUCKET)
    ).alias("bucket")
    doc_buckets = term_counts.select(*group_cols, buckets)
    return doc_buckets.groupBy(*group_cols, "bucket").agg(
        F.count("*").alias("doc_freq")
    )


def compute_idf_per_group(
    term_counts: DataFrame, group_col: str, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return one row per group with its bucket weights in ``idf``, omitting groups with none.

    A row holds at most 10,001 weights regardless of group size. Read them with ``lookup_idf``.

    Large groups use map-side aggregation. Small groups repeat too few buckets to benefit from it,
    so they are first repartitioned by group, with one bucket array per document.
    Pass ``keys_like`` to estimate group sizes from a DataFrame that is cheaper to scan.
    """
    large_groups, small_groups = split_by_hot_keys(
        term_counts, [group_col], keys_like=keys_like
    )
    small_doc_freq = (
        small_groups.select(
            group_col, compact_vector_indices("counts").alias("buckets")
        )
        .repartition(
            _TASKS_PER_PARTITION * get_shuffle_partitions(term_counts.sparkSession),
            group_col,
        )
        .withColumn("bucket", F.explode(F.array_append("buckets", DOC_COUNT_BUCKET)))
        .groupBy(group_col, "bucket")
        .agg(F.count("*").alias("doc_freq"))
    )
    large_idf = _build_idf_maps(
        compute_bucket_doc_freq(large_groups, group_col), group_col
    )
    return large_idf.unionByName(_build_idf_maps(small_doc_freq, group_col))


def _build_idf_maps(doc_freq: DataFrame, group_col: str) -> DataFrame:
    frequent_buckets = doc_freq.filter(F.col("doc_freq") >= MIN_DOC_FREQ)
    num_docs = F.max("doc_freq").over(Window.partitionBy(group_col))

    def collect_idf_map(key_col: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key_col, "idf"))).alias("idf")

    return (
        frequent_buckets.withColumn("idf", idf(F.col("doc_freq"), num_docs))
        .groupBy(group_col, (F.col("bucket") % _MAP_PARTS).alias("part"))
        .agg(collect_idf_map("bucket"))
        .groupBy(group_col)
        .agg(collect_idf_map("part"))
    )


def lookup_idf(weights: Column, bucket: Column) -> Column:
    """Look up a bucket's weight in the ``idf`` map from ``compute_idf_per_group``; 0 if absent."""
    return F.coalesce(weights[bucket % _MAP_PARTS][bucket], F.lit(0.0))


def collect_frequencies(doc_freq: DataFrame) -> DocumentFrequencies:
    """Collect the output of ``compute_bucket_doc_freq`` (at most 10,001 rows) into a vector."""
    table = doc_freq.select("bucket", "doc_freq").toArrow()
    counts = np.zeros(NUM_BUCKETS + 1, dtype=np.int64)
    counts[table["bucket"].to_numpy()] = table["doc_freq"].to_numpy()
    return DocumentFrequencies(int(counts[DOC_COUNT_BUCKET]), counts[:NUM_BUCKETS])


def fit_frequencies(term_counts: DataFrame) -> DocumentFrequencies:
    """Compute document frequencies from the ``counts`` vectors."""
    return collect_frequencies(compute_bucket_doc_freq(term_counts))


def count_terms_and_fit_frequencies(
    documents: DataFrame, stop_words: Sequence[str], *, flag: str | None = None
) -> tuple[DataFrame, DocumentFrequencies]:
    """Return the ``compute_term_counts`` output and document frequencies, scanning the text once.

    All other columns are checkpointed with the counts, so select only the ones you need first. If
    ``flag`` names a boolean column, only rows where it is true contribute to the frequencies.
    """
    term_counts = checkpoint(compute_term_counts(documents, stop_words))
    return term_counts, fit_frequencies(
        term_counts.filter(F.col(flag)) if flag else term_counts
    )


def scale_counts(
    term_counts: DataFrame, weights: np.ndarray, output_col: str
) -> DataFrame:
    """Add ``output_col``: ``counts`` scaled element-wise by ``weights``, with the same indices."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="counts", outputCol=output_col
    )
    return scaler.transform(term_counts)


def build_spark_ml_stages(
    term_counts: DataFrame, stop_words: Sequence[str]
) -> list[Transformer]:
    """Build equivalent Spark ML ``text``-to-``features`` stages, fitting IDF on ``term_counts``."""
    normalized_stop_words = sorted({word.lower() for word in stop_words})
    return [
        RegexTokenizer(
            inputCol="text", outputCol="runs", pattern=text.WORD, gaps=False
        ),
        StopWordsRemover(
            inputCol="runs",
            outputCol="tokens",
            stopWords=normalized_stop_words,
            caseSensitive=True,
        ),
        _build_hashing_tf("tokens", "counts"),
        IDF(inputCol="counts", outputCol="features", minDocFreq=MIN_DOC_FREQ).fit(
            term_counts
        ),
    ]


def explode_features(df: DataFrame, *key_cols: str) -> DataFrame:
    """Explode ``counts`` and ``features`` into one row per document and non-empty bucket."""
    entries = F.arrays_zip(
        vector_indices("counts").alias("bucket"),
        vector_values("counts").cast("array<int>").alias("term_count"),
        vector_values("features").alias("tfidf"),
    )
    return df.select(*key_cols, F.inline(entries))


def vectors_to_bucket_table(spark: SparkSession, **vectors: np.ndarray) -> DataFrame:
    """Convert fixed-length vectors to a DataFrame with one row per ``bucket``."""
    buckets = np.arange(NUM_BUCKETS, dtype=np.int32)
    return spark.createDataFrame(pa.table({"bucket": buckets, **vectors}))


def to_array_literal(spark: SparkSession, vector: np.ndarray) -> Column:
    """Convert a fixed-length vector to a constant array column indexed by bucket."""
    # Use a scalar subquery: a literal would print all of its elements in every query plan string.
    return spark.createDataFrame(pa.table({"vector": [vector]})).scalar()


def compute_bucket_statistics(term_counts: DataFrame) -> DataFrame:
    """Compute term count, document frequency and IDF per bucket, plus the total document count."""
    entries = F.arrays_zip(
        F.array_append(vector_indices("counts"), DOC_COUNT_BUCKET).alias("bucket"),
        vector_values("counts").cast("array<bigint>").alias("uses"),
    )
    bucket_counts = checkpoint(
        term_counts.select(F.inline(entries))
        .groupBy("bucket")
        .agg(F.sum("uses").alias("term_count"), F.count("*").alias("doc_freq"))
    )
    frequencies = collect_frequencies(bucket_counts)
    return (
        vectors_to_bucket_table(
            term_counts.sparkSession, doc_freq=frequencies.doc_freq, idf=frequencies.idf
        )
        .join(
            F.broadcast(bucket_counts.select("bucket", "term_count")), "bucket", "left"
        )
        .select(
            "bucket",
            F.coalesce("term_count", F.lit(0)).alias("term_count"),
            "doc_freq",
            "idf",
            F.lit(frequencies.documents).cast("long").alias("documents"),
        )
    )
