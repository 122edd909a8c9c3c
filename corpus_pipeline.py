"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes a session, the previous stage's output and the data directory. Its result is
written to shared storage as Parquet and read back, so losing an executor recomputes at most part
of one stage. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.llm import decontamination, mixing, quality, simhash, substrings
from doctriage.llm.columns import named
from doctriage.llm.queries import read, read_reports
from doctriage.session import build_session
from doctriage.sources.scratch import stage_to_parquet
from doctriage.sources.tables import publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop junk, abuse and documents with no words."""
    model = quality.fit_quality_model(docs, reports=read_reports(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id per group and all rows with a null id."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word."""
    other_cols = F.struct(*map(named, docs.drop("text").columns)).alias("rest")
    deduped = substrings.remove_repeats(docs.select("doc_id", "text", other_cols))
    filtered = deduped.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return _refresh_char_counts(
        filtered.select("text", "rest.*").select(*map(named, docs.columns))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item from ``sf_dir``."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time a document is sampled, with its ``epoch`` and the sampled words."""
    return _refresh_char_counts(mixing.mix_documents(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="table that receives the mix")
    args = parser.parse_args()
    publish(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
