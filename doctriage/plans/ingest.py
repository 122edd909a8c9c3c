"""Queries that transform downloads, extraction attempts and shard records into corpus rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doctriage.jobs import corpus as corpus_jobs
from doctriage.jobs import downloads as download_jobs
from doctriage.jobs import shards as shard_jobs
from doctriage.operators import extracts, shards
from doctriage.sources.folder import DataFolder
from doctriage.sources.scratch import resolve_output_dir
from doctriage.sources.tables import publish


def triage_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify downloads as usable or failed, and write the list of failures."""
    files = DataFolder(spark, data_dir).table("pdf_downloads")
    return download_jobs.triage_downloads(files, resolve_output_dir(spark, output))


def extract_pdf_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract each download's text, page counts and fillable flag, and write a corpus row."""
    files = DataFolder(spark, data_dir).table("pdf_downloads")
    return download_jobs.extract_pdf_text(files, resolve_output_dir(spark, output))


def extract_archive_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the ``extract_pdf_text`` job on the archive, whose files come from many PDF producers."""
    files = DataFolder(spark, data_dir).table("pdf_archive")
    return download_jobs.extract_pdf_text(files, resolve_output_dir(spark, output))


def retry_failed_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PDFs whose latest extraction attempt failed, for the workers to retry."""
    return extracts.find_failing_urls(DataFolder(spark, data_dir).table("pdf_extracts"))


def write_worker_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each PDF worker's attempts as backtick-delimited files, and read them back."""
    tables = DataFolder(spark, data_dir).tables(
        "pdf_extracts", "link_log", "crawl_runs"
    )
    return shard_jobs.write_worker_shards(*tables, resolve_output_dir(spark, output))


def quarantine_shard_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write malformed shard records to a quarantine table, with the rejection reason."""
    malformed = shards.bad_records(
        shards.parse_records(DataFolder(spark, data_dir).table("shard_records"))
    )
    return publish(
        shards.deduplicate_records(malformed),
        f"{resolve_output_dir(spark, output)}/quarantine",
    )


def convert_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each worker's shard to Parquet, and return a manifest of the output."""
    records, runs = DataFolder(spark, data_dir).tables("shard_records", "crawl_runs")
    return shard_jobs.convert_shards(
        shards.parse_records(records), runs, resolve_output_dir(spark, output)
    )


def merge_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all worker shards into a single corpus table."""
    parsed = shards.parse_records(DataFolder(spark, data_dir).table("shard_records"))
    return shard_jobs.merge_shards(parsed, resolve_output_dir(spark, output))


def upsert_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest successful extraction of each PDF into the existing corpus."""
    corpus, attempts = DataFolder(spark, data_dir).tables("pdf_corpus", "pdf_extracts")
    return corpus_jobs.upsert_corpus(
        corpus, attempts, resolve_output_dir(spark, output)
    )
