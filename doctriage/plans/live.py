"""Queries that run a streaming job over all available input and return its output table.

Rerunning a query with the same ``output`` processes only new files. With a trigger ``interval``
such as ``"5 minutes"``, it polls for new files until it is stopped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doctriage.jobs.score import get_or_create_pinned_model
from doctriage.sources.folder import DataFolder
from doctriage.sources.scratch import resolve_output_dir
from doctriage.streaming import crawl, downloads, extracts, ingest


def _run_gate(data: DataFolder) -> crawl.RunGate:
    return crawl.RunGate(data.stream("crawl_runs"), partial(data.table, "crawl_runs"))


def stream_ingest_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming shard records into the corpus table exactly once."""
    records = DataFolder(spark, data_dir).stream("shard_records")
    return ingest.ingest_shards(records, resolve_output_dir(spark, output)).run(
        interval
    )


def stream_pdf_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enqueue PDF links from incoming pages for the PDF workers, deduplicated per run."""
    data = DataFolder(spark, data_dir)
    fetches = data.stream("page_fetches")
    return crawl.pdf_links(
        fetches, _run_gate(data), resolve_output_dir(spark, output)
    ).run(interval)


def stream_frontier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the queued, visited and failed pages of each crawl run."""
    data = DataFolder(spark, data_dir)
    link_log = data.stream("link_log")
    fetches = data.stream("page_fetches")
    job = crawl.track_frontier(
        link_log, fetches, _run_gate(data), resolve_output_dir(spark, output)
    )
    return job.run(interval)


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly fetch and failure counts for each crawl run."""
    fetches = DataFolder(spark, data_dir).stream("page_fetches")
    return crawl.track_progress(fetches, resolve_output_dir(spark, output)).run(
        interval
    )


def stream_latest_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest successful extract for each PDF, handling out-of-order attempts."""
    attempts = DataFolder(spark, data_dir).stream("pdf_extracts")
    return extracts.latest_extracts(attempts, resolve_output_dir(spark, output)).run(
        interval
    )


def stream_pdf_queue_wait(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the extract and link streams to measure how long PDFs wait in the queue."""
    data = DataFolder(spark, data_dir)
    link_log = data.stream("link_log")
    attempts = data.stream("pdf_extracts")
    return extracts.queue_wait(
        link_log, attempts, resolve_output_dir(spark, output)
    ).run(interval)


def stream_document_frequencies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the hashed document frequencies incrementally, without rereading earlier texts."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_dir(spark, output)
    attempts = data.stream("pdf_extracts")
    return extracts.document_frequencies(attempts, data.stop_words(), output).run(
        interval
    )


def stream_score_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming PDF extracts using fixed document frequencies from the corpus."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_dir(spark, output)
    model = get_or_create_pinned_model(
        *data.corpus_and_model(), f"{output}/stream_model"
    )
    return extracts.score_extracts(data.stream("pdf_extracts"), model, output).run(
        interval
    )


def stream_extract_downloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Extract text and compute a form probability for each incoming download exactly once."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_dir(spark, output)
    model = get_or_create_pinned_model(
        *data.corpus_and_model(), f"{output}/stream_model"
    )
    return downloads.extract_downloads(data.stream("pdf_downloads"), model, output).run(
        interval
    )
