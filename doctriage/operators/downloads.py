"""Validate downloaded files and convert them to corpus rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions import text
from doctriage.operators.joins import lookup_join
from doctriage.operators.partitions import repartition_small_input
from doctriage.operators.pdf_pages import read_pdfs
from doctriage.sources.schemas import CORPUS, EXTRACTED_COLUMNS
from doctriage.sources.scratch import stage_to_parquet

OK = "ok"

# The PDF header and EOF marker must be within this many bytes of the start and end, respectively.
_MARKER_WINDOW = 1024


def _body_size() -> Column:
    return F.coalesce(F.length("body"), F.lit(0))


def _download_verdict() -> Column:
    head = F.substring("body", 1, _MARKER_WINDOW)
    tail = F.substring(
        "body", -F.least(_body_size(), F.lit(_MARKER_WINDOW)), _MARKER_WINDOW
    )
    return (
        F.when(F.col("http_status").isNull(), "unreachable")
        .when(F.col("http_status") != 200, "http_error")
        .when(_body_size() == 0, "empty")
        .when(~F.contains(head, F.lit(b"%PDF-")), "not_pdf")
        .when(~F.contains(tail, F.lit(b"%%EOF")), "truncated")
        .otherwise(OK)
    )


def classify_downloads(downloads: DataFrame) -> DataFrame:
    """Return deduplicated downloads with their size and ``verdict``. Bodies are not shuffled."""
    classified = downloads.select(
        "download_id",
        "pdf_url",
        _body_size().cast("long").alias("n_bytes"),
        _download_verdict().alias("verdict"),
    )
    return classified.distinct()


def extract_text(downloads: DataFrame) -> DataFrame:
    """Return one corpus row per download, keyed by its id, with its run, timestamp and verdict.

    The verdict is the same as in ``classify_downloads``. The text is null if no file was received
    or nothing could be extracted. A file is flagged as fillable if its form has a text field, and
    otherwise as unreadable if it produced no text.
    """
    verdict = F.col("verdict")
    files = (
        repartition_small_input(downloads)
        .withColumn("verdict", _download_verdict())
        .select(
            F.col("download_id").alias("pdf_id"),
            "run_id",
            "pdf_url",
            "downloaded_at",
            "verdict",
            F.when(verdict == OK, F.col("body")).alias("body"),
        )
    )
    fillable_flag = (
        F.when(F.col("has_text_field"), text.FILLABLE)
        .when(F.col("text").isNotNull(), text.NOT_FILLABLE)
        .when(verdict.isin(OK, "not_pdf", "truncated"), text.UNREADABLE)
    )
    extracted = read_pdfs(files).withColumns(
        {"from_page": F.lit(None).cast("string"), "is_fillable": fillable_flag}
    )
    return extracted.select(*CORPUS.names, "run_id", "downloaded_at", "verdict")


def with_last_download(pdf_links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add the run's latest ``download_id``, its text and a ``status`` to distinct PDF links.

    Only the latest downloads are parsed. The status is their ``classify_downloads`` verdict, or
    ``missing`` if the link has no download.
    """
    join_keys = ["run_id", "pdf_url"]
    latest_id = F.max(F.struct("downloaded_at", "download_id")).download_id.alias(
        "download_id"
    )
    links = stage_to_parquet(
        pdf_links.join(downloads.groupBy(*join_keys).agg(latest_id), join_keys, "left")
    )
    latest_downloads = lookup_join(
        downloads, links.select("download_id").dropna(), ["download_id"], "semi"
    )
    extracted = extract_text(
        repartition_small_input(latest_downloads, chosen_from=downloads)
    ).select(*join_keys, *EXTRACTED_COLUMNS, F.col("verdict").alias("status"))
    return links.join(extracted, join_keys, "left").fillna("missing", ["status"])


def to_extract_attempts(extracted: DataFrame) -> DataFrame:
    """Convert ``extract_text`` output to attempts, for jobs that keep the latest text per URL."""
    renamed = extracted.withColumnsRenamed(
        {"pdf_id": "extract_id", "downloaded_at": "scraped_at"}
    )
    return renamed.select(
        "extract_id", "run_id", "pdf_url", "scraped_at", *EXTRACTED_COLUMNS
    )
