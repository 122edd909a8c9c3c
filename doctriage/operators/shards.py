"""Parsing and validation of the delimited records written by the PDF workers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from doctriage.functions import records
from doctriage.functions.binding import evaluate_once
from doctriage.functions.records import GOOD, HEADER
from doctriage.operators.joins import lookup_join
from doctriage.sources.schemas import CORPUS

SHARD_KEY = ["run_id", "worker"]
RECORD_KEY = [*SHARD_KEY, "record_no"]

# Fallback file prefix for runs whose arguments were not recorded.
DEFAULT_PREFIX = "scrape"


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse each ``raw_record`` independently, adding its ``verdict`` and typed corpus fields.

    The error verdicts are ``quoting``, ``field_count``, ``pdf_id`` and ``page_count``. Only
    malformed records keep their raw text. This is a map-only transformation and supports streaming.
    """
    record = F.col("raw_record")
    fields = F.col("_fields")
    string_values = {
        name: records.unquote_field(F.get(fields, index))
        for index, name in enumerate(CORPUS.names)
    }
    numeric_values = {
        field.name: records.parse_strict_integer(F.col(field.name), field.dataType)
        for field in CORPUS
        if field.dataType != StringType()
    }
    invalid_num_pages, invalid_num_pages_scraped = (
        F.col(name).isNotNull() & numeric_values[name].isNull()
        for name in ("num_pages", "num_pages_scraped")
    )
    verdict = (
        F.when(F.col("record_no") == 0, HEADER)
        .when(~records.is_well_quoted(record, fields), "quoting")
        .when(F.size(fields) != len(CORPUS), "field_count")
        .when(numeric_values["pdf_id"].isNull(), "pdf_id")
        .when(invalid_num_pages | invalid_num_pages_scraped, "page_count")
        .otherwise(GOOD)
    )
    return (
        raw.withColumn("_fields", evaluate_once(records.split_raw_fields(record)))
        .withColumns(string_values)
        .withColumns({**numeric_values, "verdict": verdict})
        .withColumn("raw_record", F.when(is_malformed_record(), record))
        .drop("_fields")
    )


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``RECORD_KEY``."""
    return df.dropDuplicates(RECORD_KEY)


def is_valid_record() -> Column:
    """Return whether a parsed record is valid and can be loaded."""
    return F.col("verdict") == GOOD


def is_malformed_record() -> Column:
    """Return whether a parsed record is malformed. Headers are neither valid nor malformed."""
    return ~F.col("verdict").isin(GOOD, HEADER)


def good_records(parsed: DataFrame, *extra: str) -> DataFrame:
    """Return the valid records with their key, any ``extra`` columns, and the corpus fields."""
    return parsed.filter(is_valid_record()).select(*RECORD_KEY, *extra, *CORPUS.names)


def bad_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records with their raw text and rejection ``reason``."""
    reason = F.col("verdict").alias("reason")
    return parsed.filter(is_malformed_record()).select(
        *RECORD_KEY, reason, "raw_record"
    )


def with_shard_name(df: DataFrame, runs: DataFrame | None) -> DataFrame:
    """Add ``shard_name``, built from the run's file prefix and the worker number."""
    prefix = F.lit(DEFAULT_PREFIX)
    if runs is not None:
        df = lookup_join(df, runs.select("run_id", "file_prefix"), ["run_id"], "left")
        prefix = F.coalesce("file_prefix", prefix)
    return df.withColumn("shard_name", F.concat_ws("_", prefix, "worker")).drop(
        "file_prefix"
    )


def build_manifest(parsed: DataFrame, runs: DataFrame | None) -> DataFrame:
    """Return the name and record statistics of each shard, including header-only shards."""
    aggregates = {
        "good_records": F.count_if(is_valid_record()),
        "bad_records": F.count_if(is_malformed_record()),
        "null_text": F.count_if(is_valid_record() & F.col("text").isNull()),
        "text_chars": F.coalesce(
            F.sum(F.when(is_valid_record(), F.length("text"))), F.lit(0)
        ),
    }
    shard_stats = parsed.groupBy(*SHARD_KEY).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return with_shard_name(shard_stats, runs).select(
        *SHARD_KEY, "shard_name", *aggregates
    )
