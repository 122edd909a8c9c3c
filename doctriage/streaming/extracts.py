"""Streaming jobs that process the PDF workers' extraction attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.model import FormModel
from doctriage.operators import cleaning, features, scoring
from doctriage.operators.extracts import (
    ATTEMPT_ORDER,
    earliest_discovery_time,
    queue_waits,
    filter_successful_extracts,
)
from doctriage.operators.joins import lookup_join
from doctriage.sources.schemas import EXTRACTED_COLUMNS
from doctriage.sources.scratch import checkpoint, stage_to_parquet
from doctriage.sources.stream_tables import KeyedTable
from doctriage.streaming.job import StreamJob, first_deliveries

_PDF_KEY = ["run_id", "pdf_url"]

_LATEST_EXTRACTS = (
    "pdf_url string, extract_id bigint, scraped_at timestamp_ntz, text string, num_pages int, "
    "num_pages_scraped int, is_fillable string"
)
_QUEUE_EVENTS = (
    "run_id bigint, pdf_url string, found_at timestamp_ntz, extract_id bigint, "
    "scraped_at timestamp_ntz"
)
_QUEUE_WAITS = "extract_id bigint, run_id bigint, pdf_url string, found_at timestamp_ntz, wait_seconds bigint"


def _select_scoring_documents(extracts: DataFrame, *columns: str) -> DataFrame:
    return cleaning.prepare_scoring_documents(extracts).select(
        "extract_id", *columns, "text"
    )


def score_extracts(extracts: DataFrame, model: FormModel, output: str) -> StreamJob:
    """Append the score of each usable extraction to ``extract_scores`` exactly once."""
    if model.frequencies is None:
        raise ValueError(
            "scoring a stream needs a model with fixed document frequencies"
        )
    scored_df = scoring.score(
        _select_scoring_documents(extracts, "run_id", "pdf_url"), model
    )
    predictions = scoring.with_prediction(
        first_deliveries(scored_df, ["extract_id"])
    ).select("extract_id", "run_id", "pdf_url", "prediction", "prob")
    spark = extracts.sparkSession
    location = f"{output}/extract_scores"

    def read_result() -> DataFrame:
        return spark.read.schema(predictions.schema).parquet(location)

    sink = predictions.writeStream.format("parquet").option("path", location)
    return StreamJob(spark, sink, f"{output}/_checkpoints/scores", read_result)


def latest_extracts(extracts: DataFrame, output: str) -> StreamJob:
    """Upsert the latest successful extraction for each URL into ``latest_extracts``."""
    spark = extracts.sparkSession
    order_key = f"struct({', '.join(ATTEMPT_ORDER)})"
    merges = {
        name: f"max_by({name}, {order_key})"
        for name in (*ATTEMPT_ORDER, *EXTRACTED_COLUMNS)
    }
    table = KeyedTable(spark, f"{output}/latest_extracts", _LATEST_EXTRACTS, merges)
    sink = filter_successful_extracts(extracts).writeStream.foreachBatch(table.upsert)
    return StreamJob(spark, sink, f"{output}/_checkpoints/latest", table.read)


def document_frequencies(
    extracts: DataFrame, stop_words: Sequence[str], output: str
) -> StreamJob:
    """Maintain per-bucket document counts in ``document_frequencies``; bucket -1 holds the total.

    The result includes the ``idf`` of each non-empty bucket as of the last batch.
    """
    location = f"{output}/document_frequencies"
    schema = "bucket int, doc_freq bigint"
    table = KeyedTable(
        extracts.sparkSession, location, schema, {"doc_freq": "sum(doc_freq)"}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(features.compute_bucket_doc_freq(batch_df), batch_id)

    def read_result() -> DataFrame:
        doc_freqs = table.read()
        is_total = F.col("bucket") == features.DOC_COUNT_BUCKET
        num_docs = doc_freqs.filter(is_total).select("doc_freq").scalar()
        idf = features.idf(F.col("doc_freq"), num_docs)
        return doc_freqs.filter(~is_total).withColumn("idf", idf)

    term_counts = features.compute_term_counts(
        _select_scoring_documents(extracts), stop_words
    )
    sink = first_deliveries(term_counts, ["extract_id"]).writeStream.foreachBatch(
        write_batch
    )
    return StreamJob(
        extracts.sparkSession, sink, f"{output}/_checkpoints/frequencies", read_result
    )


def queue_wait(link_log: DataFrame, extracts: DataFrame, output: str) -> StreamJob:
    """Upsert the time from link discovery to each extraction into ``queue_waits``.

    Both streams are logged to ``queue_events``. Each batch reads the log only for the affected runs
    and rematches its URLs, so either side can arrive first, with any delay. A stream-stream join
    would keep the same history in the state store and emit every link-extraction pair.
    """
    spark = extracts.sparkSession
    attempts = extracts.select(*_PDF_KEY, "extract_id", "scraped_at")
    events = (
        link_log.select("run_id", F.col("url").alias("pdf_url"), "found_at")
        .unionByName(attempts, allowMissingColumns=True)
        .filter(F.col("pdf_url").isNotNull())
    )
    event_log = KeyedTable(spark, f"{output}/queue_events", _QUEUE_EVENTS, {})
    merges = {"found_at": "min(found_at)", "wait_seconds": "max(wait_seconds)"}
    wait_times = KeyedTable(spark, f"{output}/queue_waits", _QUEUE_WAITS, merges)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = stage_to_parquet(batch_df)
        event_log.upsert(new_events, batch_id)
        wait_times.upsert(
            queue_waits(
                *_get_rows_to_rematch(
                    event_log.rows_near(new_events, batch_id), new_events
                )
            ),
            batch_id,
        )

    sink = events.writeStream.foreachBatch(write_batch)
    return StreamJob(spark, sink, f"{output}/_checkpoints/queue_wait", wait_times.read)


def _get_rows_to_rematch(
    history: DataFrame, new_events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the logged link discoveries and extraction attempts to rematch for ``new_events``.

    For each URL, only attempts at or after its earliest new event can change. The batch-wide
    minimum timestamp is also pushed down to the Parquet scan, which skips older files using their
    statistics.
    """

    def is_relevant_since(cutoff: Column) -> Column:
        return (F.col("scraped_at") >= cutoff) | (
            F.col("found_at") >= earliest_discovery_time(cutoff)
        )

    min_event_time = F.min(F.coalesce("found_at", "scraped_at"))
    (batch_min_time,) = new_events.agg(min_event_time.cast("string")).first()
    recent_events = history.filter(
        is_relevant_since(F.lit(batch_min_time).cast("timestamp_ntz"))
    )
    attempted_keys = (
        recent_events.dropna(subset="scraped_at").select(*_PDF_KEY).distinct()
    )
    affected_keys = (
        new_events.groupBy(*_PDF_KEY)
        .agg(min_event_time.alias("since"))
        .join(attempted_keys, _PDF_KEY)
    )
    events = lookup_join(recent_events, checkpoint(affected_keys), _PDF_KEY)
    events = checkpoint(events.filter(is_relevant_since(F.col("since"))))
    return events.dropna(subset="found_at"), events.dropna(subset="scraped_at")
