"""Streaming ingestion of shard records into the corpus as the PDF workers write them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from doctriage.concurrency import run_concurrently
from doctriage.operators import shards
from doctriage.sources.delimited import framed_records
from doctriage.sources.stream_tables import AppendTable
from doctriage.sources.tables import Versions
from doctriage.streaming.job import StreamJob, first_deliveries


def ingest_shards(records: DataFrame, output: str) -> StreamJob:
    """Append valid records to ``corpus`` and invalid records to ``quarantine``, exactly once.

    Each batch's new records are staged in ``working``, then moved to ``archive`` once both tables
    have been written. The source files are not modified.
    """
    deduplicated_df = first_deliveries(records, shards.RECORD_KEY)
    return _ingest(deduplicated_df, output, lambda batch_df: batch_df, "written_at")


def ingest_worker_files(lines: DataFrame, output: str) -> StreamJob:
    """Like ``ingest_shards``, but stateless, for ``sources.delimited.stream_worker_lines``."""
    return _ingest(lines, output, framed_records)


def _ingest(
    stream: DataFrame,
    output: str,
    to_records: Callable[[DataFrame], DataFrame],
    *extra_cols: str,
) -> StreamJob:
    def split_by_validity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
        parsed_df = shards.parse_records(records)
        return shards.good_records(parsed_df, *extra_cols), shards.bad_records(
            parsed_df
        )

    spark = stream.sparkSession
    valid_df, invalid_df = split_by_validity(
        to_records(spark.createDataFrame([], stream.schema))
    )
    corpus = AppendTable(spark, f"{output}/corpus", valid_df.schema)
    quarantine = AppendTable(spark, f"{output}/quarantine", invalid_df.schema)
    staging = Versions(spark, f"{output}/working")
    archive = Versions(spark, f"{output}/archive")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = staging.publish(to_records(batch_df), version=batch_id)
        writes = zip((corpus, quarantine), split_by_validity(staged_df))
        run_concurrently(
            spark, [partial(table.append, df, batch_id) for table, df in writes]
        )
        staging.hand_over(archive)

    sink = stream.writeStream.foreachBatch(write_batch)
    return StreamJob(spark, sink, f"{output}/_checkpoints/ingest", corpus.read)
