"""Test that streams match batch results despite micro-batching, late rows, duplicates or restarts."""

import itertools
import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from doctriage.plans import ingest_sql, live
from doctriage.sources import files, stream_tables
from doctriage.sources.folder import DataFolder
from doctriage.sources.inputs import read_corpus, read_dataset
from doctriage.sources.schemas import SchemaError
from doctriage.sources.tables import Versions
from doctriage.streaming import crawl
from tests.support import awkward_crawl, rows
from tests.support.statements import QUERIES, assert_matches_statement

LOG_TABLES = (
    "page_fetches",
    "link_log",
    "pdf_downloads",
    "pdf_extracts",
    "shard_records",
)
STREAMING_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == live.__name__
]
OUTPUT_TABLE_BY_QUERY = {
    "stream_ingest_shards": "corpus",
    "stream_pdf_links": "pdf_queue",
    "stream_frontier": "frontier",
    "stream_crawl_progress": "progress",
    "stream_latest_extracts": "latest_extracts",
    "stream_pdf_queue_wait": "queue_waits",
    "stream_document_frequencies": "document_frequencies",
    "stream_score_extracts": "extract_scores",
    "stream_extract_downloads": "corpus",
}


def write_crawl_in_batches(folder, num_batches):
    """Write the edge-case crawl in batches with random duplicate rows, yielding after each batch."""
    tables = awkward_crawl.tables()
    rng = random.Random(6)
    for name in tables.keys() - LOG_TABLES:
        rows.append_records(folder, name, tables[name])
    for batch_id in range(num_batches):
        for name in LOG_TABLES:
            rows.append_records(
                folder,
                name,
                tables[name][batch_id::num_batches] + rng.sample(tables[name], 20),
            )
        yield batch_id


def delete_checkpoint_commit(output, batch_id):
    """Delete a batch's commit log entry to simulate a crash between its write and its commit."""
    (commits_dir,) = Path(output).glob("_checkpoints/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_stream_accepts_empty_folder_but_rejects_invalid_schema(spark, tmp_path):
    table_dir = tmp_path / "pdf_extracts.parquet"
    table_dir.mkdir()
    assert live.stream_latest_extracts(spark, str(tmp_path)).isEmpty()
    rows.frame(spark, "pdf_extracts", [{}]).drop("text").write.mode("append").parquet(
        str(table_dir)
    )
    with pytest.raises(SchemaError, match="text is missing"):
        live.stream_latest_extracts(spark, str(tmp_path))


def test_batch_jobs_can_read_streamed_corpus(spark, awkward_folder, tmp_path, output):
    for _ in write_crawl_in_batches(tmp_path / "data", 2):
        live.stream_ingest_shards(spark, str(tmp_path / "data"), output)
    corpus_df = read_corpus(spark, f"{output}/corpus")
    expected = rows.run_sql(awkward_folder, ingest_sql.MERGE_SHARDS)
    rows.assert_same_rows(corpus_df, expected.select(corpus_df.columns))


def test_ingest_archives_only_after_successful_write(
    spark, awkward_folder, output, monkeypatch
):
    original_write_text = files.write_text

    def fail_on_corpus_write(session, location, text):
        if "/corpus/" in location:
            raise OSError("the store is gone")
        original_write_text(session, location, text)

    working = Versions(spark, f"{output}/working")
    archive = Versions(spark, f"{output}/archive")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_text", fail_on_corpus_write)
        live.stream_ingest_shards(spark, awkward_folder, output)
    assert working.current() and not archive.current()

    actual_df = live.stream_ingest_shards(spark, awkward_folder, output)
    assert_matches_statement(actual_df, "stream_ingest_shards", awkward_folder)
    assert list(archive.versions()) == [0] and not list(
        Path(working.location).iterdir()
    )
    expected = rows.run_sql(awkward_folder, ingest_sql.QUARANTINE_SHARD_RECORDS)
    rows.assert_same_rows(read_dataset(spark, f"{output}/quarantine"), expected)


def test_running_stream_picks_up_new_crawl_run(spark, tmp_path, output):
    def start_run(run_id):
        link = {
            "run_id": run_id,
            "url": "https://town.example/",
            "found_at": awkward_crawl.START,
        }
        rows.append_records(
            tmp_path, "crawl_runs", [{"run_id": run_id, "site_domain": "town.example"}]
        )
        rows.append_records(tmp_path, "link_log", [link])

    rows.append_records(tmp_path, "page_fetches", [])
    start_run(1)
    data = DataFolder(spark, tmp_path)
    log_streams = data.stream("link_log"), data.stream("page_fetches")
    run_buffer = crawl.RunGate(
        data.stream("crawl_runs"), lambda: data.table("crawl_runs")
    )
    job = crawl.track_frontier(*log_streams, run_buffer, output)
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        start_run(2)
        # The first call may return based on a file listing that started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    rows.assert_same_rows(
        job.result().select("run_id", "state"), [(1, "queued"), (2, "queued")]
    )


@pytest.mark.parametrize("name", ["stream_pdf_links", "stream_frontier"])
def test_handles_out_of_order_runs_fetches_and_links(spark, tmp_path, output, name):
    url = "https://town.example/"
    timestamp = awkward_crawl.START
    row_by_table = {
        "crawl_runs": {"site_domain": "town.example"},
        "page_fetches": {
            "url": url,
            "fetched_at": timestamp,
            "http_status": 200,
            "html": "<a href=a.pdf>",
        },
        "link_log": {"url": url, "found_at": timestamp},
    }
    # Each run receives its three rows in a different order, with a stream restart after each row.
    arrival_orders = dict(enumerate(itertools.permutations(row_by_table)))
    for step in range(3):
        for table, row in row_by_table.items():
            run_ids = [
                run_id
                for run_id, order in arrival_orders.items()
                if order[step] == table
            ]
            rows.append_records(
                tmp_path, table, [{**row, "run_id": run_id} for run_id in run_ids]
            )
        QUERIES[name](spark, str(tmp_path), output)
    # The last crawl run arrives in its own micro-batch.
    for table in ("page_fetches", "crawl_runs"):
        rows.append_records(tmp_path, table, [{**row_by_table[table], "run_id": 6}])
        actual_df = QUERIES[name](spark, str(tmp_path), output)
    expected = (
        (f"{url}a.pdf", url)
        if name == "stream_pdf_links"
        else (url, "visited", timestamp)
    )
    rows.assert_same_rows(actual_df, [(run_id, *expected) for run_id in range(7)])


def test_lookup_scans_few_folders_as_batches_accumulate(spark, output, monkeypatch):
    assert (
        max(
            len(list(stream_tables._iter_covering_batch_ids(last_id, -1)))
            for last_id in range(10_000)
        )
        < 32
    )
    monkeypatch.setattr(stream_tables, "BATCHES_PER_FOLD", 3)
    table = stream_tables.KeyedTable(
        spark, output, "key bigint, total bigint", {"total": "sum(total)"}
    )
    for batch_id in range(13):
        # Each batch contains a new key and a late-arriving row for the oldest key.
        batch_df = spark.sql(
            f"SELECT explode(array(0L, {batch_id + 1}L)) AS key, 1L AS total"
        )
        table.upsert(batch_df, batch_id)
    candidates_df = table.rows_near(batch_df, 12)
    assert len(candidates_df.inputFiles()) == 3 and candidates_df.count() == 4
    rows.assert_same_rows(table.read(), [(0, 13), *((key, 1) for key in range(1, 14))])
