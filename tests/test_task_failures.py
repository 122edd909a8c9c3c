"""Test that jobs neither lose nor duplicate rows when tasks fail partway and are retried."""

import pytest
from pyspark import TaskContext

from doctriage.sources.folder import DataFolder
from tests.support.statements import QUERIES, assert_matches_statement


@pytest.fixture
def failing_reads(spark, monkeypatch):
    """Fail each table-reading task once, after it emits its rows, and return a retry accumulator."""
    retries = spark.sparkContext.accumulator(0)
    original_read = DataFolder.table

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        retries.add(1)

    def read_with_injected_failure(data_folder, name):
        df = original_read(data_folder, name)
        return df.mapInArrow(fail_once, df.schema)

    monkeypatch.setattr(DataFolder, "table", read_with_injected_failure)
    return retries


@pytest.mark.parametrize(
    "name",
    [
        "resume_crawl",
        "crawl_order",
        "merge_shards",
        "upsert_corpus",
        "score_site_batches",
    ],
)
def test_query_recovers_from_task_failures(spark, awkward_folder, failing_reads, name):
    assert_matches_statement(QUERIES[name](spark, awkward_folder), name, awkward_folder)
    assert failing_reads.value > 0
