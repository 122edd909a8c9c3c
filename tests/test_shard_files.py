"""Tests for the storage layout and per-file overhead of large numbers of shards."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from doctriage.jobs.shards import unify_shards
from doctriage.plans import crawl, ingest, ranking
from doctriage.session import get_shuffle_partitions
from doctriage.sources import mounted
from doctriage.sources.schemas import CORPUS, SchemaError
from doctriage.sources.shard_files import (
    SHARD_PARTITION_COLUMNS,
    repartition_by_shard,
    read_shards,
    write_shards,
)
from doctriage.sources.tables import Table
from tests.support import rows

# Synthetic shard names that exercise escaping in partition paths.
SHARD_NAMES = [
    "plain_1",
    "../up_1",
    "a b+c_1",
    "50%25=half_1",
    "x:y*?[z]{}^#'\"\\_1",
    "a\nb_1",
    None,
]


@pytest.fixture
def records(spark, set_option):
    """Return shards of five records each, with Arrow batches limited to three records."""
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    input_rows = [
        (run_id, name, worker, record_no, [None, "", "é\n"][record_no % 3])
        for run_id in (-1, 2**60 + 1, None)
        for worker, name in enumerate(SHARD_NAMES)
        for record_no in range(5)
    ]
    schema = "run_id long, shard_name string, worker int, record_no long, text string"
    return repartition_by_shard(spark.createDataFrame(input_rows, schema), "record_no")


def list_partition_folders(location):
    return sorted(
        file.parent.relative_to(location) for file in Path(location).rglob("*.parquet")
    )


@pytest.mark.parametrize("job", [crawl.collect_corpus, ingest.convert_shards])
def test_writes_one_file_per_shard(spark, awkward_folder, output, job):
    job(spark, awkward_folder, output)
    folders = Path(output).glob("shards/run_id=*/shard_name=*")
    assert {len(list(folder.iterdir())) for folder in folders} == {1}


def test_shard_layout_matches_spark_partition_by(spark, records, output):
    table = Table(spark, Path(f"{output}/shards").as_uri())
    write_shards(records, table)
    records.write.partitionBy(*SHARD_PARTITION_COLUMNS).parquet(f"{output}/by_spark")
    assert list_partition_folders(f"{output}/shards") == list_partition_folders(
        f"{output}/by_spark"
    )
    rows.assert_same_rows(table.read(), records)
    rows.assert_same_rows(read_shards(table), records)


def test_writes_shards_to_unmounted_storage(spark, records, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.shards.link./out", tmp_path.as_uri())
    table = Table(spark, "viewfs://shards/out/shards")
    write_shards(records, table)
    assert len(list_partition_folders(tmp_path / "shards")) == 3 * len(SHARD_NAMES)
    rows.assert_same_rows(table.read(), records)
    rows.assert_same_rows(read_shards(table), records)


def test_task_retry_after_partial_write_does_not_duplicate_rows(
    spark, records, output, monkeypatch
):
    original_pieces = mounted._pieces

    def fail_once(batches, keys):
        for index, piece in enumerate(original_pieces(batches, keys)):
            if index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield piece

    monkeypatch.setattr(mounted, "_pieces", fail_once)
    table = Table(spark, output)
    write_shards(records, table)
    assert list(Path(output).rglob(".draft-*"))
    rows.assert_same_rows(table.read(), records)
    rows.assert_same_rows(read_shards(table), records)


def make_one_record_per_run(spark, num_runs):
    nulls = {column.name: F.lit(None).cast(column.dataType) for column in CORPUS}
    overrides = {
        "pdf_id": F.col("run_id"),
        "worker": F.lit(1),
        "shard_name": F.lit("scrape_1"),
    }
    return repartition_by_shard(
        spark.range(num_runs).toDF("run_id").withColumns({**nulls, **overrides}),
        "pdf_id",
    )


def test_unify_task_count_is_independent_of_shard_count(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def measure_max_stage_tasks(num_runs):
        output = f"{tmp_path}/{num_runs}"
        write_shards(
            make_one_record_per_run(spark, num_runs), Table(spark, f"{output}/shards")
        )
        sc.setLocalProperty("spark.jobGroup.id", output)
        try:
            corpus = unify_shards(spark, [f"{output}/shards"], output)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        rows.assert_same_rows(
            corpus.select("run_id", "pdf_id"), [(n, n) for n in range(num_runs)]
        )
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(output))
        stages = (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
        return max(stage.numTasks for stage in stages if stage)

    assert measure_max_stage_tasks(400) == measure_max_stage_tasks(40)


def test_unify_rejects_shard_with_mismatched_column_type(spark, output):
    shards = make_one_record_per_run(spark, 2)
    write_shards(shards, Table(spark, f"{output}/shards"))
    mismatched = shards.drop(*SHARD_PARTITION_COLUMNS).withColumn(
        "num_pages", F.lit("3")
    )
    mismatched.write.parquet(f"{output}/shards/run_id=9/shard_name=other_1")
    with pytest.raises(SchemaError, match="different types"):
        unify_shards(spark, [f"{output}/shards"], output)


def test_crawl_unifies_shards_without_listing_files_on_driver(
    spark, small_folder, output, monkeypatch
):
    input_files, store = {}, Table.store

    def record_input_files(table, df, **options):
        input_files[Path(table.location).name] = df.inputFiles()
        return store(table, df, **options)

    monkeypatch.setattr(Table, "store", record_input_files)
    ranking.crawl_to_form_pages(spark, small_folder, output)
    assert input_files["corpus"] == []
    collected = Table(spark, f"{output}/collected").read().select(*CORPUS.names)
    assert not collected.isEmpty()
    rows.assert_same_rows(Table(spark, f"{output}/corpus").read(), collected)


def test_small_shards_are_coalesced_into_few_batches(spark, output, monkeypatch):
    table = Table(spark, f"{output}/shards")
    shards = make_one_record_per_run(spark, 400)
    write_shards(shards, table)
    batch_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(shards).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def count_batches(batches):
            for batch in func(batches):
                batch_count.add(int("pdf_id" in batch.schema.names))
                yield batch

        return map_in_arrow(df, count_batches, schema)

    monkeypatch.setattr(type(shards), "mapInArrow", spy_map_in_arrow)
    rows.assert_same_rows(read_shards(table), shards)
    assert 0 < batch_count.value <= get_shuffle_partitions(spark)


def test_long_text_shards_are_coalesced_into_bounded_batches():
    texts = [letter * 2**20 for letter in "abcdefghij"]
    batches = list(
        mounted._coalesce_batches(pa.record_batch({"text": [text]}) for text in texts)
    )
    assert [len(batch) for batch in batches] == [4, 4, 2]
    assert pa.Table.from_batches(batches)["text"].to_pylist() == texts
