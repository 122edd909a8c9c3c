"""Tests for the stored output of batch jobs, including after reruns and interruptions."""

import contextlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from doctriage.jobs import crawl_state, score, shards
from doctriage.jobs.corpus import split_corpus
from doctriage.operators import queues, reports
from doctriage.operators.shards import parse_records
from doctriage.plans import corpus, crawl, ingest, ranking, terms
from doctriage.sources import files
from doctriage.sources.folder import DataFolder
from doctriage.sources.inputs import read_corpus, read_dataset
from doctriage.sources.schemas import EXTRACTED_COLUMNS
from doctriage.sources.tables import Table, Versions
from tests.support import awkward_crawl, plain_crawl, rows
from tests.support.statements import assert_matches_statement


@pytest.fixture
def data(spark, awkward_folder):
    return DataFolder(spark, awkward_folder)


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that interrupts a job just before it commits the given table."""
    write_text = files.write_text

    @contextlib.contextmanager
    def interrupt_before_commit(table):
        def write_or_interrupt(session, location, text):
            if f"/{table}/v" in location:
                raise InterruptedError(table)
            write_text(session, location, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "write_text", write_or_interrupt)
            yield

    return interrupt_before_commit


def simulate_collector(folder):
    """Return the expected collector rows and the visited pages with no successful fetch."""
    fetches = rows.read(folder, "page_fetches")
    attempts = rows.read(folder, "pdf_extracts")
    attempts.sort(key=lambda row: (row["scraped_at"], row["extract_id"]))
    latest = {(row["run_id"], row["pdf_url"]): row for row in attempts}
    fetched = {
        (row["run_id"], row["url"])
        for row in plain_crawl.get_successful_fetches(fetches)
    }
    links = plain_crawl.page_links(fetches)
    collected = []
    failed = set()
    for run in rows.read(folder, "crawl_runs"):
        visits, pdfs = plain_crawl.simulate_crawl(run, links)
        failed |= {(run["run_id"], page) for page in visits} - fetched
        for url, page in pdfs:
            extracted = map(latest.get((run["run_id"], url), {}).get, EXTRACTED_COLUMNS)
            collected.append((run["run_id"], url, page, *extracted))
    return collected, failed


def test_collector_matches_simulation(spark, folder, output):
    expected, failed = simulate_collector(folder)
    rows.assert_same_rows(crawl.collect_corpus(spark, folder, output), expected)
    rows.assert_same_rows(
        read_dataset(spark, f"{output}/failed_urls").drop("reason"), failed
    )

    ids = rows.to_tuples(read_corpus(spark, f"{output}/shards").select("pdf_id"))
    assert len(set(ids)) == len(expected)
    runs = {run["run_id"]: run for run in rows.read(folder, "crawl_runs")}
    stored = read_dataset(spark, f"{output}/shards").select("run_id", "shard_name")
    sizes = Counter(rows.to_tuples(stored))
    assert len(sizes) == len(
        list(Path(output).glob("shards/run_id=*/shard_name=*/*.parquet"))
    )
    for (run_id, name), size in sizes.items():
        run, (prefix, _, worker) = runs[run_id], name.rpartition("_")
        assert prefix == run["file_prefix"]
        assert size <= run["pdfs_per_process"] + 20 * (
            int(worker) == run["pdf_processes"]
        )


def test_conversion_archives_working_copy_last(
    spark, awkward_folder, tmp_path, stopping_at
):
    output = tmp_path.as_uri()
    working = Table(spark, f"{output}/working")
    retired = Versions(spark, f"{output}/retired")
    with stopping_at("shards"):
        ingest.convert_shards(spark, awkward_folder, output)
    leftover_version = working.name_of(working.current().folder)
    assert not retired.current()

    manifest = ingest.convert_shards(spark, awkward_folder, output)
    assert_matches_statement(manifest, "convert_shards", awkward_folder)
    assert (
        not working.current()
        and retired.name_of(retired.current().folder) == leftover_version
    )
    written = (
        read_dataset(spark, f"{output}/shards").groupBy("run_id", "shard_name").count()
    )
    expected = manifest.filter("good_records > 0").select(
        "run_id", "shard_name", "good_records"
    )
    rows.assert_same_rows(written, expected)
    quarantine = read_dataset(spark, f"{output}/quarantine")
    assert_matches_statement(quarantine, "quarantine_shard_records", awkward_folder)


def test_rerun_includes_records_appended_after_interruption(
    spark, awkward_folder, tmp_path, output, stopping_at
):
    source = awkward_crawl.tables()
    data_dir = tmp_path / "data"
    rows.append_records(data_dir, "crawl_runs", source["crawl_runs"])
    rows.append_records(data_dir, "shard_records", source["shard_records"][:5])
    with stopping_at("shards"):
        ingest.convert_shards(spark, str(data_dir), output)
    rows.append_records(data_dir, "shard_records", source["shard_records"][5:])
    manifest = ingest.convert_shards(spark, str(data_dir), output)
    assert_matches_statement(manifest, "convert_shards", awkward_folder)


@pytest.mark.parametrize("shift, scorings", [(0, 1), (2, 2)])
def test_ranking_rescores_only_when_model_changes(
    spark, data, output, stopping_at, shift, scorings
):
    model = data.model()
    with stopping_at("ranks"):
        previous_model = replace(model, intercept=model.intercept + shift)
        shards.rank_shards(
            parse_records(data.table("shard_records")), previous_model, output
        )
    ranks = shards.rank_shards(
        parse_records(data.table("shard_records")), model, output
    )
    assert_matches_statement(ranks, "shards_to_ranking", data.location)
    assert len(Table(spark, f"{output}/scores").versions()) == scorings
    reported = [int(row["rank"]) for row in rows.read_report(f"{output}/ranking")]
    assert reported == sorted(row["rank"] for row in rows.to_dicts(ranks))


def with_read_counter(df):
    """Return the instrumented DataFrame and an accumulator counting the rows read from it."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        reads.add(1)
        return True

    return df.filter(count_row.asNondeterministic()()), reads


def test_records_are_read_once_for_corpus_and_quarantine(spark, data, output):
    records, reads = with_read_counter(data.table("shard_records"))
    shards.rank_shards(parse_records(records), data.model(), output)
    assert reads.value == data.table("shard_records").count()
    quarantine = read_dataset(spark, f"{output}/quarantine")
    assert_matches_statement(quarantine, "quarantine_shard_records", data.location)


def test_recovers_from_interruption_between_corpus_and_quarantine(
    spark, data, output, stopping_at
):
    with stopping_at("quarantine"):
        shards.rank_shards(
            parse_records(data.table("shard_records")), data.model(), output
        )
    ranks = shards.rank_shards(
        parse_records(data.table("shard_records")), data.model(), output
    )
    assert_matches_statement(ranks, "shards_to_ranking", data.location)
    quarantine = read_dataset(spark, f"{output}/quarantine")
    assert_matches_statement(quarantine, "quarantine_shard_records", data.location)


def test_train_test_split_reads_corpus_once(data, output):
    documents, reads = with_read_counter(data.table("pdf_corpus"))
    split_corpus(documents, output).collect()
    assert reads.value == data.table("pdf_corpus").count()


def test_imported_corpus_is_read_once_for_scored_and_unscored_rows(
    spark, data, output, monkeypatch
):
    publish, reads = score.publish, {}

    def publish_and_count(df, location):
        stored, reads[location] = with_read_counter(publish(df, location))
        return stored

    monkeypatch.setattr(score, "publish", publish_and_count)
    score.import_and_score(spark, [data.path("pdf_corpus")], data.model(), output)
    assert reads[f"{output}/corpus"].value == data.table("pdf_corpus").count()


@pytest.mark.parametrize("usable_copies, unusable_copies", [(5, 2), (0, 2), (0, 0)])
def test_imported_rows_with_short_text_are_kept_without_affecting_scores(
    spark, output, tmp_path, usable_copies, unusable_copies
):
    # Synthetic test data.
    usable = [
        "please sign and date this form",
        "minutes of the budget meeting",
        " " * 21,
    ]
    unusable = [None, "", "sign this form".ljust(20), "📝" * 20]
    records = [{"pdf_id": 1, "text": text} for text in usable * usable_copies]
    records += [
        {"pdf_id": 1, "text": text, "num_pages": 3}
        for text in unusable * unusable_copies
    ]
    tables = {**awkward_crawl.tables(), "pdf_corpus": records}
    data = DataFolder(spark, rows.write_folder(tmp_path / "data", tables))

    scores = score.import_and_score(
        spark, [data.path("pdf_corpus")], data.model(), output
    )
    assert_matches_statement(
        scores.dropna(subset="prob"), "score_corpus", data.location
    )
    unscored = (
        [(1, None, None, 3, None, None, None, None)] * len(unusable) * unusable_copies
    )
    rows.assert_same_rows(scores.filter(F.isnull("prob")), unscored)
    rows.assert_same_rows(
        read_corpus(spark, f"{output}/corpus"), data.table("pdf_corpus")
    )
    reported = [float(row["prob"]) for row in rows.read_report(f"{output}/results")]
    assert len(reported) == len(usable) * usable_copies and reported == sorted(
        reported, reverse=True
    )


def test_parquet_readers_see_only_latest_committed_run(
    spark, small_folder, awkward_folder, output, stopping_at
):
    ingest.merge_shards(spark, small_folder, output)
    merged = rows.to_tuples(ingest.merge_shards(spark, awkward_folder, output))
    with stopping_at("corpus"):
        ingest.merge_shards(spark, small_folder, output)
    rows.assert_same_rows(spark.read.parquet(f"{output}/corpus"), merged)
    rows.assert_same_rows(ds.dataset(f"{output}/corpus").to_table(), merged)


@pytest.mark.parametrize(
    "job", [ingest.merge_shards, crawl.resume_crawl, ranking.refresh_scores]
)
def test_job_is_idempotent(spark, awkward_folder, output, job):
    job(spark, awkward_folder, output)
    assert_matches_statement(
        job(spark, awkward_folder, output), job.__name__, awkward_folder
    )


def test_score_refresh_is_order_independent(data, output):
    score.store_url_scores(*data.corpus_and_model(), output)
    for predicate in ("extract_id % 2 = 0", "extract_id % 2 = 1"):
        refreshed = score.refresh_scores(
            data.table("pdf_extracts").filter(predicate), output
        )
    assert_matches_statement(refreshed, "refresh_scores", data.location)


def test_upsert_is_idempotent_and_atomic(
    spark, awkward_folder, small_folder, output, stopping_at
):
    merged = rows.to_tuples(
        ingest.upsert_corpus(spark, awkward_folder, output).drop("action")
    )
    stored = rows.to_tuples(read_dataset(spark, f"{output}/corpus"))
    with stopping_at("corpus"):
        ingest.upsert_corpus(spark, small_folder, output)
    rerun_result = ingest.upsert_corpus(spark, awkward_folder, output)
    assert {row["action"] for row in rows.to_dicts(rerun_result)} == {"unchanged"}
    rows.assert_same_rows(read_corpus(spark, f"{output}/corpus"), merged)
    rows.assert_same_rows(read_dataset(spark, f"{output}/corpus"), stored)


def test_upsert_preserves_merged_shard_records(spark, awkward_folder, output):
    key = ["run_id", "worker", "record_no"]
    records = rows.to_tuples(
        ingest.merge_shards(spark, awkward_folder, output).select(*key)
    )
    ingest.upsert_corpus(spark, awkward_folder, output)
    stored = read_dataset(spark, f"{output}/corpus")
    rows.assert_same_rows(
        stored.filter("last_action <> 'inserted'").select(*key), records
    )


def test_extend_queue_enqueues_all_new_links(spark, data, output):
    *logs, queue = data.tables("link_log", "crawl_runs", "page_fetches", "visit_queue")
    added = crawl_state.extend_queue(*logs, queue, output).count()
    extended = read_dataset(spark, f"{output}/visit_queue")
    assert added > 0 and extended.count() == queue.count() + added
    assert queues.new_page_links(*logs, extended).isEmpty()


def test_results_are_sorted_across_files_and_overwritten(
    spark, small_folder, awkward_folder, output, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranking.score_corpus(spark, small_folder, output)
    scored = rows.to_dicts(ranking.score_corpus(spark, awkward_folder, output))
    scores = [row["prob"] for row in scored]
    report = rows.read_report(f"{output}/results")
    assert len(read_dataset(spark, f"{output}/results").inputFiles()) > 1
    assert tuple(report[0]) == reports.RESULT_COLUMNS
    assert [float(row["prob"]) for row in report] == sorted(scores, reverse=True)


def test_pages_are_sorted_by_descending_score(spark, awkward_folder, output):
    pages = rows.to_dicts(ranking.pages_with_forms(spark, awkward_folder, output))
    report = rows.read_report(f"{output}/pages_with_forms")
    reported = [float(row["max_prob"]) for row in report]
    assert reported == sorted((page["max_prob"] for page in pages), reverse=True)


def test_invalid_rows_are_stored_with_violated_rules(spark, awkward_folder, output):
    counts = corpus.validate_corpus(spark, awkward_folder, output).select(
        "rule", "bad_rows"
    )
    stored = rows.to_dicts(read_dataset(spark, f"{output}/offenders"))
    violations = Counter(
        rule for row in stored for rule in [*row["broken_rules"], "any"]
    )
    assert violations == dict(rows.to_tuples(counts))


def test_failed_downloads_are_stored(spark, awkward_folder, output):
    triaged = ingest.triage_downloads(spark, awkward_folder, output)
    stored = read_dataset(spark, f"{output}/failed_downloads")
    rows.assert_same_rows(stored, triaged.filter("verdict <> 'ok'"))


def test_training_view_is_replaced(spark, small_folder, awkward_folder, output):
    for folder in (small_folder, awkward_folder):
        corpus.labelled_training_set(spark, folder, output)
    labelled = spark.sql("SELECT * FROM labelled_documents")
    assert_matches_statement(labelled, "labelled_training_set", awkward_folder)


def test_train_and_test_splits_are_stored_separately(spark, sample_folder, output):
    assignments = rows.to_dicts(corpus.train_test_split(spark, sample_folder, output))
    for split in ("train", "test"):
        stored = read_corpus(spark, f"{output}/{split}").groupBy("pdf_id").count()
        expected = [
            (row["pdf_id"], row["n_rows"])
            for row in assignments
            if row["split"] == split
        ]
        rows.assert_same_rows(stored, expected)
    train_fraction = sum(row["split"] == "train" for row in assignments) / len(
        assignments
    )
    assert train_fraction == pytest.approx(0.7, abs=0.06)


def test_idf_weights_are_stored_with_document_count(spark, awkward_folder, output):
    terms.bucket_idf(spark, awkward_folder, output)
    num_docs = sum(
        len(row["text"] or "") > 10 for row in rows.read(awkward_folder, "pdf_corpus")
    )
    stored = read_dataset(spark, f"{output}/bucket_idf").groupBy("documents").count()
    assert rows.to_tuples(stored) == [(num_docs, 10_000)]
