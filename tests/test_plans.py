"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from doctriage.operators import (
    anchors,
    cleaning,
    features,
    links,
    reports,
    scoring,
    shards,
)
from doctriage.sources.folder import DataFolder
from doctriage.sources.tables import Versions
from doctriage.streaming import extracts as streams
from tests.support.statements import QUERIES


@pytest.fixture
def data(spark, small_folder, monkeypatch):
    monkeypatch.setattr("doctriage.operators.partitions.SMALL_INPUT_BYTES_PER_CORE", 0)
    return DataFolder(spark, small_folder)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        column.split("#")[0]
        for column_list in inputs
        for column in column_list.split(", ")
    }


def test_scoring_with_fixed_weights_uses_single_pruned_scan(data, plan_of):
    corpus, model = data.corpus_and_model()
    documents = cleaning.prepare_scoring_documents(corpus).select("pdf_id", "text")
    frequencies = features.fit_frequencies(
        features.compute_term_counts(documents, model.stop_words)
    )
    plan = plan_of(scoring.score(documents, model.with_frequencies(frequencies)))
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "ReadSchema: struct<pdf_id:bigint,text:string>" in plan
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_pages_and_records_are_parsed_once(data, plan_of):
    fetches, runs = data.tables("page_fetches", "crawl_runs")
    crawlable_links = links.filter_crawlable_links(
        anchors.extract_page_links(fetches), runs
    )
    assert plan_of(crawlable_links).count("regexp_extract_all(html") == 1
    valid_records = shards.good_records(
        shards.parse_records(data.table("shard_records"))
    )
    assert plan_of(valid_records).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name, bulky",
    [
        ("extract_links", "html"),
        ("coefficient_terms", "text"),
        ("extraction_quality_by_site", "text"),
    ],
)
def test_large_columns_are_not_shuffled(spark, data, plan_of, name, bulky):
    shuffled = get_shuffled_columns(plan_of(QUERIES[name](spark, data.location)))
    assert shuffled and bulky not in shuffled


def test_terms_are_hashed_after_aggregation(spark, data, plan_of):
    assert (
        plan_of(QUERIES["coefficient_terms"](spark, data.location)).count("UDF(") == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["top_forms"](spark, data.location)
    )
    scored = data.table("pdf_corpus").selectExpr("pdf_url", "1 / pdf_id AS prob")
    assert "row_number(), 10, Partial" in plan_of(reports.top_urls_per_site(scored))


@pytest.mark.parametrize(
    "name, shuffles", [("write_worker_shards", 1), ("upsert_corpus", 0)]
)
def test_writes_avoid_unnecessary_text_shuffles(
    spark, data, plan_of, monkeypatch, name, shuffles
):
    def raise_with_plan(table, df, *_):
        raise InterruptedError(plan_of(df))

    monkeypatch.setattr(Versions, "_write", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        QUERIES[name](spark, data.location)
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", str(exc_info.value)))
        == shuffles
    )


@pytest.mark.parametrize(
    "name", ["stream_score_extracts", "stream_document_frequencies"]
)
def test_streams_drop_text_column_before_deduplication(spark, data, monkeypatch, name):
    def raise_with_columns(stream, keys):
        raise InterruptedError(stream.columns)

    monkeypatch.setattr(streams, "first_deliveries", raise_with_columns)
    with pytest.raises(InterruptedError) as exc_info:
        QUERIES[name](spark, data.location)
    assert "text" not in exc_info.value.args[0]
