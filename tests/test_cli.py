"""End-to-end CLI tests, from fetched pages to ranked results."""

from datetime import datetime

import pandas as pd
import pytest

from doctriage.cli import main
from doctriage.sources.inputs import read_corpus, read_dataset
from doctriage.sources.schemas import SchemaError
from tests.support import awkward_crawl, plain_crawl, rows
from tests.support.pdf_files import build_pdf
from tests.support.statements import QUERIES, assert_matches_statement


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_collect_merge_train_and_score(spark, run, awkward_folder, output):
    names = "page_fetches", "pdf_extracts", "pdf_corpus"
    fetches, extracts, corpus = (f"{awkward_folder}/{name}.parquet" for name in names)
    start_url = "https://www.alder.example/"
    run(
        "collect",
        fetches,
        extracts,
        output,
        "--start-page",
        start_url,
        "--pages-per-process",
        2,
    )
    run("merge", f"{output}/shards", output)
    assert "missing_text" in run("validate", f"{output}/corpus", output)
    assert "training_rows" in run(
        "train", corpus, f"{output}/model", f"{output}/training"
    )
    assert "prob" in run(
        "score", f"{output}/corpus", f"{output}/model", output, "--saved-idf"
    )

    site = {"run_id": 1, "start_page": start_url, "site_domain": "alder.example"}
    budgets = dict(
        web_processes=2, pages_per_process=2, pdf_processes=2, pdfs_per_process=4000
    )
    links = plain_crawl.page_links(rows.read(awkward_folder, "page_fetches"))
    _, pdfs = plain_crawl.simulate_crawl({**site, **budgets}, links)
    collected = rows.to_dicts(read_corpus(spark, f"{output}/corpus"))
    assert sorted((row["pdf_url"], row["from_page"]) for row in collected) == sorted(
        pdfs
    )
    scorable_urls = sorted(
        row["pdf_url"] for row in collected if len(row["text"] or "") > 20
    )
    report_urls = sorted(
        row["pdf_url"] for row in rows.read_report(f"{output}/results")
    )
    assert scorable_urls and report_urls == scorable_urls


def test_collects_downloads_and_upserts_newer_ones(spark, run, tmp_path, output):
    start_url = "https://town.example/"

    def make_download(day, name, text):
        fields = {
            "download_id": day,
            "run_id": 1,
            "pdf_url": start_url + name,
            "http_status": 200,
        }
        return {
            **fields,
            "downloaded_at": datetime(2024, 1, day),
            "body": build_pdf([[text]]),
        }

    def read_output_corpus():
        return read_corpus(spark, f"{output}/corpus").select(
            "pdf_url", "from_page", "text"
        )

    page = {
        "fetch_id": 1,
        "run_id": 1,
        "url": start_url,
        "http_status": 200,
        "html": "<a href=a.pdf>",
    }
    downloads = [
        make_download(2, "a.pdf", "new"),
        make_download(1, "a.pdf", "old"),
        make_download(3, "b.pdf", "b"),
    ]
    folder = rows.write_folder(
        tmp_path / "old", {"page_fetches": [page], "pdf_downloads": downloads}
    )
    inputs = f"{folder}/page_fetches.parquet", f"{folder}/pdf_downloads.parquet"
    run("collect", *inputs, output, "--start-page", start_url, "--downloads")
    run("merge", f"{output}/shards", output)
    rows.assert_same_rows(
        read_output_corpus(), [(f"{start_url}a.pdf", start_url, "new")]
    )

    updated_downloads = [*downloads, make_download(4, "a.pdf", "newer")]
    folder = rows.write_folder(tmp_path / "new", {"pdf_downloads": updated_downloads})
    run(
        "update",
        f"{output}/corpus",
        f"{folder}/pdf_downloads.parquet",
        output,
        "--downloads",
    )
    expected = [
        (f"{start_url}a.pdf", start_url, "newer"),
        (f"{start_url}b.pdf", None, "b"),
    ]
    rows.assert_same_rows(read_output_corpus(), expected)


def test_converts_and_ranks_delimited_files(spark, run, small_folder, output):
    worker_dir = f"{output}/worker_files"
    models_path = f"{small_folder}/saved_models.parquet"
    run("query", "write_worker_shards", small_folder, "--output", output)
    assert "scrape_1" in run("convert", worker_dir, output, "--delimited")
    run(
        "rank",
        worker_dir,
        models_path,
        output,
        "--delimited",
        "--model-name",
        "previous",
    )
    texts = {
        row["extract_id"]: row["text"]
        for row in rows.read(small_folder, "pdf_extracts")
    }
    converted_df = read_corpus(spark, f"{output}/shards").select("pdf_id", "text")
    rows.assert_same_rows(
        converted_df, [(key, text or None) for key, text in texts.items()]
    )
    ranked_ids = [int(row["pdf_id"]) for row in rows.read_report(f"{output}/ranking")]
    assert sorted(ranked_ids) == sorted(
        key for key, text in texts.items() if len(text or "") > 20
    )


def test_watch_ingests_worker_files_exactly_once(spark, run, tmp_path, output):
    # Synthetic records, one of which is intentionally malformed.
    records_by_file = {
        "run_id=7/scrape1.csv": ['1`"two\nlines"`p`u`2`1`f', "2`too`few"],
        "scrape2.csv": ["3`NA`p`u`1`1`f"],
    }
    for name, records in records_by_file.items():
        file = tmp_path / "workers" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join([awkward_crawl.HEADER, *records]) + "\n")
        run("watch", tmp_path / "workers", output)
    run("watch", tmp_path / "workers", output)

    corpus_df = read_dataset(spark, f"{output}/corpus").select(
        "run_id", "worker", "pdf_id", "text"
    )
    rows.assert_same_rows(corpus_df, [(7, 1, 1, "two\nlines"), (1, 2, 3, "NA")])
    quarantined = rows.to_dicts(read_dataset(spark, f"{output}/quarantine"))
    assert [row["raw_record"].strip() for row in quarantined] == ["2`too`few"]
    assert all((tmp_path / "workers" / name).exists() for name in records_by_file)


def test_extract_and_show(run, awkward_folder, output):
    run("extract", f"{awkward_folder}/pdf_downloads.parquet", output)
    statement = "SELECT DISTINCT text FROM data WHERE is_fillable == 'Fillable PDF.'"
    assert "|Name of a...|" in run(
        "show", f"{output}/extracted", "--sql", statement, "--width", 12
    )


def test_scores_pdf_directory_with_exported_model(spark, run, awkward_folder, tmp_path):
    texts = {
        "a b.pdf": "Name of applicant, date and signature",
        "clerk/B.PDF": "Minutes of the budget meeting",
    }
    (tmp_path / "site" / "clerk").mkdir(parents=True)
    (tmp_path / "site" / "index.html").write_text("no PDF")
    for name, text in texts.items():
        (tmp_path / "site" / name).write_bytes(build_pdf([[text]], compress=True))

    run("extract", tmp_path / "site", tmp_path, "--files")
    extracted_df = read_corpus(spark, f"{tmp_path}/extracted")
    rows.assert_same_rows(
        extracted_df.select("text"), [(text,) for text in texts.values()]
    )
    corpus_path = f"{awkward_folder}/pdf_corpus.parquet"
    model_path = tmp_path / "model"
    assert "coefficient" in run(
        "export", corpus_path, model_path, "--balanced", "--max-iter", 5
    )
    run("score", tmp_path / "extracted", model_path, tmp_path, "--saved-idf")
    report_urls = [row["pdf_url"] for row in rows.read_report(f"{tmp_path}/results")]
    assert [url.rpartition("/site/")[2] for url in report_urls] == list(texts)


def test_save_writes_full_result_regardless_of_row_limit(
    spark, run, awkward_folder, output, caplog
):
    run("query", "length_histogram", awkward_folder, "--rows", 1, "--save", output)
    assert_matches_statement(
        read_dataset(spark, output), "length_histogram", awkward_folder
    )
    assert f"published {output}" in caplog.text


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and query.__doc__ for name, query in QUERIES.items())


def test_scoring_pandas_corpus_requires_convert_types(
    spark, run, small_folder, tmp_path
):
    shard = tmp_path / "shard.parquet"
    output = tmp_path / "out"
    pd.read_parquet(f"{small_folder}/pdf_corpus.parquet").to_parquet(shard)
    args = [f"{small_folder}/saved_models.parquet", output, "--stop-words"]
    args.append(f"{small_folder}/stop_words.parquet")
    for command in ("score", "import"):
        with pytest.raises(SchemaError, match="num_pages is double"):
            run(command, shard, *args)
        run(command, shard, *args, "--convert-types")
        scores_df = read_dataset(spark, f"{output}/scores").dropna(subset="prob")
        assert_matches_statement(scores_df, "score_corpus", small_folder)
