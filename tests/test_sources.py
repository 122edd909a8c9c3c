"""Tests for input readers and for table and model persistence."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from doctriage.model import DocumentFrequencies, FormModel
from doctriage.operators import cleaning, scoring, shards
from doctriage.plans import learning, live, ranking
from doctriage.sources import files, scratch
from doctriage.sources.delimited import read_worker_files, write_worker_files
from doctriage.sources.folder import DataFolder
from doctriage.sources.inputs import read_corpus, read_stop_words
from doctriage.sources.models import load_model, save_model
from doctriage.sources.schemas import CORPUS, SchemaError
from doctriage.sources.shard_files import read_parquet_shards
from doctriage.sources.tables import Table
from tests.support import awkward_crawl, rows
from tests.support.statements import STATEMENTS, assert_matches_statement


@pytest.fixture
def corpus(spark, awkward_folder):
    return DataFolder(spark, awkward_folder).table("pdf_corpus")


def test_schema_error_lists_missing_and_mistyped_columns(spark, corpus, output):
    corpus.drop("text").withColumn("num_pages", F.lit("3")).write.parquet(output)
    with pytest.raises(
        SchemaError, match="text is missing; num_pages is string, not int"
    ):
        read_corpus(spark, output)


def test_read_corpus_drops_pandas_index(spark, corpus, output):
    pandas_df = corpus.toArrow().to_pandas(types_mapper=pd.ArrowDtype)
    pandas_df.sample(frac=1, random_state=0).to_parquet(output)
    assert "__index_level_0__" in spark.read.parquet(output).columns
    rows.assert_same_rows(read_corpus(spark, output), corpus)


def test_reads_stop_words_from_text_file(spark, tmp_path):
    (tmp_path / "english").write_bytes(b"The\r\n of \n\nthe\nit's")
    assert read_stop_words(spark, str(tmp_path / "english")) == ("it's", "of", "the")


@pytest.mark.parametrize("second", ["first", "second"])
def test_rejects_shards_with_mismatched_schemas(spark, corpus, output, second):
    corpus.write.parquet(f"{output}/first")
    corpus.withColumn("num_pages", F.lit("3")).write.mode("append").parquet(
        f"{output}/{second}"
    )
    with pytest.raises(SchemaError):
        read_parquet_shards(spark, sorted({f"{output}/first", f"{output}/{second}"}))


def test_casts_inferred_types_only_when_lossless(spark, tmp_path):
    def write_shard(name, *page_counts):
        base_columns = {"pdf_id": 7, "text": np.nan, "from_page": "p", "pdf_url": "u"}
        metadata_columns = {
            "num_pages": page_counts,
            "num_pages_scraped": 1,
            "is_fillable": "f",
        }
        pd.DataFrame({**base_columns, **metadata_columns}).to_parquet(tmp_path / name)
        return str(tmp_path / name)

    for paths in ([write_shard("a", 3), write_shard("b", 4, None)], [str(tmp_path)]):
        merged_df = read_parquet_shards(spark, paths, convert_types=True)
        assert merged_df.schema.simpleString() == CORPUS.simpleString()
        rows.assert_same_rows(
            merged_df,
            [(7, None, "p", "u", num_pages, 1, "f") for num_pages in (3, 4, None)],
        )
    with pytest.raises(
        SparkRuntimeException, match="num_pages holds a value that is no int"
    ):
        read_parquet_shards(
            spark, [write_shard("c", 2.5)], convert_types=True
        ).collect()


def test_table_can_be_overwritten_from_itself(spark, output):
    table = Table(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3))
    table.publish(table.read().filter("id > 0"))
    rows.assert_same_rows(table.read(), [(1,), (2,)])
    assert table.read_folder(table.versions()[1]).count() == 3


def test_new_table_is_readable_after_interrupted_swap(spark, output, monkeypatch):
    def move_or_interrupt(session, source, target, original_move=files.move):
        if target == output:
            raise InterruptedError(target)
        original_move(session, source, target)

    table = Table(spark, output)
    table.store(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_interrupt)
        table.store(spark.range(2))
    assert table.read().count() == 2
    assert table.publish(spark.range(3)).count() == 3 and list(table.versions()) == [
        1,
        2,
        3,
    ]


def test_store_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).store(spark.range(1))


def test_read_rejects_non_tabular_output(spark, output):
    table = Table(spark, output)
    table.store_files(HashingTF().save)
    with pytest.raises(ValueError, match="rather than rows"):
        table.read()


def test_worker_files_round_trip_special_characters(spark, output):
    texts = [
        'a`b "c" ""',
        '"',
        " padded ",
        "NA",
        "\\",
        "#",
        "a\r\nb\rc\n",
        "\x00\f",
        "é" * 200_000,
    ]
    records = [{"pdf_id": pdf_id, "text": text} for pdf_id, text in enumerate(texts)]
    input_df = rows.frame(spark, "pdf_corpus", records).selectExpr(
        "7L run_id", "2 worker", "*"
    )
    write_worker_files(input_df, output)
    parsed_df = shards.parse_records(read_worker_files(spark, output))
    rows.assert_same_rows(
        shards.deduplicate_records(shards.good_records(parsed_df)).drop("record_no"),
        input_df,
    )


def test_parses_worker_files_from_external_writer(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", "40")
    # Synthetic records, most of them deliberately malformed.
    records = {
        awkward_crawl.HEADER: "header",
        '8`"never closed\nsecond line`p': "quoting",
        "2``````": "good",
        '1`"two\n9`t`p`u`1`1`f\nlines"`p`u`2`1`f': "good",
        "3`too`few": "field_count",
        "4`t`p`u`many`1`f": "page_count",
        "+7`t`p`u`1`1`f": "pdf_id",
        '5`"a"b`p`u`1`1`f': "quoting",
        '6`"open until the end': "quoting",
        "7`t`p`u`1`1`f": "good",
    }
    (tmp_path / "scrape12.csv").write_bytes("\r\n".join(records).encode())
    (tmp_path / "scrape13.csv").write_text(awkward_crawl.HEADER + "\n")
    raw_df = read_worker_files(spark, str(tmp_path), run_id=5)
    expected = [(5, 12, *indexed_record) for indexed_record in enumerate(records)]
    rows.assert_same_rows(raw_df, [*expected, (5, 13, 0, awkward_crawl.HEADER)])
    verdicts_df = (
        shards.parse_records(raw_df)
        .filter("worker = 12")
        .select("record_no", "verdict")
    )
    rows.assert_same_rows(verdicts_df, enumerate(records.values()))


def test_file_and_table_sources_produce_same_results(spark, sample_folder, tmp_path):
    records = {
        (r["run_id"], r["worker"], r["record_no"]): r
        for r in rows.read(sample_folder, "shard_records")
    }
    for (run_id, worker, _), record in sorted(records.items()):
        (tmp_path / f"run_id={run_id}").mkdir(exist_ok=True)
        with (tmp_path / f"run_id={run_id}" / f"scrape{worker}.csv").open("ab") as file:
            file.write(record["raw_record"].encode() + b"\n")
    parsed_df = scratch.stage_to_parquet(
        shards.parse_records(read_worker_files(spark, str(tmp_path)))
    )
    runs_df = DataFolder(spark, sample_folder).table("crawl_runs")
    assert_matches_statement(
        shards.build_manifest(parsed_df, runs_df), "convert_shards", sample_folder
    )
    filters = {
        "merge_shards": shards.good_records,
        "quarantine_shard_records": shards.bad_records,
    }
    for name, filter_records in filters.items():
        actual_df = filter_records(parsed_df).drop("record_no")
        rows.assert_same_rows(
            actual_df,
            rows.run_sql(sample_folder, STATEMENTS[name]).select(actual_df.columns),
        )


def test_save_model_overwrites_existing_model(spark, output):
    rng = np.random.default_rng(0)
    frequencies = DocumentFrequencies(99, rng.integers(0, 99, 10_000))
    model = FormModel(
        -1.5, rng.normal(size=10_000), ("the",), frequencies, {"reg_param": 0.3}
    )
    save_model(spark, FormModel(0.0, np.zeros(10_000), ()), output)
    assert load_model(spark, output).frequencies is None
    save_model(spark, model, output)
    loaded = load_model(spark, output)
    assert (loaded.intercept, loaded.stop_words) == (-1.5, ("the",))
    assert loaded.parameters == model.parameters
    assert np.array_equal(loaded.bucket_weights, model.bucket_weights)
    with pytest.raises(LookupError):
        load_model(spark, output, "previous")


@pytest.mark.parametrize("job", [ranking.score_corpus, live.stream_score_extracts])
def test_rejects_model_with_wrong_coefficient_count(spark, tmp_path, job):
    invalid_model = {
        "model_name": "current",
        "intercept": 0.0,
        "coefficients": [0.5] * 9999,
    }
    with pytest.raises(ValueError, match="10000 coefficients"):
        job(spark, rows.write_folder(tmp_path, {"saved_models": [invalid_model]}))


@pytest.fixture(scope="module")
def documents(spark, awkward_folder):
    corpus_df = DataFolder(spark, awkward_folder).table("pdf_corpus")
    return cleaning.prepare_training_documents(corpus_df).select(
        "pdf_id", "label", "text"
    )


@pytest.fixture(scope="module")
def pipeline(documents):
    stages = [
        RegexTokenizer(inputCol="text", outputCol="split", pattern=r"\W"),
        StopWordsRemover(inputCol="split", outputCol="kept", locale="en_US"),
        HashingTF(inputCol="kept", outputCol="counts", numFeatures=10_000),
        IDF(inputCol="counts", outputCol="features", minDocFreq=5),
        LogisticRegression(maxIter=5, regParam=0.3),
    ]
    return Pipeline(stages=stages).fit(documents)


@pytest.mark.parametrize("saved", ["last stage", "all stages"])
def test_loaded_spark_ml_model_matches_pipeline_scores(
    spark, documents, pipeline, output, saved
):
    (pipeline if saved == "all stages" else pipeline.stages[-1]).save(output)
    prob = F.round(vector_to_array("probability")[1], 6)
    actual_df = scoring.score(documents, load_model(spark, output)).select(
        "pdf_id", "prob"
    )
    rows.assert_same_rows(
        actual_df, pipeline.transform(documents).select("pdf_id", prob)
    )


def test_fitted_spark_ml_models_still_work_after_training_job(
    spark, documents, pipeline, awkward_folder, output
):
    learning.train_form_classifier(spark, awkward_folder, output)
    assert pipeline.transform(documents).select("probability").collect()


def test_rejects_pipeline_with_incompatible_features(spark, pipeline, output):
    whitespace_tokenizer = RegexTokenizer(inputCol="text", outputCol="split")
    PipelineModel([whitespace_tokenizer, *pipeline.stages[1:]]).save(output)
    with pytest.raises(ValueError, match="builds other features"):
        load_model(spark, output)


def test_rejects_model_with_legacy_hash_function(spark, tmp_path):
    # Synthetic metadata for a model saved by an older Spark version.
    metadata = {"class": "LogisticRegressionModel", "sparkVersion": "2.3.1"}
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata" / "part-0").write_text(json.dumps(metadata))
    with pytest.raises(ValueError, match="Spark 2.3.1 hashed words differently"):
        load_model(spark, str(tmp_path))


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_dir(spark)
