"""Tests for the corpus pipeline, using synthetic documents that target each stage."""

import corpus_pipeline
from doctriage.sources.scratch import stage_to_parquet
from tests.llm.support import (
    generate_words,
    insert_extras,
    prose,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose(30, "item")
PASSAGE = prose(70, "passage")


def write_benchmark(spark, folder):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_produces_expected_documents(spark, tmp_path):
    clean_docs = {n: prose(200, n) for n in range(100)} | {
        100: PASSAGE,
        None: prose(60_000, "long"),
    }
    low_quality_docs = {
        200 + n: "$$$ ".join(generate_words(60, n)) for n in range(20)
    } | {220: None, 221: ""}
    low_quality_docs |= {
        230 + n: insert_extras(prose(200, f"rant {n}"), ["idiot", "moron", "scum"])
        for n in range(3)
    }
    overlapping_docs = {
        300: clean_docs[1].replace(" ", "\n"),
        301: f"{prose(200, 'own')}\n{PASSAGE}",
        302: " ".join(split_words(clean_docs[2])[:60]),
        303: f"{prose(200, 'leaky')} {ITEM}",
    }
    texts = [
        *(clean_docs | low_quality_docs | overlapping_docs).items(),
        (3, clean_docs[3]),
    ]
    input_rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    df = with_clashing_columns(
        spark.createDataFrame(input_rows, SCHEMA), "n_removed", "rest", "size"
    )
    write_benchmark(spark, tmp_path)

    expected_dtypes = df.dtypes
    remaining_ids = {doc_id for doc_id, _ in texts}
    dropped_by_stage = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        df = stage_to_parquet(run_stage(spark, df, str(tmp_path)))
        rows_by_id = {row.doc_id: row for row in df.collect()}
        assert df.dtypes == expected_dtypes
        dropped_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert dropped_by_stage == [
        set(low_quality_docs),
        {300},
        {302},
        {303},
    ] and df.count() == len(remaining_ids)
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == clean_docs | {
        301: prose(200, "own")
    }

    mixed_rows = corpus_pipeline.mix_sources(spark, df, str(tmp_path)).collect()
    assert all(
        row.n_chars == len(row.text) for row in [*rows_by_id.values(), *mixed_rows]
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (rows_by_id.values(), mixed_rows)
    )
    assert abs(words_after - 1.5 * words_before) < 100


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
