"""Tests that anchor-based substring deduplication matches a brute-force comparison of all windows."""

import random

import pytest

from doctriage.llm import queries, queries_sql
from doctriage.llm.substrings import remove_repeats
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_words,
    run_sql,
    with_clashing_columns,
    split_words,
)
from tests.support import rows


def deduplicate_brute_force(documents, width):
    def extract_windows(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in documents if row[0] is not None), key=lambda r: r[0]
    ):
        for window in extract_windows(text):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in documents:
        starts = [
            i
            for i, ngram in enumerate(extract_windows(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        words = split_words(text)
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def collect_results(df):
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in df.collect()
    ]


@pytest.mark.parametrize("width", [1, 9, 12])
def test_removes_repeats_at_any_offset_with_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    texts = (" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150))
    documents = list(enumerate(texts, start=-20))
    deduplicated_df = remove_repeats(
        spark.createDataFrame(documents, DOCUMENT_SCHEMA), width
    )
    rows.assert_same_rows(
        collect_results(deduplicated_df), deduplicate_brute_force(documents, width)
    )


def test_handles_edge_cases_and_heavily_duplicated_passage(spark):
    passage = generate_words(60, 0)
    long_text = " ".join(generate_words(120_000, 1))
    shared = " ".join(passage)
    documents = [
        (None, shared),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " ".join(passage[:49])),
        (5, f"{shared} {shared}"),
        (5, f"{shared} {shared}"),
        (6, "Before\tit.\n" + "\n".join(passage) + "\x0b after  it\xa0all "),
        (7, long_text),
        (8, f"new {long_text}"),
        *(
            (n, " ".join([*generate_words(n % 31, n), shared, *generate_words(3, -n)]))
            for n in range(9, 300)
        ),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(documents, DOCUMENT_SCHEMA), "shard", "n_words"
    )
    deduplicated_df = remove_repeats(df).cache()
    rows.assert_same_rows(
        collect_results(deduplicated_df), deduplicate_brute_force(documents, 50)
    )
    rows_by_id = {row.doc_id: row for row in deduplicated_df.collect()}
    assert [rows_by_id[n].text for n in (1, 2, 3, 6)] == [
        None,
        "",
        " \n",
        "Before\tit.\nafter  it\xa0all",
    ]
    assert [
        tuple(repeat) for repeat in rows_by_id[6].repeats + rows_by_id[8].repeats
    ] == [(2, 60, 5), (1, 120_000, 7)]
    assert (rows_by_id[6].shard, rows_by_id[6]["a.b"]) == ("shard", "a.b")


def test_handles_empty_input(spark):
    assert remove_repeats(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []


def test_matches_reference_sql_on_sample_data(spark, small_folder):
    expected = run_sql(small_folder, "documents", queries_sql.REPEATED_PASSAGES)
    assert sum(expected["n_removed"].to_pylist()) > 0
    rows.assert_same_rows(queries.repeated_passages(spark, small_folder), expected)
