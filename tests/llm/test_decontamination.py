"""Tests that decontamination detects injected synthetic benchmark items with no false positives."""

import random

import numpy as np
import pytest

from doctriage.llm import decontamination, queries
from doctriage.llm.alignment import GAP, MATCH, MISMATCH, Sequences, align
from doctriage.llm.arrays import lengths_to_offsets
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_words,
    prose,
    with_clashing_columns,
)
from tests.support import rows

ITEM = generate_words(40, "item")
OTHER = generate_words(20, "other")
COMMON = "to be or not to be".split()
BENCHMARK_ROWS = [
    (1, " ".join(ITEM)),
    (1, " ".join(ITEM)),
    (None, " ".join(OTHER)),
    (3, " ".join(COMMON)),
]
BENCHMARK_ROWS += [(4, None), (5, ""), (6, "to be")]


def embed_in_prose(words):
    return f"{prose(100, 1)}\n{' '.join(words)} {prose(50, 2)}"


CONTAMINATED_DOCS = {
    1: embed_in_prose(ITEM),
    2: embed_in_prose(f"“{word.upper()}”," for word in ITEM),
    3: embed_in_prose("changed" if i % 4 == 3 else word for i, word in enumerate(ITEM)),
    4: embed_in_prose(
        f"{word} um" if i % 5 == 0 else word for i, word in enumerate(ITEM) if i % 9
    ),
    5: embed_in_prose(ITEM[10:24]),
    6: f"{prose(100_000, 3)} {' '.join(OTHER)} {' '.join(ITEM[:30])}",
    7: embed_in_prose(COMMON),
    None: embed_in_prose(ITEM),
}
CLEAN_DOCS = [
    (10, embed_in_prose(ITEM[:6])),
    (11, embed_in_prose(ITEM[::-1])),
    (12, None),
    (13, ""),
    (None, "clean"),
]
CLEAN_DOCS += [(14, "be to or to not be " * 9000)] * 2


@pytest.fixture
def tables(spark):
    documents = spark.createDataFrame(
        [*CONTAMINATED_DOCS.items(), *CLEAN_DOCS], DOCUMENT_SCHEMA
    )
    benchmark = spark.createDataFrame(BENCHMARK_ROWS, "item_id long, text string")
    return with_clashing_columns(documents, "item_id", "identity"), benchmark


def smith_waterman(pattern, passage):
    prev_row, best = [0] * (len(passage) + 1), (0, -1)
    for pattern_word in pattern:
        row = [0]
        for i, word in enumerate(passage):
            match_score = MATCH if word == pattern_word else MISMATCH
            row.append(
                max(0, prev_row[i] + match_score, prev_row[i + 1] + GAP, row[i] + GAP)
            )
            best = max(best, (row[-1], -i - 1))
        prev_row = row
    return best[0], -best[1]


def test_batch_alignment_matches_reference_smith_waterman():
    rng = random.Random(0)
    sides = [
        [rng.choices(range(4), k=rng.randint(1, 25)) for _ in range(300)]
        for _ in range(2)
    ]
    lengths = [np.array([len(seq) for seq in side]) for side in sides]
    packed = [
        Sequences(np.concatenate(side), lengths_to_offsets(n)[:-1], n)
        for side, n in zip(sides, lengths)
    ]
    assert list(zip(*align(*packed))) == list(map(smith_waterman, *sides))


def test_flags_edited_copies_and_handles_edge_cases(tables):
    result_rows = decontamination.flag_contaminated(*tables).collect()
    contaminated = {row.doc_id: row for row in result_rows if row.contaminated}
    assert (
        len(result_rows) == len(CONTAMINATED_DOCS) + len(CLEAN_DOCS)
        and contaminated.keys() == CONTAMINATED_DOCS.keys()
    )
    assert contaminated[1][2:] == contaminated[2][2:] == (1, 1, 1.0, 100, 40)
    assert contaminated[6][2:] == (2, None, 1.0, 100_000, 20)
    assert 0.5 < contaminated[3].similarity < contaminated[4].similarity < 1


def test_multi_block_benchmark_drops_same_rows(tables, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    clean_df = decontamination.drop_contaminated(*tables)
    assert clean_df.columns == tables[0].columns
    rows.assert_same_rows(clean_df.select("doc_id", "text"), CLEAN_DOCS)


def test_detects_item_leaked_into_every_document(spark, tables):
    documents = spark.createDataFrame(
        [(n, " ".join(ITEM)) for n in range(500)], DOCUMENT_SCHEMA
    )
    assert decontamination.find_leaks(documents, tables[1]).count() == 500


def get_best_scores(spark, texts, items):
    """Return the best score for each matched (text, item) pair. Texts and items are word lists."""
    documents = spark.createDataFrame(enumerate(map(" ".join, texts)), DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame(
        enumerate(map(" ".join, items)), "item_id long, text string"
    )
    leaks = decontamination.find_leaks(documents, benchmark)
    return {
        row[:2]: row[2]
        for row in leaks.groupBy("doc_id", "item_id").max("score").collect()
    }


@pytest.mark.parametrize("count, hits_at_once", [(17, 500_000), (40, 700)])
def test_detects_passage_shared_by_many_items(spark, monkeypatch, count, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once, raising=False)
    passage = generate_words(200, "passage")
    items = [passage + generate_words(12, f"question {n}") for n in range(count)]
    texts = [
        generate_words(30, 1) + passage + generate_words(30, 2),
        passage[90:104],
        passage[:12],
        items[3],
    ]
    reference_scores = {
        (doc_id, item_id): smith_waterman(item, text)[0]
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: score for pair, score in reference_scores.items() if score >= 13 * MATCH
    }
    assert len(expected) == 3 * count
    assert (
        get_best_scores(spark, [*texts, generate_words(20_000, "clean")], items)
        == expected
    )


def test_detects_every_excerpt_of_item_with_frequent_words(spark):
    item = generate_words(60, "frequent")
    excerpts = [item[i : i + 13] for i in range(48)]
    scores = get_best_scores(spark, [*excerpts, item[::-1] * 50], [item])
    assert scores == {(doc_id, 0): 13 * MATCH for doc_id in range(48)}


def test_detects_short_items_and_cjk_text(spark):
    # Synthetic Chinese and Japanese questions, embedded in synthetic text without spaces.
    items = [
        ["zorbic"],
        ["plim", "quax"],
        ["哪一条河流经过这座城市？"],
        ["この町を流れる川はどれですか"],
    ]
    texts = [["a", "Zorbic."], ["plim", "quax", "b"], ["他问哪一条河流经过这座城市呢"]]
    texts += [
        ["ではこの町を流れる川はどれですかと聞いた"],
        ["quax", "plim"],
        ["quax"],
        ["这座城市很大"],
    ]
    scores = get_best_scores(spark, texts, items)
    assert scores == {
        (n, n): num_terms * MATCH for n, num_terms in enumerate([1, 2, 11, 14])
    }


def test_empty_inputs_return_no_rows(tables):
    documents, benchmark = tables
    assert (
        decontamination.flag_contaminated(documents.limit(0), benchmark).collect() == []
    )
    assert decontamination.find_leaks(documents, benchmark.limit(0)).collect() == []


def test_detects_leaks_in_sample_data(spark, sample_folder):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [normalize(row["text"]) for row in rows.read(sample_folder, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in rows.read(sample_folder, "documents")
    }
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    partial_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item[:30] in text or item[-30:] in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_folder).collect()
        if row.contaminated
    }
    assert full_match_ids and full_match_ids <= flagged_ids <= partial_match_ids
