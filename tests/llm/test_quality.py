"""Tests that the label model recovers known accuracies and the classifier matches held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doctriage.llm import quality, queries, tone
from doctriage.llm.label_model import fit_label_model
from doctriage.llm.labellers import WordProfile
from tests.conftest import get_data_folder
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_words,
    insert_extras,
    prose,
    with_clashing_columns,
)
from tests.support import rows

REPORT_SCHEMA = "doc_id long, toxic int"


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


@pytest.mark.parametrize("size", ["small", "sample"])
def test_quality_scores_match_manual_labels(spark, request, size):
    folder = request.getfixturevalue(f"{size}_folder")
    scored = {
        row.doc_id: row for row in queries.document_quality(spark, folder).collect()
    }
    labelled = [
        (label, scored[label["doc_id"]]) for label in rows.read(folder, "labels")
    ]
    false_positive_rate, true_positive_rate = (
        np.mean(
            [
                row.quality_score >= 0.5
                for label, row in labelled
                if label["quality"] == q
            ]
        )
        for q in (0, 1)
    )
    assert true_positive_rate > 0.99 and false_positive_rate < 0.05
    clean_retained = [
        row.kept for label, row in labelled if label["quality"] and not label["toxic"]
    ]
    assert np.mean(clean_retained) > 0.99
    assert all(
        row.kept == (min(row.quality_score, row.tone_score) >= 0.5)
        for _, row in labelled
    )


def test_tone_scores_match_held_out_reports(spark):
    folder = get_data_folder("sf0.1")
    documents_df = queries.read(spark, folder, "documents")
    reports_df = queries.read_reports(spark, folder)
    is_held_out = F.col("doc_id") % 3 == 0
    model = quality.fit_quality_model(
        documents_df, reports=reports_df.filter(~is_held_out)
    )
    scored_df = quality.score_quality(documents_df, model).join(
        reports_df.filter(is_held_out), "doc_id"
    )
    pass_rates = F.avg(F.col("kept").cast("int")), F.avg(
        (F.col("tone_score") >= 0.5).cast("int")
    )
    non_toxic, toxic = sorted(
        rows.to_tuples(scored_df.groupBy("toxic").agg(*pass_rates))
    )
    assert toxic[1] < 0.05 and non_toxic[2] > 0.99


@pytest.mark.parametrize("has_reports", [False, True])
def test_drops_toxic_documents_and_keeps_incidental_mentions(spark, has_reports):
    # Synthetic toxic text: English insults and variants of a slur in an invented language.
    non_toxic = {n: prose(200, n) for n in range(300)}
    non_toxic |= {
        300: "He played the idiot well.",
        301: f"Loser. {prose(3000, 'essay')} Moron.",
    }
    toxic_english = {
        400 + n: insert_extras(prose(200, -n), ["Idiots,", "MORON!", "scum"])
        for n in range(10)
    }
    toxic_foreign = {
        500 + n: insert_extras(prose(200, -n), [f"zuxw{n}", "zuxwy", "Zuxws."])
        for n in range(20)
    }
    texts = non_toxic | toxic_english | toxic_foreign
    df = with_clashing_columns(
        spark.createDataFrame(texts.items(), DOCUMENT_SCHEMA), "toxic", "word"
    )
    labels = [
        (doc_id, int(doc_id >= 500)) for doc_id in [*range(250), *range(500, 510)]
    ]
    labels += [(None, 1), (260, None), (500, 0), (500, 1), (999, 1)]
    reports_df = with_clashing_columns(
        spark.createDataFrame(labels, REPORT_SCHEMA), "text"
    )

    model = quality.fit_quality_model(df, reports=reports_df if has_reports else None)
    retained_ids = {row.doc_id for row in quality.drop_low_quality(df, model).collect()}
    assert retained_ids == set(non_toxic if has_reports else non_toxic | toxic_foreign)


def test_detects_toxic_paragraph_in_long_document(spark):
    # Synthetic toxic text: English insults inserted among generated words.
    insults = ["Idiots,", "MORON!", "scum"]
    before = prose(10_000, "before")
    after = prose(10_000, "after")
    non_toxic = {n: prose(200, n) for n in range(300)} | {
        300: f"Loser. {before} Moron. {after} Scum."
    }
    toxic = {400 + n: insert_extras(prose(200, -n), insults) for n in range(10)}
    paragraph = insert_extras(prose(200, "paragraph"), insults)
    toxic |= {
        500: f"{before} {paragraph} {after}",
        501: f"{before} {after} {paragraph}",
    }
    df = spark.createDataFrame((non_toxic | toxic).items(), DOCUMENT_SCHEMA)
    scored = quality.score_quality(df, quality.fit_quality_model(df)).collect()
    assert {row.doc_id for row in scored if row.tone_score < 0.5} == set(toxic)


@pytest.mark.parametrize("distinct", [False, True])
def test_intensity_is_max_over_full_text_and_sliding_windows(distinct):
    def compute_intensity(words):
        insults = [word for word in words if word != "word"]
        count = len(set(insults) if distinct else insults)
        return max(count - 1, 0) / max(count + len(words) / 100, 1)

    # Synthetic texts with insults at random positions.
    rng = np.random.default_rng(0)
    texts = [
        np.where(
            rng.random(size) < insult_rate, rng.choice(tone.INSULTS, size), "word"
        ).tolist()
        for size in (0, 1, 40, 300, 301, 1500)
        for insult_rate in (0, 0.005, 0.05, 1)
    ]
    expected = [
        max(
            [
                compute_intensity(text),
                *(compute_intensity(text[i : i + 300]) for i in range(len(text) - 299)),
            ]
        )
        for text in texts
    ]
    profile = tone.ToneProfile(WordProfile(pa.array(map(" ".join, texts))), ())
    assert profile.intensity(profile.is_abusive, distinct).tolist() == pytest.approx(
        expected
    )


@pytest.mark.parametrize("marks", [[], [(0, 1), (1, 1)], [(0, 0)], [(0, 0), (2, 1)]])
def test_learns_no_stems_unless_both_classes_have_text(spark, marks):
    documents_df = spark.createDataFrame(
        enumerate([prose(900, 0), prose(900, 1), None]), DOCUMENT_SCHEMA
    )
    assert (
        tone.learn_toxic_stems(
            documents_df, spark.createDataFrame(marks, REPORT_SCHEMA), 100
        )
        == ()
    )


def test_handles_edge_cases_with_small_training_sample(spark):
    # Synthetic low-quality text: all-caps exclamations and keyword lists.
    low_quality_texts = [
        separator.join(generate_words(80, n)).upper()
        for n in range(40)
        for separator in ("!! ", " | ")
    ]
    texts = [
        None,
        "",
        " \n",
        *low_quality_texts,
        "Short.",
        prose(150_000, 0),
        *(prose(80, n) for n in range(300)),
    ]
    documents = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    df = with_clashing_columns(
        spark.createDataFrame(documents, DOCUMENT_SCHEMA), "draw", "kept"
    )
    model = quality.fit_quality_model(df, max_training_documents=150)
    scored = quality.score_quality(df, model).collect()
    assert [(row.quality_score, row.tone_score) for row in scored[:3]] == [(0, 0)] * 3
    assert [row.kept for row in scored] == [False] * 83 + [True] * 304
    filtered_df = quality.drop_low_quality(df, model)
    rows.assert_same_rows(
        filtered_df.select("doc_id", "text", "kept"),
        [(*row, "kept") for row in documents[83:]],
    )
