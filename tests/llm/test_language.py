"""Tests for Kneser-Ney character models and language identification on held-out texts."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from doctriage.llm import kneser_ney, language, queries
from tests.llm.support import DOCUMENT_SCHEMA, prose, with_clashing_columns
from tests.support import rows

LABELLED_SCHEMA = "lang string, text string"


def kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability using its recursive definition."""
    if not ngram:
        return 2.0**-16
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    lower_order_prob = kneser_ney_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropy_matches_reference_implementation(spark):
    def extract_trigrams(text):
        return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]

    labelled = [
        ("x", "Abra, cadabra!"),
        ("x", "a cab 42"),
        ("x", None),
        ("x", "42"),
        (None, "zzz"),
    ]
    model = language.fit_language_model(
        spark.createDataFrame(labelled, LABELLED_SCHEMA), order=3
    )
    counts = Counter(extract_trigrams("abra cadabra") + extract_trigrams("a cab"))
    expected = -np.mean(
        [
            np.log2(kneser_ney_probability(counts, ngram))
            for ngram in extract_trigrams("bad zebra")
        ]
    )
    assert model.cross_entropies(pa.array(["  Bad\n zebra."]))[
        0
    ].item() == pytest.approx(expected)

    continuations = np.array(
        [[ord("a"), ord("b"), codepoint] for codepoint in range(2**16)], np.uint32
    )
    assert np.exp2(
        -kneser_ney.compute_surprisal(model.models[0], continuations)
    ).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"] for row in rows.read(sample_folder, "documents")
    }
    predictions = queries.document_languages(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert accuracy > 0.98 and np.mean([row.rejected for row in held_out]) < 0.1
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)


def test_handles_edge_cases_and_rejects_unknown_language(spark):
    # Two synthetic languages with different alphabets.
    translation_table = str.maketrans("abcdefghij", "qrstuvwxyz")
    labelled = [("one", prose(60, n)) for n in range(150)]
    labelled += [
        ("two", text.lower().translate(translation_table)) for _, text in labelled
    ]
    model = language.fit_language_model(
        spark.createDataFrame(labelled, LABELLED_SCHEMA), max_ngrams=5000
    )
    models = language._build_levels(model.entries.toArrow(), 2, language.ORDER)
    padded = [(lang, f"   {text.lower().replace('.', '')} ") for lang, text in labelled]
    observed_ngrams = {
        (lang, text[stop - size : stop])
        for lang, text in padded
        for stop in range(4, len(text) + 1)
        for size in range(1, 5)
    }
    assert (
        sum(len(level.probabilities.keys) for levels in models for level in levels)
        == len(observed_ngrams)
        > 5000
    )
    continuations = np.array(
        [[*map(ord, " ab"), codepoint] for codepoint in range(2**16)], np.uint32
    )
    assert np.exp2(
        -kneser_ney.compute_surprisal(models[0], continuations)
    ).sum() == pytest.approx(1)

    texts = [
        None,
        "",
        "12 ?!",
        prose(100_000, "long"),
        "Это совсем другой язык.",
        "squwt rusty",
    ]
    df = with_clashing_columns(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA), "score", "lang"
    )
    predictions = language.identify_language(df, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0, True)
    ] * 3
    assert (
        predictions[3].lang_pred,
        predictions[3].rejected,
        predictions[5].lang_pred,
    ) == ("one", False, "two")
    assert predictions[4].rejected and predictions[4].lang_pred in model.languages


def test_distributed_model_matches_broadcast_model(spark, monkeypatch):
    # Synthetic languages: a high-resource one, a similar low-resource one, and one with a single text.
    translation_table = str.maketrans("ab", "qr")
    labelled = [("large", prose(60, n)) for n in range(150)] + [
        ("tiny", "甲乙丙丁戊己庚辛")
    ]
    labelled += [
        ("small", prose(60, -n).lower().translate(translation_table))
        for n in range(1, 20)
    ]
    texts = [None, "", "42", *(prose(n, "new") for n in (1, 5, 5, 900))]
    documents_df = spark.createDataFrame(
        enumerate(texts + [text for _, text in labelled]), DOCUMENT_SCHEMA
    )
    labelled = spark.createDataFrame(labelled, LABELLED_SCHEMA)
    broadcast_model = language.fit_language_model(labelled)
    monkeypatch.setattr(language, "_COUNTS_IN_MEMORY", 10_000)
    distributed_model = language.fit_language_model(labelled, max_ngrams=5000)
    expected_df, actual_df = (
        language.identify_language(documents_df, model)
        for model in (broadcast_model, distributed_model)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert (distributed_model.sharpness, *distributed_model.max_entropies) == (
        broadcast_model.sharpness,
        *broadcast_model.max_entropies,
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = language.fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    actual_df = language.identify_language(
        spark.createDataFrame([(1, "text")], DOCUMENT_SCHEMA), model
    )
    assert rows.to_tuples(actual_df) == [(1, "text", "und", 0.0, None, True)]
