"""Compare fitted models with an exact reference solution that minimises the same objective."""

from collections import Counter
from itertools import compress
from types import SimpleNamespace

import numpy as np
import pytest

from doctriage.jobs.score import score_corpus
from doctriage.operators import cleaning, scoring, training
from doctriage.plans import learning, terms
from doctriage.sources.folder import DataFolder
from doctriage.sources.inputs import read_dataset
from doctriage.sources.models import load_model
from tests.support import awkward_crawl, plain_model, rows
from tests.support.plain_model import auc, fit_logistic_regression


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def documents(folder):
    return plain_model.documents(folder)


@pytest.fixture(scope="module")
def features(documents):
    return documents.counts * documents.idf()


@pytest.fixture(scope="module")
def labels(documents):
    return documents.column("label")


@pytest.fixture(scope="module")
def train(documents):
    return documents.drawn(10) < 7


def assert_close_scores(
    actual_rows, documents, expected_probs, keys=("pdf_id", "pdf_url", "label")
):
    def sort_by_key(records, scores):
        return sorted(
            (repr([row[key] for key in keys]), p) for row, p in zip(records, scores)
        )

    actual = sort_by_key(actual_rows, [row["prob"] for row in actual_rows])
    expected = sort_by_key(documents.records, expected_probs)
    assert [key for key, _ in actual] == [key for key, _ in expected]
    assert np.mean([abs(a - e) for (_, a), (_, e) in zip(actual, expected)]) < 0.002


def test_training_job(spark, folder, output, documents, features, labels, train):
    actual = rows.to_dicts(learning.train_form_classifier(spark, folder, output))
    expected_probs = fit_logistic_regression(features[train], labels[train]).prob(
        features
    )
    assert_close_scores(actual, documents, expected_probs)
    assert all(row["prediction"] == (row["prob"] > 0.5) for row in actual)
    train_ids = {row["pdf_id"] for row in actual if row["split"] == "train"}
    assert train_ids == set(documents.column("pdf_id")[train])

    def read_metric(name, column):
        return [float(row[column]) for row in rows.read_report(f"{output}/{name}")]

    assert read_metric("counts", "training_rows") == [len(labels)]
    assert read_metric("counts", "positives") == [labels.sum()]
    assert read_metric("auc", "auc") == pytest.approx(
        [auc(expected_probs[train], labels[train])], abs=0.002
    )
    assert read_metric("roc", "tpr") == sorted(read_metric("roc", "tpr"))
    assert (
        len(read_metric("pr", "recall"))
        == len(read_metric("f_measure", "f_measure")) + 1
    )
    test_probs = sorted(
        (row["prob"] for row in actual if row["split"] == "test"), reverse=True
    )
    assert read_metric("test_results", "prob") == test_probs

    model = load_model(spark, f"{output}/model")
    assert read_metric("coefficients", "coefficient") == sorted(model.coefficients)
    corpus_df = DataFolder(spark, folder).table("pdf_corpus")
    rescored_df = score_corpus(corpus_df, model, f"{output}/again", refit_idf=False)
    original_scores = {(row["pdf_id"], row["prob"]) for row in actual}
    assert set(rows.to_tuples(rescored_df.select("pdf_id", "prob"))) <= original_scores


def test_coefficients_minimise_objective(spark, folder, features, labels, train):
    actual = dict(rows.to_tuples(learning.fit_coefficients(spark, folder)))
    assert sorted(actual) == list(range(-1, 10_000))
    model = plain_model.FittedModel(
        actual[-1], np.array([actual[bucket] for bucket in range(10_000)])
    )
    data = features[train], labels[train]
    assert model.objective(*data) <= 1.001 * fit_logistic_regression(*data).objective(
        *data
    )
    assert not model.coefficients[features[train].std(axis=0) == 0].any()


def test_training_from_stored_features(spark, folder, output, features, labels):
    terms.tfidf_features(spark, folder, output)
    features_df = read_dataset(spark, f"{output}/features")
    stop_words = DataFolder(spark, folder).stop_words()
    model = training.fit(training.TrainingSet.from_features(features_df, stop_words))
    objective = plain_model.FittedModel(model.intercept, model.coefficients).objective(
        features, labels
    )
    assert objective <= 1.001 * fit_logistic_regression(features, labels).objective(
        features, labels
    )


def test_holdout_metrics(spark, folder, documents, labels, train):
    metrics_by_split = {
        row["split"]: row
        for row in rows.to_dicts(learning.holdout_metrics(spark, folder))
    }
    features = documents.counts * documents.idf(train)
    reference_model = fit_logistic_regression(features[train], labels[train])
    for split, mask in (("train", train), ("test", ~train)):
        assert metrics_by_split[split] == {
            "split": split,
            "n_docs": mask.sum(),
            "positives": labels[mask].sum(),
            "auc": pytest.approx(
                auc(reference_model.prob(features[mask]), labels[mask]), abs=0.005
            ),
            "log_loss": pytest.approx(
                reference_model.log_loss(features[mask], labels[mask]), rel=0.01
            ),
        }


def test_holdout_curves(spark, folder, documents, labels, train):
    actual = rows.to_dicts(learning.holdout_curves(spark, folder))
    features = documents.counts * documents.idf(train)
    expected_probs = fit_logistic_regression(features[train], labels[train]).prob(
        features
    )
    for split, mask in (("train", train), ("test", ~train)):
        roc_points = sorted(
            (row["fpr"], row["tpr"]) for row in actual if row["split"] == split
        )
        fpr, tpr = zip((0, 0), *roc_points)
        assert roc_points[-1] == (1, 1)
        assert np.trapezoid(tpr, fpr) == pytest.approx(
            auc(expected_probs[mask], labels[mask]), abs=0.005
        )

        positives = labels[mask].sum()
        negatives = (1 - labels[mask]).sum()
        probs_desc = -np.sort(-expected_probs[mask])
        for row in (row for row in actual if row["split"] == split):
            true_positives = row["tpr"] * positives
            false_positives = row["fpr"] * negatives
            predicted_positives = round(true_positives + false_positives)
            assert row["threshold"] == pytest.approx(
                probs_desc[predicted_positives - 1], abs=0.02
            )
            assert row["precision"] == pytest.approx(
                true_positives / predicted_positives
            )
            assert row["f_measure"] == pytest.approx(
                2 * true_positives / (predicted_positives + positives)
            )


def test_preview_lists_top_scoring_test_rows(
    spark, folder, documents, features, labels, train
):
    actual = rows.to_dicts(
        learning.preview_test_scores(spark, folder).orderBy("position")
    )
    expected_probs = fit_logistic_regression(features[train], labels[train]).prob(
        features[~train]
    )
    assert [row["prob"] for row in actual] == pytest.approx(
        sorted(expected_probs)[::-1][:50], abs=0.005
    )
    assert {row["pdf_id"] for row in actual} <= set(documents.column("pdf_id")[~train])
    assert max(len(row["preview"]) for row in actual) == 40


def test_class_weights(spark, folder, documents, features, labels, train):
    expected_probs = fit_logistic_regression(
        features[train], labels[train], balanced=True
    ).prob(features)
    assert_close_scores(
        rows.to_dicts(learning.train_class_weighted(spark, folder)),
        documents,
        expected_probs,
    )


def test_cross_validation(spark, folder, documents, features, labels):
    actual = rows.to_dicts(learning.tune_regularization(spark, folder))
    assert sorted(row["reg_param"] for row in actual) == [0.1, 0.3, 1, 3]
    holdout_masks = [documents.drawn(3) == fold for fold in range(3)]
    for row in actual:
        models = [
            fit_logistic_regression(features[~mask], labels[~mask], row["reg_param"])
            for mask in holdout_masks
        ]
        fold_aucs = [
            auc(model.prob(features[mask]), labels[mask])
            for model, mask in zip(models, holdout_masks)
        ]
        assert row["mean_auc"] == pytest.approx(np.mean(fold_aucs), abs=0.003)
    best_row = max(actual, key=lambda row: (row["mean_auc"], row["reg_param"]))
    assert [row for row in actual if row["is_best"]] == [best_row]


def test_unseen_sites(spark, folder, documents, features, labels):
    actual = rows.to_dicts(learning.score_unseen_sites(spark, folder))
    fold_by_site = {row["site"]: row["fold"] for row in actual}
    assert all(row["fold"] == fold_by_site[row["site"]] for row in actual)
    site_counts = Counter(fold_by_site.values())
    assert (
        sorted(site_counts) == [0, 1, 2]
        and max(site_counts.values()) - min(site_counts.values()) <= 1
    )

    folds = np.array([fold_by_site[site] for site in documents.column("site")])
    expected_probs = np.zeros(len(folds))
    for mask in (folds == fold for fold in range(3)):
        expected_probs[mask] = fit_logistic_regression(
            features[~mask], labels[~mask]
        ).prob(features[mask])
    assert_close_scores(actual, documents, expected_probs)


def test_saved_model_reproduces_scores_on_new_texts(
    spark, folder, documents, features, labels
):
    actual = rows.to_dicts(learning.train_save_and_apply(spark, folder))
    assert all(row["prob"] == row["prob_before_save"] for row in actual)
    new_documents = plain_model.documents(
        folder, "(SELECT DISTINCT * FROM pdf_extracts)", 20
    )
    expected_probs = fit_logistic_regression(features, labels).prob(
        new_documents.counts * documents.idf()
    )
    assert_close_scores(actual, new_documents, expected_probs, keys=["extract_id"])


def test_exported_model(spark, folder, output, documents, labels, train):
    predictions_df = learning.export_spark_ml_model(spark, folder, output)
    actual = rows.to_dicts(predictions_df)
    features = documents.counts * documents.idf(train)
    expected_probs = fit_logistic_regression(features[train], labels[train]).prob(
        features[~train]
    )
    test_documents = SimpleNamespace(records=list(compress(documents.records, ~train)))
    assert_close_scores(actual, test_documents, expected_probs)
    assert all(row["prediction"] == (row["log_odds"] > 0) for row in actual)

    corpus_df = cleaning.prepare_training_documents(
        DataFolder(spark, folder).table("pdf_corpus")
    )
    test_df = (
        cleaning.with_split(corpus_df).filter("split = 'test'").select("pdf_id", "text")
    )
    loaded_model = load_model(spark, f"{output}/spark_ml_model")
    rows.assert_same_rows(
        scoring.score(test_df, loaded_model), predictions_df.select("pdf_id", "prob")
    )


def test_l1_penalty_produces_sparse_coefficients(spark, awkward_folder):
    corpus_df, stop_words = DataFolder(spark, awkward_folder).corpus_and_stop_words()
    data = training.TrainingSet.from_documents(
        cleaning.prepare_training_documents(corpus_df), stop_words
    )
    l2_model, l1_model = (
        training.fit(data, training.Settings(0.1, l1_ratio)) for l1_ratio in (0.0, 1.0)
    )
    assert (
        np.count_nonzero(l1_model.coefficients)
        < np.count_nonzero(l2_model.coefficients) / 2
    )
    assert l1_model.parameters["elastic_net"] == 1.0


@pytest.mark.parametrize("flag, label", [("Fillable PDF.", 1.0), (None, 0.0)])
def test_single_class_training_always_predicts_that_class(spark, tmp_path, flag, label):
    tables = awkward_crawl.tables()
    corpus = [{**row, "is_fillable": flag} for row in tables["pdf_corpus"]]
    folder = rows.write_folder(tmp_path, {**tables, "pdf_corpus": corpus})
    for query in (
        learning.train_class_weighted,
        learning.train_save_and_apply,
        learning.export_spark_ml_model,
    ):
        assert {row["prob"] for row in rows.to_dicts(query(spark, folder))} == {label}
    assert learning.fit_coefficients(spark, folder).isEmpty()
    metrics_df = learning.holdout_metrics(spark, folder).select("auc", "log_loss")
    assert rows.to_tuples(metrics_df) == [(None, None)] * 2


def test_scores_are_null_without_training_rows(spark, tmp_path, output):
    test_records = [
        {
            "pdf_id": 0,
            "text": "the only document",
            "pdf_url": "https://town.example/a.pdf",
        }
    ]
    folder = rows.write_folder(tmp_path, {"pdf_corpus": test_records})
    actual_df = learning.train_form_classifier(spark, folder, output)
    assert rows.to_tuples(actual_df.select("split", "prob")) == [("test", None)]
    assert rows.to_tuples(
        learning.score_unseen_sites(spark, folder).select("prob")
    ) == [(None,)]
    assert learning.holdout_curves(spark, folder).isEmpty()


def test_predicts_class_prior_without_features(spark, tmp_path):
    flags = ["Fillable PDF.", None, None, None]
    corpus = [{"pdf_id": 1, "text": "." * 30, "is_fillable": flag} for flag in flags]
    extracts = [{"extract_id": 1, "text": "words that training never saw"}]
    folder = rows.write_folder(
        tmp_path, {"pdf_corpus": corpus, "pdf_extracts": extracts}
    )
    assert rows.to_tuples(learning.train_save_and_apply(spark, folder)) == [
        (1, 0.25, 0.25)
    ]


@pytest.mark.parametrize(
    "query",
    [
        learning.train_form_classifier,
        learning.fit_coefficients,
        learning.holdout_metrics,
        learning.holdout_curves,
        learning.preview_test_scores,
        learning.train_class_weighted,
        learning.score_unseen_sites,
        learning.train_save_and_apply,
        learning.export_spark_ml_model,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


def test_empty_corpus_selects_no_best_reg_param(spark, empty_folder):
    actual_df = learning.tune_regularization(spark, empty_folder)
    rows.assert_same_rows(
        actual_df, [(reg_param, None, False) for reg_param in (0.1, 0.3, 1.0, 3.0)]
    )
