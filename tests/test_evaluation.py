"""Tests for evaluation metrics on rankings small enough to verify by hand."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from doctriage.operators import evaluation
from tests.support import rows

TIED_SCORES = [(1.0, 1), (0.5, 1), (0.5, 0), (0.5, 0), (0.000001, 1), (0.0, 0)]


def make_scores_df(spark, pairs):
    return spark.createDataFrame(pairs, "prob double, label int")


def test_curve_points_group_tied_scores_and_exclude_null_scores(spark):
    confusion_df = evaluation.confusion_by_threshold(
        make_scores_df(spark, [*TIED_SCORES, (None, 1)])
    )
    expected = [
        (1.0, 0.0, 1 / 3, 1.0, 1 / 2),
        (0.5, 2 / 3, 2 / 3, 1 / 2, 4 / 7),
        (0.000001, 2 / 3, 1.0, 3 / 5, 3 / 4),
        (0.0, 1.0, 1.0, 1 / 2, 2 / 3),
    ]
    rows.assert_same_rows(evaluation.compute_curve_points(confusion_df), expected)


def test_auc_matches_spark_ml_and_inverts_with_flipped_labels(spark):
    def compute_auc(pairs):
        confusion_df = evaluation.confusion_by_threshold(make_scores_df(spark, pairs))
        return evaluation.area_under_roc(confusion_df).first().auc

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prob", numBins=0)
    expected = evaluator.evaluate(make_scores_df(spark, TIED_SCORES))
    assert compute_auc(TIED_SCORES) == pytest.approx(expected)
    assert compute_auc(
        [(prob, 1 - label) for prob, label in TIED_SCORES]
    ) == pytest.approx(1 - expected)


def test_auc_is_null_and_recall_is_zero_without_positive_labels(spark):
    confusion_df = evaluation.confusion_by_threshold(
        make_scores_df(spark, [(0.9, 0), (0.5, 0)])
    )
    assert rows.to_tuples(evaluation.area_under_roc(confusion_df)) == [(0, 2, None)]
    assert evaluation.binned_roc_curve(confusion_df).isEmpty()
    assert {
        row["recall"] for row in rows.to_dicts(evaluation.pr_curve(confusion_df))
    } == {0.0}
    rows.assert_same_rows(
        evaluation.find_best_threshold(confusion_df),
        [("default", 0.5, 0, 1, 0, 1, 0.0), ("best", 0.9, 0, 1, 0, 1, 0.0)],
    )


def test_probability_of_one_falls_in_last_calibration_bin(spark):
    bins_df = evaluation.calibration_curve(make_scores_df(spark, TIED_SCORES)).select(
        "band", "n_docs", "positives"
    )
    rows.assert_same_rows(bins_df, [(0, 2, 1), (5, 3, 1), (9, 1, 1)])
