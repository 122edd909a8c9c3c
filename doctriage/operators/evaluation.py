"""Exact ranking evaluation metrics. Inputs have a ``prob`` and a 0/1 ``label``.

Every threshold curve is derived from ``confusion_by_threshold``. Documents are aggregated by
distinct score before sorting, so tied documents share a threshold and a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions.numbers import SCORE_SCALE
from doctriage.model import FORM_THRESHOLD
from doctriage.operators.ordering import block_id, with_running_aggregates

TOP_PERCENTS = (1, 2, 5, 10, 20, 50, 100)


def confusion_by_threshold(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts per group and distinct score, ranked by ``point`` from the highest.

    ``tp`` and ``fp`` count documents scoring at least ``threshold``, and ``new_tp`` and ``new_fp``
    count those scoring exactly ``threshold``. ``positives`` and ``negatives`` are the group totals.
    """
    # Drop unscored rows after aggregating; filtering first would evaluate the score twice.
    label = F.when(F.col("prob").isNotNull(), F.col("label"))
    counts_by_score = scored.groupBy(*group_cols, F.col("prob").alias("threshold")).agg(
        F.count_if(label == 1).alias("new_tp"),
        F.count_if(label == 0).alias("new_fp"),
    )
    return with_running_aggregates(
        counts_by_score.filter(F.col("new_tp") + F.col("new_fp") > 0),
        [F.desc("threshold")],
        group=group_cols,
        sums={"point": F.lit(1), "tp": F.col("new_tp"), "fp": F.col("new_fp")},
        totals={"positives": F.col("new_tp"), "negatives": F.col("new_fp")},
        block=block_id(-F.col("threshold") * SCORE_SCALE),
    )


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _roc_rates() -> list[Column]:
    return [
        _safe_divide("fp", "negatives").alias("fpr"),
        _safe_divide("tp", "positives").alias("tpr"),
    ]


def _precision() -> Column:
    return (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision")


def _f_measure() -> Column:
    tp = F.col("tp")
    return F.when(tp > 0, 2 * tp / (tp + F.col("fp") + F.col("positives"))).otherwise(
        0.0
    )


def area_under_roc(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs.

    Ties count as half, and pairs are never materialized. ``auc`` is null if a class is empty.
    """
    concordant_pairs = F.col("new_fp") * (F.col("tp") - F.col("new_tp") / 2)
    total_pairs = F.sum("new_tp").cast("double") * F.sum("new_fp")
    return confusion.groupBy(*group_cols).agg(
        F.coalesce(F.sum("new_tp"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("new_fp"), F.lit(0)).alias("negatives"),
        F.try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
    )


def compute_curve_points(
    confusion: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ROC, precision-recall and F-measure curve points per group and threshold."""
    f_measure = _f_measure().alias("f_measure")
    return confusion.select(
        *group_cols, "threshold", *_roc_rates(), _precision(), f_measure
    )


def roc_curve(confusion: DataFrame) -> DataFrame:
    """Return one ROC point per threshold, plus endpoints (0, 0) and (1, 1) with null thresholds."""

    def make_endpoint(point: Column, rate: float) -> Column:
        return F.struct(
            point.alias("point"), F.lit(rate).alias("fpr"), F.lit(rate).alias("tpr")
        )

    endpoints = confusion.agg(F.count("*").alias("points")).select(
        F.inline(
            F.array(
                make_endpoint(F.lit(0), 0.0), make_endpoint(F.col("points") + 1, 1.0)
            )
        )
    )
    points = confusion.select("point", "threshold", *_roc_rates())
    return points.unionByName(endpoints, allowMissingColumns=True)


def binned_roc_curve(confusion: DataFrame, max_points: int = 1000) -> DataFrame:
    """Downsample the ROC curve to at most ``max_points`` exact points; none if a class is empty.

    Points are grouped into equal-width bins of ``fpr + tpr``, keeping both endpoints of each bin.
    Only the interior of a bin is linearly approximated, which changes the area by at most about
    ``1 / max_points``, regardless of ties or skew in the scores.
    """
    has_both_classes = (F.col("positives") > 0) & (F.col("negatives") > 0)
    points = confusion.filter(has_both_classes).select("threshold", *_roc_rates())
    bin_id = F.floor((F.col("fpr") + F.col("tpr")) / 2 * (max_points // 2 - 1))
    point = F.struct(*points.columns)
    endpoints = points.groupBy(bin_id).agg(
        F.array(F.min(point), F.max(point)).alias("ends")
    )
    return endpoints.select(F.inline(F.array_distinct("ends")))


def pr_curve(confusion: DataFrame) -> DataFrame:
    """Return recall and precision per threshold, prepending recall 0 at the first precision."""
    precision = _precision()
    point = F.struct(
        "point", "threshold", _safe_divide("tp", "positives").alias("recall"), precision
    )
    start = F.struct(
        F.lit(0).cast("long").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"),
        precision,
    )
    points = F.when(F.col("point") == 1, F.array(start, point)).otherwise(
        F.array(point)
    )
    return confusion.select(F.inline(points))


def f_measure_curve(confusion: DataFrame) -> DataFrame:
    """Return the F1 score per threshold, predicting positive at or above the threshold."""
    false_negatives = (F.col("positives") - F.col("tp")).alias("fn")
    return confusion.select(
        "threshold", "tp", "fp", false_negatives, _f_measure().alias("f_measure")
    )


def find_best_threshold(confusion: DataFrame) -> DataFrame:
    """Return confusion counts at the default threshold and the highest one that maximizes F1."""
    predicted_positive = F.col("threshold") > FORM_THRESHOLD
    default = F.struct(
        F.lit("default").alias("choice"),
        F.lit(FORM_THRESHOLD).alias("threshold"),
        F.sum(F.when(predicted_positive, F.col("new_tp")).otherwise(0)).alias("tp"),
        F.sum(F.when(predicted_positive, F.col("new_fp")).otherwise(0)).alias("fp"),
    )
    best = F.max_by(
        F.struct(F.lit("best").alias("choice"), "threshold", "tp", "fp"),
        F.struct(_f_measure(), "threshold"),
    )
    choices = confusion.agg(
        F.array(default, best).alias("choices"),
        F.sum("new_tp").alias("positives"),
        F.sum("new_fp").alias("negatives"),
    )
    return (
        choices.filter(F.col("positives").isNotNull())
        .select(F.inline("choices"), "positives", "negatives")
        .withColumns(
            {
                "fn": F.col("positives") - F.col("tp"),
                "tn": F.col("negatives") - F.col("fp"),
                "f_measure": _f_measure(),
            }
        )
        .drop("positives", "negatives")
    )


def cumulative_gains(
    confusion: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Return the positives captured in each top percentage of the ranking, including ties."""
    reviewed_docs = F.col("tp") + F.col("fp")
    total_docs = F.col("positives") + F.col("negatives")
    metrics = F.struct(
        F.col("threshold").alias("cutoff"),
        reviewed_docs.alias("reviewed"),
        F.col("tp").alias("found"),
        _precision(),
        _safe_divide("tp", "positives").alias("recall"),
    )
    return (
        confusion.withColumn("top_percent", F.explode(F.lit(list(top_percents))))
        .filter(reviewed_docs * 100 >= total_docs * F.col("top_percent"))
        .groupBy("top_percent")
        .agg(F.max(metrics).alias("outcome"))
        .select("top_percent", "outcome.*")
    )


def calibration_curve(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the mean score and fraction of positives in each equal-width score bin."""
    bin_id = F.least(F.floor(F.col("prob") * num_bins), F.lit(num_bins - 1)).cast("int")
    return scored.groupBy(bin_id.alias("band")).agg(
        F.count("*").alias("n_docs"),
        F.sum("label").alias("positives"),
        F.avg("prob").alias("mean_prob"),
        F.avg("label").alias("positive_share"),
    )


def count_prediction_changes(scored: DataFrame) -> DataFrame:
    """Count documents by previous and current prediction, from ``previous_prob`` and ``prob``."""
    return scored.groupBy(
        (F.col("previous_prob") > FORM_THRESHOLD).alias("previous_form"),
        (F.col("prob") > FORM_THRESHOLD).alias("current_form"),
    ).agg(
        F.count("*").alias("n_docs"),
        F.sum("label").alias("positives"),
        F.avg(F.abs(F.col("prob") - F.col("previous_prob"))).alias("mean_abs_change"),
    )
