"""Classifier training and evaluation on held-out documents."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.concurrency import run_concurrently
from doctriage.functions import sampling
from doctriage.functions.numbers import log_loss, to_probability
from doctriage.model import DocumentFrequencies, FormModel
from doctriage.operators import evaluation, features, scoring
from doctriage.operators.joins import lookup_join
from doctriage.operators.ordering import with_row_number
from doctriage.sources.scratch import checkpoint

REG_PARAM_GRID = (0.1, 0.3, 1.0, 3.0)
FOLDS = 3

# Each iteration is a Spark job; below this many rows, task startup overhead exceeds the run time.
_MIN_ROWS_PER_TASK = 2_500

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Logistic regression hyperparameters.

    ``reg_param`` is the regularisation strength on the standardised coefficients, and
    ``elastic_net`` is the L1 ratio (0 for L2, 1 for L1). With ``balanced``, each class gets half of
    the total weight.
    """

    reg_param: float = 0.3
    elastic_net: float = 0.0
    max_iter: int = 20
    balanced: bool = False


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Training rows (``label`` and ``counts``) with their stop words and document frequencies."""

    rows: DataFrame
    stop_words: tuple[str, ...]
    frequencies: DocumentFrequencies

    @classmethod
    def from_documents(
        cls,
        documents: DataFrame,
        stop_words: Sequence[str],
        frequency_filter: Column | None = None,
    ) -> TrainingSet:
        """Build a training set in a single pass over the document text.

        Document frequencies are fitted on the rows matching ``frequency_filter`` (default: all).
        """
        term_counts = checkpoint(features.compute_term_counts(documents, stop_words))
        frequency_rows = (
            term_counts
            if frequency_filter is None
            else term_counts.filter(frequency_filter)
        )
        return cls(
            term_counts, tuple(stop_words), features.fit_frequencies(frequency_rows)
        )

    @classmethod
    def from_features(
        cls, feature_table: DataFrame, stop_words: Sequence[str]
    ) -> TrainingSet:
        """Build a training set from a stored feature table, without rereading the text."""
        term_counts = feature_table.drop("features")
        return cls(
            term_counts, tuple(stop_words), features.fit_frequencies(term_counts)
        )

    def where(self, condition: Column) -> TrainingSet:
        """Return a copy filtered by ``condition``, with the document frequencies unchanged."""
        return replace(self, rows=self.rows.filter(condition))


def in_training_split() -> Column:
    """Return whether ``cleaning.with_split`` assigned a document to the training split."""
    return F.col("split") == sampling.TRAIN


def fit(data: TrainingSet, settings: Settings = DEFAULT_SETTINGS) -> FormModel | None:
    """Fit a logistic regression on TF-IDF features, or return ``None`` if ``data`` is empty."""
    return _fit_examples(_prepare_examples(data), data, settings)


def _fit_examples(
    examples: DataFrame | None, data: TrainingSet, settings: Settings
) -> FormModel | None:
    if examples is None:
        return None
    fitted = _fit_regression(examples, settings)
    return FormModel(
        intercept=fitted.intercept,
        coefficients=fitted.coefficients.toArray(),
        stop_words=data.stop_words,
        frequencies=data.frequencies,
        parameters=asdict(settings),
    )


def fit_spark_ml(
    documents: DataFrame,
    stop_words: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> PipelineModel | None:
    """Fit the same model as ``fit`` using only built-in Spark ML stages.

    It takes a non-null ``text`` column and works from any Spark language API without this package.
    """
    term_counts = checkpoint(
        features.compute_term_counts(documents.select("label", "text"), stop_words)
    )
    if term_counts.isEmpty():
        return None
    *stages, idf = features.build_spark_ml_stages(term_counts, stop_words)
    frequencies = DocumentFrequencies(idf.numDocs, np.array(idf.docFreq))
    examples = _prepare_examples(
        TrainingSet(term_counts, tuple(stop_words), frequencies)
    )
    return PipelineModel([*stages, idf, _fit_regression(examples, settings)])


def _prepare_examples(data: TrainingSet) -> DataFrame | None:
    """Return ``label`` and TF-IDF ``features`` for training, or ``None`` if there are no rows."""
    if data.rows.isEmpty():
        return None
    num_partitions = data.frequencies.documents // _MIN_ROWS_PER_TASK + 1
    examples = features.scale_counts(data.rows, data.frequencies.idf, "features")
    return examples.select("label", "features").coalesce(num_partitions)


def _fit_regression(examples: DataFrame, settings: Settings) -> LogisticRegressionModel:
    _log.info("fitting a model with %s", settings)
    regression = LogisticRegression(
        family="binomial",
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net,
        maxIter=settings.max_iter,
    )
    if settings.balanced:
        examples = examples.withColumn("weight", _class_weight(examples))
        regression.setWeightCol("weight")
    return regression.fit(examples)


def _class_weight(examples: DataFrame) -> Column:
    """Return the per-row weight that gives each class half of the total weight."""
    total, positives = examples.agg(F.count("*"), F.sum("label")).first()
    return (
        total
        / 2
        / F.when(F.col("label") == 1, max(positives, 1)).otherwise(
            max(total - positives, 1)
        )
    )


def apply(
    df: DataFrame, model: FormModel | None, output_col: str = "prob"
) -> DataFrame:
    """Add the probability predicted by a model from ``fit``, or null if ``model`` is ``None``."""
    if model is None:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    return scoring.with_probability(df, model, output_col)


def build_coefficient_table(spark: SparkSession, model: FormModel | None) -> DataFrame:
    """Return the coefficient of each bucket, with the intercept as bucket -1.

    The table is empty unless the model was trained on both classes.
    """
    if model is None or not model.saw_both_classes:
        return spark.createDataFrame([], "bucket int, coefficient double")
    intercept = spark.range(1, numPartitions=1).select(
        F.lit(-1), F.lit(model.intercept)
    )
    return features.vectors_to_bucket_table(
        spark, coefficient=model.coefficients
    ).union(intercept)


def compute_split_metrics(df: DataFrame, model: FormModel | None) -> DataFrame:
    """Compute the size, AUC and mean log loss of each ``split``.

    AUC and log loss are null unless the training data and the split each contain both classes.
    """
    count_exprs = [F.count("*").alias("n_docs"), F.sum("label").alias("positives")]
    if model is None or not model.saw_both_classes:
        null_metric = F.lit(None).cast("double")
        return df.groupBy("split").agg(
            *count_exprs, null_metric.alias("auc"), null_metric.alias("log_loss")
        )

    scored = checkpoint(
        scoring.with_log_odds(df, model).select("split", "label", "log_odds")
    )
    scored = scored.withColumn("prob", to_probability(F.col("log_odds")))
    mean_loss = F.avg(log_loss(F.col("log_odds"), F.col("label")))
    loss_by_split = scored.groupBy("split").agg(
        *count_exprs, mean_loss.alias("log_loss")
    )
    confusion = evaluation.confusion_by_threshold(scored, ["split"])
    auc_by_split = evaluation.area_under_roc(confusion, ["split"]).select(
        "split", "auc"
    )
    return loss_by_split.join(auc_by_split, "split").select(
        "split",
        "n_docs",
        "positives",
        "auc",
        F.when(F.col("auc").isNotNull(), F.col("log_loss")).alias("log_loss"),
    )


def compute_out_of_fold_scores(
    data: TrainingSet,
    reg_params: Sequence[float] = (DEFAULT_SETTINGS.reg_param,),
    num_folds: int = FOLDS,
) -> DataFrame:
    """Compute ``prob`` per document and ``reg_param`` with a model trained on the other folds."""
    models = _fit_fold_models(data, reg_params, num_folds)

    def score_fold(fold: int) -> DataFrame:
        held_out = data.rows.filter(F.col("fold") == fold)
        scores = []
        for index, reg_param in enumerate(reg_params):
            held_out = apply(held_out, models[fold, reg_param], f"_prob{index}")
            scores += [F.lit(float(reg_param)), F.col(f"_prob{index}")]
        prob_by_reg_param = F.explode(F.create_map(*scores)).alias("reg_param", "prob")
        return held_out.select(*data.rows.columns, prob_by_reg_param).drop("counts")

    return reduce(DataFrame.unionByName, map(score_fold, range(num_folds)))


def _fit_fold_models(
    data: TrainingSet, reg_params: Sequence[float], num_folds: int
) -> dict[tuple[int, float], FormModel | None]:
    """Fit a model per fold and ``reg_param``. Fits for the same fold share cached TF-IDF rows."""
    examples = [
        _prepare_examples(data.where(F.col("fold") != fold))
        for fold in range(num_folds)
    ]
    fit_tasks = {
        (fold, reg_param): partial(_fit_examples, df, data, Settings(reg_param))
        for fold, df in enumerate(examples)
        for reg_param in reg_params
    }
    cached = [df.persist() for df in examples if df is not None and len(reg_params) > 1]
    try:
        return dict(
            zip(fit_tasks, run_concurrently(data.rows.sparkSession, fit_tasks.values()))
        )
    finally:
        for df in cached:
            df.unpersist()


def cross_validate(
    data: TrainingSet,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Compute the mean held-out AUC for each ``reg_param``.

    ``is_best`` marks the highest AUC, with ties broken by stronger regularisation.
    """
    scored = compute_out_of_fold_scores(data, reg_params, num_folds)
    group_cols = ["reg_param", "fold"]
    confusion = evaluation.confusion_by_threshold(scored, group_cols)
    # Round so that the floating-point summation order across folds cannot break a tie.
    mean_aucs = [
        F.struct(
            F.round(F.avg(F.when(F.col("reg_param") == value, F.col("auc"))), 12).alias(
                "mean_auc"
            ),
            F.lit(float(value)).alias("reg_param"),
        )
        for value in reg_params
    ]
    results = evaluation.area_under_roc(confusion, group_cols).agg(
        F.array(*mean_aucs).alias("results")
    )
    is_best = F.col("mean_auc").isNotNull() & (
        F.col("reg_param") == F.col("best.reg_param")
    )
    return results.select(
        F.inline("results"), F.array_max("results").alias("best")
    ).select("reg_param", "mean_auc", is_best.alias("is_best"))


def with_group_folds(
    df: DataFrame, group_col: str, num_folds: int = FOLDS
) -> DataFrame:
    """Add ``fold``, assigning whole groups round-robin in descending order of size."""
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias("size"))
    ranked = with_row_number(group_sizes, "turn", [F.desc("size"), group_col])
    fold = ((F.col("turn") - 1) % num_folds).cast("int").alias("fold")
    return checkpoint(
        lookup_join(df, checkpoint(ranked.select(group_col, fold)), [group_col])
    )
