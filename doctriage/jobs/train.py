"""Jobs that train the form classifier."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.concurrency import run_concurrently
from doctriage.functions.sampling import SEED
from doctriage.model import FormModel
from doctriage.operators import (
    cleaning,
    evaluation,
    features,
    profiling,
    reports,
    scoring,
    training,
)
from doctriage.operators.training import (
    DEFAULT_SETTINGS,
    Settings,
    TrainingSet,
    in_training_split,
)
from doctriage.sources import spark_ml
from doctriage.sources.models import save_model
from doctriage.sources.scratch import checkpoint
from doctriage.sources.tables import publish, publish_csv

_FUNNEL_OBSERVATION = "cleaning_funnel"


def train_classifier(
    corpus: DataFrame,
    stop_words: Sequence[str],
    model_location: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    seed: int = SEED,
) -> DataFrame:
    """Fit on 70% of the documents, write evaluation reports and save the model.

    Returns the ``scores`` table for all documents. The CSV reports under ``output`` are ``counts``
    (the cleaning funnel), ``auc``, ``roc``, ``pr`` and ``f_measure`` (on the training split),
    ``coefficients`` (ascending) and ``test_results`` (held-out rows, highest score first). If there
    are no training documents, no model is saved and all scores are null.
    """
    spark = corpus.sparkSession
    observed_corpus = corpus.observe(
        _FUNNEL_OBSERVATION, *profiling.funnel_aggregates()
    )
    documents = cleaning.with_split(
        cleaning.prepare_training_documents(observed_corpus), seed
    )
    term_counts = features.compute_term_counts(documents, stop_words)
    dataset = TrainingSet.from_features(checkpoint(term_counts), stop_words)
    model = training.fit(dataset.where(in_training_split()), settings)
    scored = scoring.with_prediction(training.apply(dataset.rows, model).drop("counts"))
    scores = publish(scored, f"{output}/scores")

    confusion = checkpoint(
        evaluation.confusion_by_threshold(scores.filter(in_training_split()))
    )
    coefficients = training.build_coefficient_table(spark, model).filter("bucket >= 0")
    if dataset.frequencies.documents:
        funnel_counts = _get_funnel_metrics(term_counts)
    else:
        # Spark drops an observation when it prunes a plan branch that produced no rows.
        funnel_counts = profiling.compute_cleaning_funnel(corpus)
    csv_reports = {
        "counts": funnel_counts,
        "test_results": reports.build_result_list(scores.filter(~in_training_split())),
        "auc": evaluation.area_under_roc(confusion),
        "roc": evaluation.roc_curve(confusion).orderBy("point"),
        "pr": evaluation.pr_curve(confusion).orderBy("point"),
        "f_measure": evaluation.f_measure_curve(confusion).orderBy("threshold"),
        "coefficients": coefficients.orderBy("coefficient", "bucket"),
    }
    write_tasks = [
        partial(publish_csv, df, f"{output}/{name}") for name, df in csv_reports.items()
    ]
    if model is not None:
        write_tasks.append(partial(save_model, spark, model, model_location))
    run_concurrently(spark, write_tasks)
    return scores


def train_final_model(
    corpus: DataFrame,
    stop_words: Sequence[str],
    model_location: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> FormModel | None:
    """Fit on all documents and save the model; return ``None`` if there are no documents."""
    documents = cleaning.prepare_training_documents(corpus).select("label", "text")
    model = training.fit(TrainingSet.from_documents(documents, stop_words), settings)
    if model is not None:
        save_model(corpus.sparkSession, model, model_location)
    return model


def export_model(
    corpus: DataFrame,
    stop_words: Sequence[str],
    model_location: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> str | None:
    """Like ``train_final_model``, but save a Spark ML ``PipelineModel`` and return its path."""
    model = training.fit_spark_ml(
        cleaning.prepare_training_documents(corpus), stop_words, settings
    )
    return model and spark_ml.save(corpus.sparkSession, model, model_location)


def _get_funnel_metrics(executed_df: DataFrame) -> DataFrame:
    """Return the cleaning funnel metrics observed while computing ``executed_df``.

    An ``Observation`` would also provide them, but in Spark 4.1 it makes the session
    non-serialisable, which breaks ``transform`` for any logistic regression fitted in that session.
    """
    metrics = (
        executed_df._jdf.queryExecution().observedMetrics().apply(_FUNNEL_OBSERVATION)
    )
    counts = json.loads(metrics.json())
    columns = (F.lit(count).cast("long").alias(name) for name, count in counts.items())
    return executed_df.sparkSession.range(1, numPartitions=1).select(*columns)
