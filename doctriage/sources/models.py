"""Saving and loading models."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from doctriage.concurrency import run_concurrently
from doctriage.model import DocumentFrequencies, FormModel
from doctriage.sources import schemas, spark_ml
from doctriage.sources.inputs import read_dataset, read_stop_words
from doctriage.sources.tables import publish

CURRENT_MODEL_NAME = "current"

_FULL_MODEL_SCHEMA = (
    "model_name string, saved_at timestamp_ntz, intercept double, coefficients array<double>, "
    "stop_words array<string>, documents bigint, doc_freq array<bigint>, parameters string"
)


def save_model(
    spark: SparkSession, model: FormModel, location: str, name: str = CURRENT_MODEL_NAME
) -> None:
    """Save everything needed for scoring as one row, overwriting any model at ``location``."""
    frequencies = model.frequencies
    row = {
        "model_name": name,
        "saved_at": datetime.now(timezone.utc).replace(tzinfo=None),
        "intercept": model.intercept,
        "coefficients": model.coefficients.tolist(),
        "stop_words": list(model.stop_words),
        "documents": frequencies.documents if frequencies else None,
        "doc_freq": frequencies.doc_freq.tolist() if frequencies else None,
        "parameters": json.dumps(dict(model.parameters)),
    }
    publish(
        spark.createDataFrame(pa.Table.from_pylist([row]), _FULL_MODEL_SCHEMA), location
    )


def load_model(
    spark: SparkSession,
    location: str,
    name: str = CURRENT_MODEL_NAME,
    stop_words_location: str | None = None,
) -> FormModel:
    """Load a model, rejecting it unless it has coefficients for exactly 10,000 hash buckets.

    ``location`` may contain the output of ``save_model``, a Spark ML ``PipelineModel``, a Spark ML
    ``LogisticRegressionModel``, or a table of named intercepts and coefficients. The last two do not
    include stop words, so these are read from ``stop_words_location`` or default to Spark's English
    list.
    """
    read_model = partial(_read_model_fields, spark, location, name)
    read_words = partial(read_stop_words, spark, stop_words_location)
    fields, fallback_stop_words = run_concurrently(spark, [read_model, read_words])
    saved_stop_words = fields.get("stop_words")
    doc_freq = fields.get("doc_freq")
    return FormModel(
        intercept=fields["intercept"],
        coefficients=np.array(fields["coefficients"], dtype=float),
        stop_words=(
            fallback_stop_words if saved_stop_words is None else tuple(saved_stop_words)
        ),
        frequencies=doc_freq
        and DocumentFrequencies(fields["documents"], np.array(doc_freq)),
        parameters=json.loads(fields.get("parameters", "{}")),
    )


def _read_model_fields(spark: SparkSession, location: str, name: str) -> dict:
    if model_dir := spark_ml.find_model_path(spark, location):
        return spark_ml.load_model_fields(spark, model_dir)
    models = read_dataset(spark, location)
    schemas.require_columns(models.schema, schemas.SAVED_MODELS, location)
    rows = models.filter(F.col("model_name") == name).take(2)
    if len(rows) != 1:
        raise LookupError(f"{location} must hold exactly one model named {name!r}")
    return rows[0].asDict()
