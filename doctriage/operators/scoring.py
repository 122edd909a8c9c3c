"""Document scoring and prediction explanations."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions.binding import evaluate_once
from doctriage.functions.numbers import to_probability, round_score
from doctriage.model import FORM_THRESHOLD, FormModel
from doctriage.operators import features
from doctriage.operators.features import vector_indices, vector_values
from doctriage.operators.joins import lookup_join
from doctriage.operators.partitions import repartition_small_input
from doctriage.sources.scratch import checkpoint


def is_form(prob_col: str = "prob") -> Column:
    """Return whether the score in ``prob_col`` exceeds the form classification threshold."""
    return F.col(prob_col) > FORM_THRESHOLD


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``prediction``: 1.0 for a document classified as a form, otherwise 0.0."""
    return scored.withColumn("prediction", is_form().cast("double"))


def with_log_odds(
    term_counts: DataFrame, model: FormModel, output_col: str = "log_odds"
) -> DataFrame:
    """Add the model's log-odds for each ``counts`` vector."""
    weighted = features.scale_counts(term_counts, model.bucket_weights, "_parts")
    return weighted.withColumn(
        output_col, _array_sum(vector_values("_parts")) + model.intercept
    ).drop("_parts")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def with_probability(
    term_counts: DataFrame, model: FormModel, output_col: str = "prob"
) -> DataFrame:
    """Add the probability that each document is a form, computed from its ``counts`` vector."""
    return with_log_odds(term_counts, model, output_col).withColumn(
        output_col, to_probability(F.col(output_col))
    )


def score(
    documents: DataFrame, model: FormModel, *, flag: str | None = None
) -> DataFrame:
    """Score documents, replacing ``text`` with ``prob``.

    If the model has document frequencies, this is a map-only transformation and supports streaming.
    Otherwise they are first fitted on these documents, so a score depends on its batch.

    If ``flag`` names a boolean column, rows where it is not true are passed through: they do not
    affect any score, and their ``prob`` is null.
    """
    if flag:
        documents = documents.withColumn(
            "text", F.when(F.col(flag), F.col("text")).otherwise("")
        )
    if model.frequencies is None:
        term_counts, frequencies = features.count_terms_and_fit_frequencies(
            documents, model.stop_words, flag=flag
        )
        model = model.with_frequencies(frequencies)
    else:
        term_counts = features.compute_term_counts(documents, model.stop_words)
    scored = with_probability(term_counts, model).drop("counts")
    return (
        scored.withColumn("prob", F.when(F.col(flag), F.col("prob")))
        if flag
        else scored
    )


def score_with_spark_ml(documents: DataFrame, model: Transformer | None) -> DataFrame:
    """Replace ``text`` with ``log_odds``, ``prob`` and ``prediction`` from a logistic pipeline.

    All three are null if ``model`` is ``None``, e.g. after training on an empty dataset.
    """
    passthrough_cols = [name for name in documents.columns if name != "text"]
    if model is None:
        scored = documents.select(
            *passthrough_cols, F.lit(None).cast("double").alias("log_odds")
        )
    else:
        log_odds = vector_to_array("rawPrediction")[1].alias("log_odds")
        scored = model.transform(repartition_small_input(documents)).select(
            *passthrough_cols, log_odds
        )
    return with_prediction(scored.withColumn("prob", to_probability(F.col("log_odds"))))


def score_within_batches(
    documents: DataFrame, model: FormModel, batch_col: str
) -> DataFrame:
    """Replace ``text`` with ``prob`` (using global IDF) and ``batch_prob`` (using per-batch IDF).

    Each batch's IDF weights are a single row, joined at the document level. Buckets are exploded
    only after that join, and are aggregated again before any shuffle.
    """
    with_ids = documents.withColumn("_document", F.monotonically_increasing_id())
    term_counts, frequencies = features.count_terms_and_fit_frequencies(
        with_ids, model.stop_words
    )
    scored = with_probability(term_counts, model.with_frequencies(frequencies))
    passthrough_cols = [name for name in scored.columns if name != "counts"]
    # The join may shuffle these vectors. Small integer counts compress well; weighted ones do not.
    vectors = scored.select(
        *passthrough_cols,
        features.compact_vector_indices("counts").alias("_buckets"),
        vector_values("counts").cast("array<int>").alias("_uses"),
    )
    batch_keys = checkpoint(term_counts.select(batch_col))
    batch_idf = checkpoint(
        features.compute_idf_per_group(term_counts, batch_col, keys_like=batch_keys)
    )
    joined = lookup_join(vectors, batch_idf, [batch_col], "left", keys_like=batch_keys)

    # Using an array function instead of exploding would copy the batch's weights for each document.
    exploded = joined.select(
        "*", F.posexplode_outer("_buckets").alias("_index", "_bucket")
    )
    coefficient = features.to_array_literal(documents.sparkSession, model.coefficients)[
        F.col("_bucket")
    ]
    idf = features.lookup_idf(F.col("idf"), F.col("_bucket"))
    contribution = F.col("_uses")[F.col("_index")] * coefficient * idf
    log_odds = F.coalesce(F.sum(contribution), F.lit(0.0)) + model.intercept
    return (
        exploded.groupBy(*passthrough_cols)
        .agg(to_probability(log_odds).alias("batch_prob"))
        .drop("_document")
    )


def explain_form_predictions(
    documents: DataFrame, model: FormModel, top_n: int = 3
) -> DataFrame:
    """Return each predicted form's ``top_n`` buckets by positive contribution, with their terms."""
    term_counts = features.hash_tokens(features.tokenize(documents, model.stop_words))
    # Checkpoint tokens as one string while fitting frequencies: it is a third of an array's size.
    term_counts = checkpoint(
        term_counts.select(
            "pdf_id",
            "counts",
            F.array_join("tokens", " ").alias("tokens"),
            F.monotonically_increasing_id().alias("document"),
        )
    )
    if model.frequencies is None:
        model = model.with_frequencies(features.fit_frequencies(term_counts))
    forms = with_probability(term_counts, model).filter(is_form())
    forms = features.scale_counts(forms, model.bucket_weights, "parts")

    negated_contributions = F.zip_with(
        vector_values("parts"),
        vector_indices("parts"),
        lambda value, bucket: F.struct(
            (-round_score(value)).alias("loss"), bucket.alias("bucket")
        ),
    )
    top_buckets = F.slice(
        F.sort_array(F.filter(negated_contributions, lambda x: x["loss"] < 0)), 1, top_n
    )
    terms = forms.withColumn("strongest", evaluate_once(top_buckets)).select(
        "document",
        "pdf_id",
        "prob",
        "strongest",
        F.explode(F.array_distinct(F.split("tokens", " "))).alias("term"),
    )
    position = F.array_position(F.col("strongest.bucket"), F.col("bucket")).cast("int")
    return (
        features.with_bucket(terms)
        .withColumn("position", position)
        .filter(F.col("position") > 0)
        .withColumn(
            "contribution", -F.element_at("strongest", F.col("position"))["loss"]
        )
        .groupBy("document", "pdf_id", "prob", "position", "bucket", "contribution")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .drop("document")
    )
