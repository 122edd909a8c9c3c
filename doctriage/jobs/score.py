"""Jobs that score a corpus and incrementally refresh stored scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.concurrency import run_concurrently
from doctriage.model import FormModel
from doctriage.operators import cleaning, features, reports, scoring
from doctriage.operators.extracts import ATTEMPT_ORDER, get_latest_texts
from doctriage.sources.models import load_model, save_model
from doctriage.sources.schemas import CORPUS
from doctriage.sources.shard_files import read_parquet_shards
from doctriage.sources.tables import Table, publish, publish_csv


def corpus_scores(
    corpus: DataFrame, model: FormModel, *, refit_idf: bool = True
) -> DataFrame:
    """Return the score of every usable PDF.

    Document frequencies are fitted on this corpus. If ``refit_idf`` is false and the model has its
    own frequencies, those are used instead, so a score does not depend on the other documents.
    """
    if refit_idf:
        model = model.with_frequencies(None)
    scored = scoring.with_prediction(
        scoring.score(cleaning.prepare_scoring_documents(corpus), model)
    )
    return scored.select("pdf_id", *reports.RESULT_COLUMNS)


def score_corpus(
    corpus: DataFrame, model: FormModel, output: str, *, refit_idf: bool = True
) -> DataFrame:
    """Write ``corpus_scores`` to ``scores`` and the ranked CSV ``results``; return the scores."""
    scores = publish(
        corpus_scores(corpus, model, refit_idf=refit_idf), f"{output}/scores"
    )
    publish_csv(reports.build_result_list(scores), f"{output}/results")
    return scores


def import_and_score(
    spark: SparkSession,
    locations: Sequence[str],
    model: FormModel,
    output: str,
    *,
    convert_types: bool = False,
) -> DataFrame:
    """Merge another tool's Parquet shards into a ``corpus`` and write the ranked CSV ``results``.

    Returns the ``scores`` table: every imported row without its text, with a null score if the text
    is too short. Column type mismatches are rejected unless ``convert_types`` is set.
    """
    shards = read_parquet_shards(spark, locations, convert_types=convert_types)
    corpus = publish(shards.select(*CORPUS.names), f"{output}/corpus")
    flagged = cleaning.prepare_scoring_documents(corpus, flag="is_document")
    scored = scoring.score(flagged, model.with_frequencies(None), flag="is_document")
    predictions = scoring.with_prediction(scored).select(
        "pdf_id", *reports.RESULT_COLUMNS
    )
    scores = publish(predictions, f"{output}/scores")
    publish_csv(
        reports.build_result_list(scores.dropna(subset="prob")), f"{output}/results"
    )
    return scores


def get_or_create_pinned_model(
    corpus: DataFrame, model: FormModel, location: str
) -> FormModel:
    """Load the model at ``location``, or save one with this corpus's document frequencies."""
    spark = corpus.sparkSession
    if Table(spark, location).current():
        return load_model(spark, location)
    texts = cleaning.prepare_scoring_documents(corpus).select("text")
    term_counts = features.compute_term_counts(texts, model.stop_words)
    pinned_model = model.with_frequencies(features.fit_frequencies(term_counts))
    save_model(spark, pinned_model, location)
    return pinned_model


def store_url_scores(corpus: DataFrame, model: FormModel, output: str) -> None:
    """Write ``url_scores`` and save the ``model`` with the corpus's document frequencies."""
    spark = corpus.sparkSession
    documents = cleaning.prepare_scoring_documents(corpus).select("pdf_url", "text")
    term_counts, frequencies = features.count_terms_and_fit_frequencies(
        documents, model.stop_words
    )
    model = model.with_frequencies(frequencies)
    null_attempt = F.lit(None).cast(
        "struct<scraped_at: timestamp_ntz, extract_id: bigint>"
    )
    scores = reports.max_score_per_url(
        scoring.with_probability(term_counts, model)
    ).select(
        "pdf_url",
        F.col("prob").alias("old_prob"),
        "prob",
        null_attempt.alias("attempt"),
    )
    run_concurrently(
        spark,
        [
            lambda: save_model(spark, model, f"{output}/model"),
            lambda: publish(scores, f"{output}/url_scores"),
        ],
    )


def has_url_scores(spark: SparkSession, output: str) -> bool:
    """Return whether ``store_url_scores`` has completed for ``output``."""
    return all(
        Table(spark, f"{output}/{name}").current() for name in ("model", "url_scores")
    )


def refresh_scores(extracts: DataFrame, output: str) -> DataFrame:
    """Upsert scores for new texts into the table ``store_url_scores`` wrote under ``output``.

    Each stored score records its extraction attempt and only later attempts are scored, so
    duplicate or out-of-order deliveries have no effect. Returns every URL with its original corpus
    score (``old_prob``), its current score and a ``status``.
    """
    spark = extracts.sparkSession
    table = Table(spark, f"{output}/url_scores")
    stored_scores = table.read()

    attempt = F.col("attempt")
    new_attempt = F.col("new_attempt")
    new_texts = (
        get_latest_texts(cleaning.prepare_scoring_documents(extracts))
        .select("pdf_url", "text", F.struct(*ATTEMPT_ORDER).alias("new_attempt"))
        .join(
            stored_scores.filter(attempt.isNotNull()).select("pdf_url", "attempt"),
            "pdf_url",
            "left",
        )
        .filter(attempt.isNull() | (new_attempt > attempt))
        .drop("attempt")
    )
    new_scores = scoring.score(new_texts, load_model(spark, f"{output}/model"))
    merged = stored_scores.join(
        new_scores.withColumnRenamed("prob", "new_prob"), "pdf_url", "full"
    ).select(
        "pdf_url",
        "old_prob",
        F.coalesce("new_prob", "prob").alias("prob"),
        F.coalesce(new_attempt, attempt).alias("attempt"),
    )
    status = (
        F.when(attempt.isNull(), "kept")
        .when(F.col("old_prob").isNull(), "new")
        .otherwise("rescored")
    )
    return table.publish(merged).select(
        "pdf_url", "old_prob", "prob", status.alias("status")
    )
