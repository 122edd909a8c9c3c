"""Queries that score the corpus with the saved model and report on the likely forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.functions import text, urls
from doctriage.jobs import score
from doctriage.jobs.collect import find_form_pages
from doctriage.jobs.downloads import rank_downloads
from doctriage.jobs.shards import rank_shards
from doctriage.operators import cleaning, reports, scoring, shards
from doctriage.sources.folder import DataFolder
from doctriage.sources.scratch import checkpoint, resolve_output_dir
from doctriage.sources.tables import publish_csv


def select_scoring_documents(corpus: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the text to score and ``columns``, which may include ``label`` and ``site``."""
    labelled = cleaning.with_label(cleaning.prepare_scoring_documents(corpus))
    return labelled.withColumn("site", urls.site(F.col("pdf_url"))).select(
        *columns, "text"
    )


def score_corpus_documents(data: DataFolder, *columns: str | Column) -> DataFrame:
    """Score the corpus with the current saved model, returning ``columns`` and ``prob``."""
    corpus, model = data.corpus_and_model()
    return scoring.score(select_scoring_documents(corpus, *columns), model)


def score_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every usable PDF and write the results ranked by form probability."""
    corpus, model = DataFolder(spark, data_dir).corpus_and_model()
    return score.score_corpus(corpus, model, resolve_output_dir(spark, output))


def shards_to_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse, merge, clean, score and rank the workers' shard records in one job."""
    data = DataFolder(spark, data_dir)
    parsed = shards.parse_records(data.table("shard_records"))
    return rank_shards(parsed, data.model(), resolve_output_dir(spark, output))


def downloads_to_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the downloaded PDFs, look up their referring pages, then score and rank the PDFs."""
    data = DataFolder(spark, data_dir)
    tables = data.tables("pdf_downloads", "link_log", "crawl_runs")
    return rank_downloads(*tables, data.model(), resolve_output_dir(spark, output))


def crawl_to_form_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the restartable crawl-to-scoring pipeline and return the pages that link to forms."""
    data = DataFolder(spark, data_dir)
    tables = data.tables("crawl_runs", "page_fetches", "pdf_downloads")
    return find_form_pages(*tables, data.model(), resolve_output_dir(spark, output))


def refresh_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert scores for newly extracted PDFs, scoring the full corpus only on the first run."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_dir(spark, output)
    if not score.has_url_scores(spark, output):
        score.store_url_scores(*data.corpus_and_model(), output)
    return score.refresh_scores(data.table("pdf_extracts"), output)


def score_site_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each PDF's score using corpus-wide IDF with its score using per-site IDF."""
    corpus, model = DataFolder(spark, data_dir).corpus_and_model()
    documents = select_scoring_documents(corpus, "pdf_id", "pdf_url", "site")
    scored = scoring.score_within_batches(documents, model, "site")
    site_prob = F.col("batch_prob").alias("site_prob")
    prediction_changed = (
        scoring.is_form("prob") != scoring.is_form("batch_prob")
    ).alias("flipped")
    return scored.select(
        "pdf_id", "pdf_url", "site", "prob", site_prob, prediction_changed
    )


def top_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring PDFs with their labels and text previews."""
    preview = text.truncate_text(F.col("text")).alias("preview")
    scored = score_corpus_documents(
        DataFolder(spark, data_dir), "pdf_id", "pdf_url", preview, "label"
    )
    return reports.top_documents(scored)


def top_forms_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring PDFs for each site."""
    return reports.top_urls_per_site(
        score_corpus_documents(DataFolder(spark, data_dir), "pdf_url")
    )


def pages_with_forms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a CSV of the web pages that link to PDF forms, a sign of a paper-based process."""
    scored = score_corpus_documents(DataFolder(spark, data_dir), "from_page", "pdf_url")
    pages = checkpoint(reports.find_pages_with_forms(scored))
    output_path = f"{resolve_output_dir(spark, output)}/pages_with_forms"
    publish_csv(reports.sort_by_score(pages, "max_prob"), output_path)
    return pages


def paper_only_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank predicted forms that are not fillable by number of referring pages, descending."""
    data = DataFolder(spark, data_dir)
    corpus, link_log = data.tables("pdf_corpus", "link_log")
    return reports.paper_only_forms(
        score_corpus_documents(data, "pdf_url"), corpus, link_log
    )


def forms_by_site_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted forms per site and section to show which offices rely most on paper."""
    scored = score_corpus_documents(
        DataFolder(spark, data_dir), "pdf_url", "from_page", "label"
    )
    return reports.count_forms_by_section(scored)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features and their terms for each predicted form."""
    corpus, model = DataFolder(spark, data_dir).corpus_and_model()
    return scoring.explain_form_predictions(
        select_scoring_documents(corpus, "pdf_id"), model
    )
