"""Collection jobs: build Parquet shards of PDF text from stored fetches and find pages with forms.

Tables written under a job's ``output``:

* ``collected``: one corpus row per PDF, with its run and assigned worker.
* ``shards``: the same rows, partitioned by run and PDF worker.
* ``pages``: discovered pages in visit order; those not ``visited`` are still queued.
* ``failed_urls``: visited pages that were dead or never reached.
* ``failed_pdfs``: PDFs with no extracted text.
* ``reached`` and ``walk``: the link traversal's visited and queued URLs, checkpointed per level.

An interrupted job resumes from the last completed table, unless its input has changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.concurrency import run_concurrently
from doctriage.functions.sampling import stable_id
from doctriage.functions.urls import SKIP_WORDS
from doctriage.jobs.score import corpus_scores
from doctriage.jobs.steps import JobCheckpoints
from doctriage.model import FormModel
from doctriage.operators import anchors, links, queues, reach, reports
from doctriage.operators.downloads import with_last_download
from doctriage.operators.extracts import with_last_attempt
from doctriage.operators.joins import lookup_join
from doctriage.operators.shards import with_shard_name
from doctriage.operators.walk import traverse_links
from doctriage.sources.schemas import CORPUS
from doctriage.sources.shard_files import (
    SHARD_PARTITION_COLUMNS,
    repartition_by_shard,
    read_shards,
    write_shards,
)


def collect_corpus(
    runs: DataFrame,
    fetches: DataFrame,
    extracts: DataFrame,
    output: str,
    skip_words: Sequence[str] = SKIP_WORDS,
) -> DataFrame:
    """Traverse each site within its budgets and return ``collected``, with ``extracts`` text."""
    checkpoints = JobCheckpoints(
        runs.sparkSession, output, "collect", [runs, fetches, extracts, *skip_words]
    )
    with_text = partial(with_last_attempt, extracts=extracts)
    collected = _collect(checkpoints, runs, fetches, with_text, skip_words)
    checkpoints.finish()
    return collected


def collect_from_downloads(
    runs: DataFrame,
    fetches: DataFrame,
    downloads: DataFrame,
    output: str,
    skip_words: Sequence[str] = SKIP_WORDS,
) -> DataFrame:
    """Like ``collect_corpus``, but extract each discovered PDF's text from its latest download."""
    checkpoints = JobCheckpoints(
        runs.sparkSession, output, "collect", [runs, fetches, downloads, *skip_words]
    )
    with_text = partial(with_last_download, downloads=downloads)
    collected = _collect(checkpoints, runs, fetches, with_text, skip_words)
    checkpoints.finish()
    return collected


def find_form_pages(
    runs: DataFrame,
    fetches: DataFrame,
    downloads: DataFrame,
    model: FormModel,
    output: str,
) -> DataFrame:
    """Collect from downloads, merge the shards into a ``corpus`` and write its ``scores``.

    The ranked PDFs and the pages that link to forms are published as the CSV reports ``results``
    and ``pages_with_forms``. Returns every scored PDF with a ``forms_on_page`` count.
    """
    spark = runs.sparkSession
    checkpoints = JobCheckpoints(
        spark, output, "form_pages", [runs, fetches, downloads, model.digest()]
    )
    _collect(
        checkpoints,
        runs,
        fetches,
        partial(with_last_download, downloads=downloads),
        SKIP_WORDS,
    )
    corpus = checkpoints.keep(
        "corpus", lambda: read_shards(checkpoints.table("shards")).select(*CORPUS.names)
    )
    scores = checkpoints.keep("scores", lambda: corpus_scores(corpus, model))
    pages = checkpoints.keep(
        "form_pages", lambda: reports.find_pages_with_forms(scores)
    )
    csv_reports = {
        "results": reports.build_result_list(scores),
        "pages_with_forms": reports.sort_by_score(pages, "max_prob"),
    }
    run_concurrently(
        spark,
        [
            partial(checkpoints.table(name).store_csv, df)
            for name, df in csv_reports.items()
        ],
    )
    checkpoints.finish()
    form_counts = pages.select("from_page", F.col("n_forms").alias("forms_on_page"))
    return lookup_join(scores, form_counts, ["from_page"], "left").fillna(
        0, ["forms_on_page"]
    )


def _collect(
    checkpoints: JobCheckpoints,
    runs: DataFrame,
    fetches: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    skip_words: Sequence[str],
) -> DataFrame:
    def traverse_sites() -> DataFrame:
        crawlable_links = links.filter_crawlable_links(
            anchors.extract_page_links(fetches), runs, skip_words, keys_like=fetches
        )
        return traverse_links(
            runs,
            crawlable_links,
            page_budget=queues.page_budget(),
            keep=checkpoints.keep,
        )

    reached = checkpoints.keep("reached", traverse_sites)
    pages = checkpoints.keep("pages", lambda: reach.with_visit_order(reached, runs))

    def build_corpus_rows() -> DataFrame:
        pdfs = with_shard_name(
            reach.select_pdfs_within_budget(reached, pages, runs), runs
        )
        return with_text(pdfs).withColumn("pdf_id", stable_id("run_id", "pdf_url"))

    def write_pdf_tables() -> DataFrame:
        collected = checkpoints.keep("collected", build_corpus_rows)
        shards = repartition_by_shard(collected, "queue_position").select(
            *SHARD_PARTITION_COLUMNS, *CORPUS.names
        )
        checkpoints.run(
            ["shards"], lambda: write_shards(shards, checkpoints.table("shards"))
        )
        failed_pdfs = collected.filter(F.isnull("text"))
        failed_pdfs = failed_pdfs.select("run_id", "pdf_url", "from_page", "status")
        checkpoints.store("failed_pdfs", lambda: failed_pdfs)
        return collected

    def write_failed_urls() -> None:
        checkpoints.store(
            "failed_urls", lambda: reach.find_failed_visits(pages, fetches)
        )

    collected, _ = run_concurrently(
        checkpoints.spark, [write_pdf_tables, write_failed_urls]
    )
    return collected
