"""Jobs that convert downloaded files into corpus rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.concurrency import run_concurrently
from doctriage.jobs.score import score_corpus
from doctriage.jobs.steps import JobCheckpoints
from doctriage.model import FormModel
from doctriage.operators import downloads, links
from doctriage.operators.extracts import with_from_page
from doctriage.sources.scratch import checkpoint
from doctriage.sources.tables import publish


def triage_downloads(files: DataFrame, output: str) -> DataFrame:
    """Write ``failed_downloads`` and return every download with its ``verdict``."""
    classified = checkpoint(downloads.classify_downloads(files))
    publish(
        classified.filter(F.col("verdict") != downloads.OK),
        f"{output}/failed_downloads",
    )
    return classified


def extract_pdf_text(files: DataFrame, output: str) -> DataFrame:
    """Write one corpus row per download to ``extracted`` and return those rows."""
    return publish(downloads.extract_text(files), f"{output}/extracted")


def rank_downloads(
    files: DataFrame,
    link_log: DataFrame,
    runs: DataFrame,
    model: FormModel,
    output: str,
) -> DataFrame:
    """Write ``extracted`` and ``pdf_links``, then ``scores`` and the ranked CSV ``results``.

    Returns the scores, each with the page on which its PDF was first seen. An interrupted job does
    not re-read the files once their text is checkpointed, unless they have changed.
    """
    spark = files.sparkSession
    checkpoints = JobCheckpoints(
        spark, output, "rank_downloads", [files, link_log, runs]
    )
    extracted, pdf_links = run_concurrently(
        spark,
        [
            lambda: checkpoints.keep(
                "extracted", lambda: downloads.extract_text(files)
            ),
            lambda: checkpoints.keep(
                "pdf_links", lambda: links.distinct_pdf_links(link_log, runs)
            ),
        ],
    )
    corpus = with_from_page(extracted.drop("from_page"), pdf_links)
    scores = score_corpus(corpus, model, output)
    checkpoints.finish()
    return scores
