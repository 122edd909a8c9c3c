"""Access to a crawl's input tables, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doctriage.concurrency import run_concurrently
from doctriage.model import FormModel
from doctriage.sources import inputs, schemas
from doctriage.sources.models import CURRENT_MODEL_NAME, load_model

TABLE_SCHEMAS = {
    "crawl_runs": schemas.CRAWL_RUNS,
    "page_fetches": schemas.PAGE_FETCHES,
    "link_log": schemas.LINK_LOG,
    "visit_queue": schemas.VISIT_QUEUE,
    "pdf_downloads": schemas.PDF_DOWNLOADS,
    "pdf_archive": schemas.PDF_DOWNLOADS,
    "pdf_extracts": schemas.PDF_EXTRACTS,
    "shard_records": schemas.SHARD_RECORDS,
    "pdf_corpus": schemas.CORPUS,
    "stop_words": schemas.STOP_WORDS,
    "saved_models": schemas.SAVED_MODELS,
}


class DataFolder:
    """Reads the tables under one location by name."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.location}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table's current contents, validated against its declared schema."""
        return inputs.read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, validating their schemas concurrently."""
        return run_concurrently(
            self.spark, [partial(self.table, name) for name in names]
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        return inputs.read_stream(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stop_words(self) -> tuple[str, ...]:
        """Return this directory's stop words in lowercase."""
        return inputs.read_stop_words(self.spark, self.path("stop_words"))

    def model(self, name: str = CURRENT_MODEL_NAME) -> FormModel:
        """Load a model from ``saved_models`` with this directory's stop words."""
        return load_model(
            self.spark, self.path("saved_models"), name, self.path("stop_words")
        )

    def corpus_and_stop_words(self) -> tuple[DataFrame, tuple[str, ...]]:
        """Load the corpus and stop words concurrently for training."""
        return tuple(
            run_concurrently(
                self.spark, [partial(self.table, "pdf_corpus"), self.stop_words]
            )
        )

    def corpus_and_model(self) -> tuple[DataFrame, FormModel]:
        """Load the corpus and model concurrently for scoring."""
        return tuple(
            run_concurrently(
                self.spark, [partial(self.table, "pdf_corpus"), self.model]
            )
        )
