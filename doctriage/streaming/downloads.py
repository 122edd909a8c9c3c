"""Streaming text extraction and scoring of downloaded PDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doctriage.model import FormModel
from doctriage.operators import cleaning, downloads, scoring
from doctriage.operators.joins import lookup_join
from doctriage.sources.schemas import CORPUS
from doctriage.sources.stream_tables import AppendTable, KeyedTable
from doctriage.streaming.job import StreamJob

_SCORES_SCHEMA = "pdf_id bigint, pdf_url string, prediction double, prob double"


def extract_downloads(files: DataFrame, model: FormModel, output: str) -> StreamJob:
    """Append each download once to ``corpus``, including failures, and its score to ``scores``.

    Processed IDs are tracked in a separate ``seen`` table, so deduplicating against earlier batches
    does not shuffle file contents. The result has each download with its text and score, if any.
    """
    if model.frequencies is None:
        raise ValueError(
            "scoring a stream needs a model with fixed document frequencies"
        )
    spark = files.sparkSession
    schema = StructType([*CORPUS, files.schema["run_id"]])
    corpus = AppendTable(spark, f"{output}/corpus", schema)
    scores = AppendTable(spark, f"{output}/scores", _SCORES_SCHEMA)
    seen_ids = KeyedTable(spark, f"{output}/seen", "download_id bigint", {})

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = lookup_join(
            batch_df,
            seen_ids.rows_near(batch_df, batch_id - 1),
            ["download_id"],
            "anti",
        )
        extracted_df = corpus.append(
            downloads.extract_text(new_df).select(*schema.names), batch_id
        )
        scored_df = scoring.with_prediction(
            scoring.score(cleaning.prepare_scoring_documents(extracted_df), model)
        )
        scores.append(
            scored_df.select("pdf_id", "pdf_url", "prediction", "prob"), batch_id
        )
        seen_ids.upsert(batch_df, batch_id)

    def read_result() -> DataFrame:
        joined_df = corpus.read().join(scores.read().drop("pdf_url"), "pdf_id", "left")
        download_id = F.col("pdf_id").alias("download_id")
        return joined_df.select(
            download_id, "run_id", "pdf_url", "text", "num_pages", "prediction", "prob"
        )

    sink = files.writeStream.foreachBatch(write_batch)
    return StreamJob(spark, sink, f"{output}/_checkpoints/downloads", read_result)
