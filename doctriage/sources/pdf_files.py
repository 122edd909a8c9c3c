"""Read raw PDF files from storage, such as a site mirrored by a crawler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.functions.sampling import stable_id


def read_pdf_files(spark: SparkSession, location: str, run_id: int = 1) -> DataFrame:
    """Recursively read the non-empty ``.pdf`` files under ``location`` as successful downloads.

    Each file's path is used as its URL and to derive its ID.
    """
    reader = spark.read.options(
        recursiveFileLookup="true", pathGlobFilter="*.[pP][dD][fF]"
    )
    return reader.load(location, "binaryFile").select(
        stable_id("path").alias("download_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.col("path").alias("pdf_url"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias(
            "downloaded_at"
        ),
        F.lit(200).alias("http_status"),
        F.col("content").alias("body"),
    )
