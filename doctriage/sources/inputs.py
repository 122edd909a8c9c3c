"""Readers that validate input tables against their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from doctriage.sources import files, schemas
from doctriage.sources.stream_tables import read_stream_table
from doctriage.sources.tables import Table

# Stop words are embedded in the query plan, so larger tables are rejected.
MAX_STOP_WORDS = 100_000

# A backlog is processed in micro-batches of at most this many bytes per core.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# By default, Spark ignores late-arriving files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Read a published table, a streaming output table, or a Parquet file or directory."""
    if files.is_file(spark, location):
        return spark.read.parquet(location)
    table = Table(spark, location)
    if current_version := table.current():
        return table.read_folder(current_version.folder)
    stream_table_df = read_stream_table(spark, table.location)
    return spark.read.parquet(location) if stream_table_df is None else stream_table_df


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table's declared columns, dropping any others, such as a positional index.

    Spark would fill a declared column with nulls if the files lack it, so the stored schema is
    validated first, and a missing column or type mismatch fails the read.
    """
    df = read_dataset(spark, location)
    schemas.require_columns(df.schema, schema, location)
    return df.select(*schema.names)


def read_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Read the seven corpus columns used for training and scoring."""
    return read_table(spark, location, schemas.CORPUS)


def read_stream(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream.

    Existing files are validated as in ``read_table``, so a missing column or type mismatch fails
    at startup.
    """
    try:
        schemas.require_columns(spark.read.parquet(location).schema, schema, location)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if files.is_file(spark, location):
        # The file source only accepts directories and globs; braces turn the file name into a glob.
        parent_dir, slash, file_name = location.rpartition("/")
        location = f"{parent_dir}{slash}{{{file_name}}}"
    return file_stream_reader(spark).schema(schema).parquet(location)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age and sizes batches to the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def read_stop_words(spark: SparkSession, location: str | None) -> tuple[str, ...]:
    """Return the lowercased stop words at ``location``, or Spark's English list if it is ``None``.

    The source is a table with a ``word`` column. A single file without a ``.parquet`` extension is
    read as text instead, one word per line.
    """
    if location is None:
        return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
    if not location.endswith(".parquet") and files.is_file(spark, location):
        words_df = spark.read.text(location).select(F.trim("value"))
    else:
        words_df = read_table(spark, location, schemas.STOP_WORDS)
    rows = words_df.take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{location} holds more than {MAX_STOP_WORDS} stop words")
    return tuple(sorted({word.lower() for (word,) in rows if word}))
