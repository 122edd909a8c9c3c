"""Read and write the backtick-delimited files of PDF workers, one or more per run and worker.

This module only splits files into records. ``operators.shards.parse_records`` validates them, as it
does records from any other source.
"""

from __future__ import annotations

import itertools
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from doctriage.functions.records import SEPARATOR
from doctriage.operators.joins import lookup_join
from doctriage.session import get_shuffle_partitions
from doctriage.sources.inputs import file_stream_reader
from doctriage.sources.schemas import CORPUS
from doctriage.sources.tables import Table

# Record numbers are offset by this amount for each successive file in a shard.
RECORDS_PER_FILE = 2**32

_BATCH_CHARACTERS = 4 * 1024 * 1024

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^{SEPARATOR}]*+)'
_UNCLOSED_QUOTE_PATTERN = re.compile(
    f'(?:{_FIELD_PATTERN}{SEPARATOR})*+"{_QUOTED_CONTENT_PATTERN}'
)
_COMPLETE_RECORD_PATTERN = re.compile(
    f"(?:{_FIELD_PATTERN}{SEPARATOR}){{{len(CORPUS) - 1}}}{_FIELD_PATTERN}\r?"
)
_RECORD_START_PATTERN = re.compile(
    f'"?-?[0-9]+"?{SEPARATOR}{_UNCLOSED_QUOTE_PATTERN.pattern}|{_COMPLETE_RECORD_PATTERN.pattern}'
)


def write_worker_files(df: DataFrame, location: str) -> str:
    """Write corpus rows partitioned by ``run_id`` and ``worker`` and return the root directory.

    Rows in a shard that share a ``pdf_id`` are duplicates or fill each other's nulls, so they are
    merged into one record. Range partitioning keeps a small shard together and spreads a large one
    across tasks.
    """
    spark = df.sparkSession
    key_cols = ["run_id", "worker", "pdf_id"]
    agg_exprs = (
        F.max(name).alias(name) for name in CORPUS.names if name not in key_cols
    )
    records = (
        df.repartitionByRange(get_shuffle_partitions(spark), *key_cols)
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )
    return Table(spark, location).store_csv(
        records, separator=SEPARATOR, partition_by=key_cols[:2]
    )


def read_worker_files(spark: SparkSession, location: str, run_id: int = 1) -> DataFrame:
    """Read worker files as rows of ``run_id``, ``worker``, ``record_no`` and ``raw_record``.

    The run and worker are parsed from ``run_id=<n>`` and ``worker=<n>`` partition directories. If
    these are absent, the run defaults to ``run_id`` and the worker to the file name's numeric
    suffix, as in ``scrape2.csv``. Each file starts with a header, which is record 0.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    keyed_files = _with_shard_key(
        listing.select(F.col("_metadata.file_path").alias("file")), run_id
    )
    file_index = (
        F.row_number().over(Window.partitionBy("run_id", "worker").orderBy("file")) - 1
    )
    offsets = keyed_files.select(
        "file", (file_index * RECORDS_PER_FILE).alias("offset")
    )
    records = framed_records(_read_lines(spark.read, location), run_id)
    with_offsets = lookup_join(records, offsets, ["file"], keys_like=offsets)
    record_no = F.when(
        F.col("record_no") > 0, F.col("record_no") + F.col("offset")
    ).otherwise(0)
    return with_offsets.select(
        "run_id", "worker", record_no.alias("record_no"), "raw_record"
    )


def stream_worker_lines(spark: SparkSession, location: str) -> DataFrame:
    """Stream the lines of files arriving at ``location``, as input for ``framed_records``.

    Each file is read once, so a worker must finish writing it elsewhere and then move it into place.
    """
    return _read_lines(file_stream_reader(spark), location)


def framed_records(lines: DataFrame, run_id: int = 1) -> DataFrame:
    """Assemble the lines of complete files into records, numbered from 0 within each ``file``.

    Fields may contain line breaks, so a single task processes each file's lines in order.
    """
    ordered = lines.withColumn("order", F.monotonically_increasing_id()).repartition(
        "file"
    )
    ordered = ordered.sortWithinPartitions("file", "block", "order").select(
        "file", "line"
    )
    records = ordered.mapInArrow(
        _split_files_into_records, "file string, record_no long, raw_record string"
    )
    return _with_shard_key(records, run_id)


def split_records(lines: Iterator[str]) -> Iterator[str]:
    """Yield records, joining the lines of multiline quoted fields.

    A malformed multiline record ends before the first line that could start a new record, and
    parsing resumes there. This keeps an unclosed quote from consuming subsequent records.
    """
    pushback: deque[str] = deque()

    def next_line() -> str | None:
        return pushback.popleft() if pushback else next(lines, None)

    while (line := next_line()) is not None:
        buffer, in_quotes = [line], _UNCLOSED_QUOTE_PATTERN.fullmatch(line)
        while in_quotes and (line := next_line()) is not None:
            buffer.append(line)
            in_quotes = '"' not in line or _UNCLOSED_QUOTE_PATTERN.fullmatch(f'"{line}')
        record = "\n".join(buffer)
        if len(buffer) > 1 and not _COMPLETE_RECORD_PATTERN.fullmatch(record):
            record_starts = (
                i
                for i in range(1, len(buffer))
                if _RECORD_START_PATTERN.fullmatch(buffer[i])
            )
            end = next(record_starts, len(buffer))
            pushback.extendleft(reversed(buffer[end:]))
            record = "\n".join(buffer[:end])
        if record := record.removesuffix("\r"):
            yield record


def _read_lines(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    lines = (
        reader.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(location)
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.make_valid_utf8("value").alias("line"),
    )


def _with_shard_key(df: DataFrame, run_id: int) -> DataFrame:
    def extract_from_path(pattern: str) -> Column:
        return F.get(F.regexp_extract_all("file", F.lit(pattern), 1), 0).try_cast(
            "long"
        )

    worker = F.coalesce(
        extract_from_path(r"/worker=(\d{1,9})/"),
        extract_from_path(r"(\d{1,9})\.[^/]*$"),
        F.lit(1),
    )
    run = F.coalesce(extract_from_path(r"/run_id=(-?\d+)/"), F.lit(run_id))
    return df.withColumns({"run_id": run, "worker": worker.cast("int")})


def _split_files_into_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch] for batch in batches
    )
    lines = itertools.chain.from_iterable(itertools.starmap(zip, columns))
    buffer, num_chars = [], 0
    for file, file_lines in itertools.groupby(lines, key=lambda row: row[0]):
        for record_no, record in enumerate(
            split_records(line for _, line in file_lines)
        ):
            buffer.append({"file": file, "record_no": record_no, "raw_record": record})
            if (num_chars := num_chars + len(file) + len(record)) > _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, num_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
