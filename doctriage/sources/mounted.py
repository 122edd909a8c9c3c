"""Read and write partitioned Parquet tables with many small files on a mounted file system.

On such file systems, Hadoop without its native library spawns a ``chmod`` process for every
directory, file and checksum it creates, and the job commit then moves the files sequentially. This
takes far longer than writing a few rows, so tasks write the files with Arrow, using Spark's layout.

Spark's reader keeps the full file listing on the driver and runs a task per top-level directory and
per few dozen files. Here the listing is a DataFrame, and each task reads the files in its partition.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from doctriage.session import get_shuffle_partitions

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_IN_FOLDERS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

_ROWS_PER_BATCH = 1024
_BYTES_PER_BATCH = 4 * 1024 * 1024


def write_partitioned(rows: DataFrame, partition_by: Sequence[str], path: str) -> None:
    """Write like ``rows.write.partitionBy(*partition_by).parquet(path)``, for strings and numbers.

    ``path`` must not exist, and the output is complete only once this returns. Partitioning must be
    deterministic, as after a shuffle on keys, so that a retried task overwrites its own files.
    """
    root, keys = Path(path), list(partition_by)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_values, slices in itertools.groupby(
            _pieces(batches, keys), itemgetter(0)
        ):
            folder = root
            # Tasks never create the root, so they fail if it is not on a shared mount.
            for name in map(_partition_dir_name, keys, partition_values):
                folder /= name
                folder.mkdir(exist_ok=True)
            _write_partition_file(folder, map(itemgetter(1), slices))
        yield from ()

    root.mkdir(parents=True)
    rows.sortWithinPartitions(*keys).mapInArrow(write_batches, rows.schema).count()
    (root / "_SUCCESS").touch()


def _pieces(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slice batches wherever ``keys`` change, yielding the key values and the non-key columns."""
    for batch in batches:
        data_batch, start = batch.drop_columns(keys), 0
        for partition_values, group in itertools.groupby(
            zip(*(batch[key].to_pylist() for key in keys))
        ):
            length = sum(1 for _ in group)
            yield partition_values, data_batch.slice(start, length)
            start += length


def _partition_dir_name(key: str, value: object) -> str:
    value_str = _NO_VALUE if value in (None, "") else str(value)
    return f"{key}=" + _ESCAPED_IN_FOLDERS.sub(
        lambda match: f"%{ord(match[0]):02X}", value_str
    )


def _write_partition_file(folder: Path, batches: Iterator[pa.RecordBatch]) -> None:
    """Write this task's file under a temporary name that readers ignore, then rename it."""
    task_context = TaskContext.get()
    first_batch = next(batches)
    temp_path = folder / f".draft-{task_context.taskAttemptId()}"
    with (
        pa.OSFile(str(temp_path), "wb") as file,
        pq.ParquetWriter(file, first_batch.schema, write_page_checksum=True) as writer,
    ):
        for batch in itertools.chain([first_batch], batches):
            writer.write_batch(batch)
    temp_path.replace(folder / f"part-{task_context.partitionId():05d}.snappy.parquet")


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read like ``spark.read.schema(schema).parquet(path)``, for full table scans."""
    arrow_schema = to_arrow_schema(schema.toNullable())
    fields = list(arrow_schema)
    root_depth = os.path.join(path, "").count(os.sep)

    def read_file(name: str) -> Iterator[pa.RecordBatch]:
        partition_values = dict(
            map(_parse_partition_dir, name.split(os.sep)[root_depth:-1])
        )
        with pa.OSFile(name) as file:
            reader = pq.ParquetFile(
                file, pre_buffer=False, page_checksum_verification=True
            )
            for batch in reader.iter_batches(_ROWS_PER_BATCH, use_threads=False):
                file_columns = dict(zip(batch.schema.names, batch.columns))
                columns = [
                    _resolve_column(field, file_columns, partition_values, len(batch))
                    for field in fields
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            itertools.chain.from_iterable(map(read_file, _iter_strings(batches)))
        )

    return _list_data_files(spark, path).mapInArrow(read_files, schema.toNullable())


def read_file_schemas(spark: SparkSession, path: str) -> list[StructType]:
    """Return the distinct schemas of the files under ``path``, read from their footers."""

    def read_footer_schema(name: str) -> Iterator[str]:
        with pa.OSFile(name) as file:
            yield from_arrow_schema(pq.read_schema(file)).toNullable().json()

    schema_rows = (
        _flat_map_paths(_list_data_files(spark, path), read_footer_schema)
        .distinct()
        .collect()
    )
    return [StructType.fromJson(json.loads(schema)) for (schema,) in schema_rows]


def _resolve_column(
    field: pa.Field,
    file_columns: dict[str, pa.Array],
    partition_values: dict[str, str | None],
    length: int,
) -> pa.Array:
    """Return a column from the file, falling back to its partition value and then to null."""
    if field.name in file_columns:
        values = file_columns[field.name]
    else:
        values = pa.repeat(
            pa.scalar(partition_values.get(field.name), pa.string()), length
        )
    return values if values.type == field.type else values.cast(field.type)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches to amortize the fixed cost of passing each one to Spark."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.get_total_buffer_size()
        if num_rows >= _ROWS_PER_BATCH or num_bytes >= _BYTES_PER_BATCH:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _parse_partition_dir(name: str) -> tuple[str, str | None]:
    key, _, escaped_value = name.partition("=")
    return key, None if escaped_value == _NO_VALUE else unquote(escaped_value)


def _list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data files under ``path`` on the executors, spread evenly across partitions."""
    num_partitions = get_shuffle_partitions(spark)
    root = spark.range(1, numPartitions=1).select(F.lit(path).alias("value"))
    top_level_dirs = _flat_map_paths(root, _iter_visible_entries).repartition(
        num_partitions, "value"
    )
    return _flat_map_paths(top_level_dirs, _walk_files).repartition(
        num_partitions, "value"
    )


def _flat_map_paths(
    paths: DataFrame, func: Callable[[str], Iterator[str]]
) -> DataFrame:
    """Apply ``func`` to each path and flatten the results into a string column."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = itertools.chain.from_iterable(map(func, _iter_strings(batches)))
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch({"value": chunk})

    return paths.mapInArrow(map_batches, "value string")


def _iter_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        yield from batch["value"].to_pylist()


def _iter_visible_entries(folder: str) -> Iterator[str]:
    with os.scandir(folder) as entries:
        yield from (
            entry.path for entry in entries if not entry.name.startswith((".", "_"))
        )


def _walk_files(path: str) -> Iterator[str]:
    if os.path.isdir(path):
        for entry in _iter_visible_entries(path):
            yield from _walk_files(entry)
    else:
        yield path
