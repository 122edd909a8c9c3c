"""Read and write Parquet shards, with one directory per run and PDF worker."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from pathlib import Path
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType

from doctriage.concurrency import run_concurrently
from doctriage.session import get_shuffle_partitions
from doctriage.sources import files, mounted
from doctriage.sources.schemas import CORPUS, SchemaError, require_columns
from doctriage.sources.tables import Table

SHARD_PARTITION_COLUMNS = ("run_id", "shard_name")

# Larger shards are split across tasks, producing multiple files in the shard's directory.
_RECORDS_PER_TASK = 100_000

_TYPE_MISMATCH_MESSAGE = "shards give one column different types"


def repartition_by_shard(df: DataFrame, sequence_col: str) -> DataFrame:
    """Repartition rows so that a typically sized shard is written as a single file."""
    chunk_index = F.floor(F.col(sequence_col) / _RECORDS_PER_TASK)
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "run_id", "worker", chunk_index
    )


def write_shards(df: DataFrame, table: Table) -> str:
    """Publish rows partitioned by ``repartition_by_shard`` and return the table's directory."""

    def write_parquet(output_dir: str) -> None:
        if path := files.mounted_path(table.spark, output_dir):
            mounted.write_partitioned(df, SHARD_PARTITION_COLUMNS, path)
        else:
            df.write.partitionBy(*SHARD_PARTITION_COLUMNS).parquet(output_dir)

    return table.store_parquet(write_parquet, df.schema)


def read_shards(table: Table) -> DataFrame:
    """Read all shards published by ``write_shards``."""
    if path := _mounted_shards_path(table):
        return mounted.read_partitioned(
            table.spark, path, table.schema_of(table.current().folder)
        )
    return table.read()


def _mounted_shards_path(table: Table) -> str | None:
    """Return a published table's path if it is partitioned by shard on a mounted file system."""
    current_version = table.current()
    path = (
        files.mounted_path(table.spark, current_version.folder)
        if current_version
        else None
    )
    partition_glob = "/".join(f"{name}=*" for name in SHARD_PARTITION_COLUMNS)
    return (
        path if path and any(Path(path).glob(f"{partition_glob}/*.parquet")) else None
    )


def read_parquet_shards(
    spark: SparkSession, locations: Sequence[str], *, convert_types: bool = False
) -> DataFrame:
    """Union all Parquet shards under ``locations`` after validating that their schemas match.

    All file footers are read in parallel. Each location must have the corpus columns, and all
    locations must have the same columns and types.

    Use ``convert_types`` for shards from a writer that infers types, such as pandas, which stores
    integers with missing values as floats. It keeps only the corpus columns, casts each to its
    declared type and converts NaN to null. It also allows schemas to differ within a location.
    """
    read_fn = _read_with_type_conversion if convert_types else _read_shard_dataset
    shard_dfs = [read_fn(spark, location) for location in locations]
    for location, shards in zip(locations, shard_dfs):
        require_columns(shards.schema, CORPUS, location)
        require_columns(shards.schema, shard_dfs[0].schema, location)
        require_columns(shard_dfs[0].schema, shards.schema, locations[0])
    return reduce(DataFrame.unionByName, shard_dfs)


def _read_with_type_conversion(spark: SparkSession, location: str) -> DataFrame:
    try:
        return _cast_to_declared_types(_read_shard_dataset(spark, location))
    except SchemaError:
        paths = [unquote(path) for path in spark.read.parquet(location).inputFiles()]
    schemas = run_concurrently(
        spark, [partial(_read_schema_string, spark, path) for path in paths]
    )
    paths_by_schema = defaultdict(list)
    for path, schema in zip(paths, schemas):
        paths_by_schema[schema].append(path)
    dfs = [
        _cast_to_declared_types(spark.read.parquet(*group))
        for group in paths_by_schema.values()
    ]
    for df in dfs:
        require_columns(df.schema, CORPUS, location)
    return reduce(DataFrame.unionByName, dfs)


def _read_schema_string(spark: SparkSession, path: str) -> str:
    return spark.read.parquet(path).schema.simpleString()


def _cast_to_declared_types(shards: DataFrame) -> DataFrame:
    def cast_column(field: StructField) -> Column:
        source_col = F.col(field.name)
        if isinstance(shards.schema[field.name].dataType, FractionalType):
            source_col = F.when(~F.isnan(source_col), source_col)
        converted_col = source_col.try_cast(field.dataType)
        is_lossless = converted_col.try_cast(
            shards.schema[field.name].dataType
        ).eqNullSafe(source_col)
        error_message = (
            f"{field.name} holds a value that is no {field.dataType.simpleString()}"
        )
        return (
            F.when(is_lossless, converted_col)
            .otherwise(F.raise_error(error_message))
            .alias(field.name)
        )

    return shards.select(
        *(cast_column(field) for field in CORPUS if field.name in shards.columns)
    )


def _read_shard_dataset(spark: SparkSession, location: str) -> DataFrame:
    table = Table(spark, location)
    if path := _mounted_shards_path(table):
        shards = read_shards(table)
        merged_schema = _merged(mounted.read_file_schemas(spark, path), location)
        require_columns(merged_schema, _drop_partition_columns(shards.schema), location)
        return shards
    current_version = table.current()
    reader = spark.read.option("mergeSchema", "true")
    try:
        if current_version is None:
            return reader.parquet(location)
        shards = table.read_folder(current_version.folder)
        if not shards.isEmpty():
            merged_schema = reader.parquet(current_version.folder).schema
            require_columns(
                merged_schema, _drop_partition_columns(shards.schema), location
            )
        return shards
    except Py4JJavaError as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaError(f"{location}: {_TYPE_MISMATCH_MESSAGE}") from error
        raise


def _drop_partition_columns(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if field.name not in SHARD_PARTITION_COLUMNS]
    )


def _merged(schemas: Sequence[StructType], location: str) -> StructType:
    fields_by_name: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            if fields_by_name.setdefault(field.name, field).dataType != field.dataType:
                raise SchemaError(f"{location}: {_TYPE_MISMATCH_MESSAGE}")
    return StructType(list(fields_by_name.values()))
