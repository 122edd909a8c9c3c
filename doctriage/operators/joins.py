"""A many-to-one join that handles skewed join keys."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    UserDefinedType,
)

from doctriage.session import get_shuffle_partitions
from doctriage.sources.scratch import checkpoint

# Each shuffle partition is treated as this many equal slices, and a key that fills more than one
# slice is hot. This bounds the number of hot keys and replicated rows regardless of data volume.
_SLICES_PER_PARTITION = 8

# Fraction of rows sampled to estimate key frequencies.
PROBED_SHARE = 0.01

_BYTES_PER_FIELD = 8
_IDS_AND_TIMES = (LongType, TimestampType, TimestampNTZType)

# Rows measured up front to estimate how many more must be read to reach a size limit.
_FIRST_ROWS_MEASURED = 20_000


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one row per key; ``has_copies`` allows duplicates.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The table's size is measured first, so it
    should be materialized or cheap to compute. It is broadcast if it fits the session's broadcast
    threshold; otherwise a sort-merge join is used with the hot keys salted. Detecting hot keys takes
    an extra scan of the join keys of ``facts``, or of ``keys_like`` if given as a cheaper source.

    Adaptive query execution alone is not enough: it does not split a skewed partition when one side
    of the join is an aggregate or when the next step reuses the join's partitioning.
    """
    keys = list(keys)
    if fits_in_memory(table, get_broadcast_threshold(table.sparkSession)):
        deduplicated = table.dropDuplicates(keys) if has_copies else table
        return facts.join(F.broadcast(deduplicated), keys, how)
    hot_keys = _estimate_hot_keys(facts if keys_like is None else keys_like, keys)
    facts, table = _salt_join_inputs(facts, table, keys, hot_keys)
    if has_copies:
        table = table.dropDuplicates([*keys, "_salt"])
    return facts.join(table.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], *, keys_like: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with hot keys and the rest, which are safe to partition by key.

    Rows with the same key, including a null key, end up in the same DataFrame. See ``lookup_join``
    for ``keys_like``.
    """
    hot_keys = F.broadcast(
        _estimate_hot_keys(rows if keys_like is None else keys_like, list(keys))
    )
    is_hot = F.xxhash64(*keys) == hot_keys["_key"]
    return rows.join(hot_keys, is_hot, "semi"), rows.join(hot_keys, is_hot, "anti")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_in_memory(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether the in-memory size of ``rows`` is at most ``max_bytes``.

    File sizes and plan estimates are unreliable: Parquet compresses a million copies of a long
    string into a few kilobytes. The rows are measured directly instead, a few partitions at a time,
    stopping once they exceed the limit.
    """
    if max_bytes < 0:
        return False
    row_sizes = rows.select(_size_in_bytes(F.struct(*rows.columns), rows.schema))
    num_rows = min(
        _FIRST_ROWS_MEASURED, max_bytes // (_BYTES_PER_FIELD * len(rows.columns)) + 1
    )
    while True:
        sample = row_sizes.take(num_rows)
        total_bytes = sum(size for (size,) in sample)
        if total_bytes > max_bytes or len(sample) < num_rows:
            return total_bytes <= max_bytes
        num_rows += num_rows * max_bytes // total_bytes


def _size_in_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: a fixed-width slot plus any variable-length data."""
    slot_size = F.lit(_BYTES_PER_FIELD).cast("long")
    zero = F.lit(0)
    if isinstance(kind, (StringType, BinaryType)):
        return slot_size + F.coalesce(F.octet_length(value), zero)
    if isinstance(kind, StructType):
        return sum(
            (_size_in_bytes(value[field.name], field.dataType) for field in kind),
            slot_size,
        )
    if isinstance(kind, ArrayType):
        elements_size = F.aggregate(
            value, slot_size, lambda acc, x: acc + _size_in_bytes(x, kind.elementType)
        )
        return slot_size + F.coalesce(elements_size, zero)
    if isinstance(kind, MapType):
        keys_size = _size_in_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return keys_size + _size_in_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    if isinstance(kind, UserDefinedType):
        return _size_in_bytes(F.unwrap_udt(value), kind.sqlType())
    return slot_size


def _estimate_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets (``_slices``) it needs.

    This is estimated from a sample. It affects only the join's partitioning, never its result.
    """
    sampled_keys = facts.select(*keys).sample(PROBED_SHARE, seed=0)
    key_counts = sampled_keys.groupBy(F.xxhash64(*keys).alias("_key")).count()
    fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    num_salts = F.ceil(
        fraction * _SLICES_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    )
    salts_per_key = key_counts.select("_key", num_salts.cast("int").alias("_slices"))
    return checkpoint(salts_per_key.filter(F.col("_slices") > 1))


def _salt_join_inputs(
    facts: DataFrame, table: DataFrame, keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, replicating each hot key's lookup row once per salt value."""

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        hashed = rows.withColumn("_key", F.xxhash64(*keys))
        joined = hashed.join(F.broadcast(hot_keys), "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_slices")

    # Hashing IDs and timestamps spreads a hot key's rows within an input partition, and the
    # partition ID spreads exact duplicates. The salt is deterministic across task retries.
    # Null keys never match, so they can go to any partition.
    salt_cols = [
        f"`{field.name}`"
        for field in facts.schema
        if isinstance(field.dataType, _IDS_AND_TIMES)
    ]
    raw_salt = F.spark_partition_id() + F.hash(F.lit(0), *salt_cols).cast("long")
    num_salts = F.coalesce("_slices", F.lit(1)).cast("long")
    has_null_key = reduce(operator.or_, (F.col(key).isNull() for key in keys))
    salted_facts = with_salt(
        facts, F.when(has_null_key, raw_salt).otherwise(F.pmod(raw_salt, num_salts))
    )

    # Equal keys have the same hash only if they have the same data type.
    key_schema = facts.select(*keys).schema.toNullable()
    table = table.withColumns(
        {key: F.col(key).cast(key_schema[key].dataType) for key in keys}
    )
    return salted_facts, with_salt(
        table, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
