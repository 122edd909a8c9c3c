"""Stored tables written by streaming micro-batches. Writes are idempotent per batch ID."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doctriage.sources import files
from doctriage.sources.tables import Versions

# Compaction fan-in: at each level, a keyed table merges this many batches into one.
BATCHES_PER_FOLD = 8

# Maximum size of an IN filter pushed down to the Parquet scan. Larger lookups use a range filter.
_LISTED_VALUES = 1000

_DEFINITION = "_DEFINITION"


def read_stream_table(spark: SparkSession, location: str) -> DataFrame | None:
    """Read the stream table at ``location``, or return ``None`` if there is none."""
    if files.exists(spark, f"{location}/{_DEFINITION}"):
        definition = json.loads(files.read_text(spark, f"{location}/{_DEFINITION}"))
        return KeyedTable(spark, location, **definition).read()
    batch_folders = list(Versions(spark, f"{location}/batches").versions().values())
    return spark.read.parquet(*batch_folders) if batch_folders else None


def get_batch_versions(spark: SparkSession, location: str, batch_id: int) -> Versions:
    """Return one batch's version store under ``location``, without listing other batches."""
    return Versions(spark, f"{location}/{batch_id:09d}")


def _read(
    spark: SparkSession, folders: Iterable[str], schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders)


class AppendTable:
    """An append-only Parquet table made up of one published version per micro-batch."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str
    ) -> None:
        self._batches = Versions(spark, f"{location}/batches")
        self._schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back."""
        return self._batches.publish(rows, version=batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return _read(
            self._batches.spark, self._batches.versions().values(), self._schema
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, into which micro-batches are upserted.

    ``merges`` maps each value column to the SQL aggregate that merges its values; the remaining
    columns of ``schema`` form the key. Aggregates must be commutative and associative. Most batches
    write only their own rows, sorted by key. Tiered compaction keeps both the rewrites per row and
    the folders opened per read logarithmic in the number of batches. Reads merge those folders
    using the table definition stored alongside them.
    """

    spark: SparkSession
    location: str
    schema: str
    merges: Mapping[str, str]

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, compacting them with earlier batches when due."""
        if not files.exists(self.spark, f"{self.location}/{_DEFINITION}"):
            definition = json.dumps({"schema": self.schema, "merges": self.merges})
            files.write_text(self.spark, f"{self.location}/{_DEFINITION}", definition)
        prior_df = self._rows(
            batch_id - 1, after=batch_id - _count_covered_batches(batch_id)
        )
        merged_df = self._merged(prior_df.unionByName(rows.select(*prior_df.columns)))
        self._batch(batch_id).store(merged_df.sortWithinPartitions(*self._key()))

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed batch."""
        started_ids = [
            int(path[-9:])
            for path in files.glob_paths(self.spark, f"{self.location}/changes", "*")
        ]
        last_id = next(
            (i for i in reversed(started_ids) if self._batch(i).current()), -1
        )
        rows = self._rows(last_id)
        return (
            self._merged(rows)
            if len(list(_iter_covering_batch_ids(last_id, -1))) > 1
            else rows
        )

    def rows_near(self, lookup_df: DataFrame, batch_id: int) -> DataFrame:
        """Return unmerged rows up to ``batch_id`` that may match ``lookup_df``.

        The result is a superset of the rows that match on the first key column. Files are sorted
        by that column, so the scan skips most other rows.
        """
        key_col = self._key()[0]
        values = [
            value
            for (value,) in lookup_df.select(key_col)
            .distinct()
            .take(_LISTED_VALUES + 1)
        ]
        if len(values) <= _LISTED_VALUES:
            return self._rows(batch_id).filter(F.col(key_col).isin(values))
        min_key, max_key = lookup_df.agg(F.min(key_col), F.max(key_col)).first()
        return self._rows(batch_id).filter(F.col(key_col).between(min_key, max_key))

    def _batch(self, batch_id: int) -> Versions:
        return get_batch_versions(self.spark, f"{self.location}/changes", batch_id)

    def _rows(self, last_id: int, after: int = -1) -> DataFrame:
        folders = (
            self._batch(i).current().folder
            for i in _iter_covering_batch_ids(last_id, after)
        )
        return _read(self.spark, folders, self.schema)

    def _key(self) -> list[str]:
        return [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in self.merges
        ]

    def _merged(self, rows: DataFrame) -> DataFrame:
        if not self.merges:
            return rows.distinct()
        agg_exprs = [
            F.expr(aggregate).alias(name) for name, aggregate in self.merges.items()
        ]
        return rows.groupBy(*self._key()).agg(*agg_exprs).select(*rows.columns)


def _count_covered_batches(batch_id: int) -> int:
    """Return the number of batches compacted into this batch's output, including itself."""
    span = 1
    while (batch_id + 1) % (span * BATCHES_PER_FOLD) == 0:
        span *= BATCHES_PER_FOLD
    return span


def _iter_covering_batch_ids(last_id: int, after: int) -> Iterator[int]:
    """Yield the IDs of the batches whose outputs together cover the range ``(after, last_id]``."""
    while last_id > after:
        yield last_id
        last_id -= _count_covered_batches(last_id)
