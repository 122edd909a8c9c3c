"""Versioned output tables that are fully replaced on each run.

A table's files are stored directly at its location, where any tool can read them. A new version is
staged in ``_versions/<table>/v<number>-<attempt>`` and committed by writing a marker file. It is
then swapped with the old version, which stays readable under ``_versions``. As a result, an
interrupted job leaves either the old table or the new one, never a mix; a job can overwrite the
table it is reading; and nothing is ever deleted. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from doctriage.sources import files

_MARKER = "_PUBLISHED"
_PUBLISHED_VERSION = re.compile(rf"/(v(\d+)-[0-9a-f]{{8}})/{_MARKER}$")

# RFC 4180 quoting with a header, and no trimming of values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A table version's number and the folder containing its files."""

    number: int
    folder: str


class Versions:
    """Numbered versions stored under one location, such as the micro-batches of a stream."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = self._shelf = location.rstrip("/")

    def versions(self) -> dict[int, str]:
        """Map committed version numbers to folders, oldest first, with one attempt per version."""
        return dict(self._complete())

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self._complete(), default=None)

    def read(self) -> DataFrame:
        """Read the current version."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        return self.read_folder(current.folder)

    def read_folder(self, folder: str) -> DataFrame:
        """Read the version in ``folder`` with its original schema and column order."""
        marker = self._marker(folder)
        schema = self.schema_of(folder)
        rows = self.spark.read.load(
            folder, marker["format"], schema, **marker["options"]
        )
        return rows.select(*schema.names)

    def schema_of(self, folder: str) -> StructType:
        """Return a version's schema from its marker, without reading the data files."""
        marker = self._marker(folder)
        if "schema" not in marker:
            raise ValueError(f"{folder} holds files, such as a model, rather than rows")
        return StructType.fromJson(marker["schema"])

    def store(
        self,
        rows: DataFrame,
        *,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Publish ``rows`` as Parquet, by default as the next version, and return the folder."""
        return self._write(rows, "parquet", {}, version, partition_by)

    def publish(self, rows: DataFrame, *, version: int | None = None) -> DataFrame:
        """Write ``rows`` with ``store`` and read them back."""
        return self.read_folder(self.store(rows, version=version))

    def store_csv(
        self, rows: DataFrame, *, separator: str = ",", partition_by: Sequence[str] = ()
    ) -> str:
        """Publish ``rows`` as CSV and return the folder. File names preserve the row order."""
        return self._write(
            rows, "csv", {**CSV_OPTIONS, "sep": separator}, None, partition_by
        )

    def store_files(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new version folder, publish its files and return their folder."""
        return self._add_version(write_fn, {}, None)

    def store_parquet(self, write_fn: Callable[[str], None], schema: StructType) -> str:
        """Like ``store_files``, but for Parquet files with the given schema."""
        marker = {"format": "parquet", "options": {}, "schema": schema.jsonValue()}
        return self._add_version(write_fn, marker, None)

    def adopt(self, folder: str, schema: StructType) -> str:
        """Publish the Parquet files staged in ``folder`` by moving them.

        Spark creates no folder for an empty partition, so a missing folder means an empty table.
        """
        if not files.exists(self.spark, folder):
            return self.store(self.spark.createDataFrame([], schema).coalesce(1))
        return self.store_parquet(partial(files.move, self.spark, folder), schema)

    def name_of(self, folder: str) -> str:
        """Return the unique name of the version in ``folder``, which is stable across moves."""
        return self._marker(folder)["name"]

    def hand_over(self, archive: Versions) -> None:
        """Move all committed versions into ``archive``, where they stay readable."""
        for _, folder in self._complete():
            files.move(self.spark, folder, f"{archive._shelf}/{self.name_of(folder)}")

    def _write(
        self,
        rows: DataFrame,
        file_format: str,
        options: Mapping[str, str],
        version: int | None,
        partition_by: Sequence[str],
    ) -> str:
        writer = rows.write.format(file_format).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        marker = {
            "format": file_format,
            "options": options,
            "schema": rows.schema.jsonValue(),
        }
        return self._add_version(writer.save, marker, version)

    def _add_version(
        self, write_fn: Callable[[str], None], marker: dict, version: int | None
    ) -> str:
        if version is None:
            current = self.current()
            version = current.number + 1 if current else 1
        name = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self._shelf}/{name}"
        write_fn(folder)
        marker_json = json.dumps({**marker, "number": version, "name": name})
        files.write_text(self.spark, f"{folder}/{_MARKER}", marker_json)
        return folder

    def _complete(self) -> list[Version]:
        marker_paths = files.glob_paths(self.spark, self._shelf, f"v*/{_MARKER}")
        matches = filter(None, map(_PUBLISHED_VERSION.search, marker_paths))
        return sorted(
            Version(int(match[2]), f"{self._shelf}/{match[1]}") for match in matches
        )

    def _marker(self, folder: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{folder}/{_MARKER}"))


class Table(Versions):
    """A version store that keeps its current version directly at ``location``.

    DataFrames read from a table must be consumed before the table is published again.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        parent, slash, name = self.location.rpartition("/")
        self._shelf = f"{parent}{slash}_versions/{name}"

    def current(self) -> Version | None:
        """Return the live version, or the latest committed one after an interrupted swap."""
        return self._in_place() or super().current()

    def _in_place(self) -> Version | None:
        if not files.exists(self.spark, f"{self.location}/{_MARKER}"):
            return None
        return Version(self._marker(self.location)["number"], self.location)

    def _complete(self) -> list[Version]:
        return super()._complete() + list(filter(None, [self._in_place()]))

    def _add_version(
        self, write_fn: Callable[[str], None], marker: dict, version: int | None
    ) -> str:
        previous_version = self._in_place()
        if previous_version is None and files.exists(self.spark, self.location):
            raise FileExistsError(
                f"{self.location} exists and is not a published table"
            )
        folder = super()._add_version(write_fn, marker, version)
        if previous_version:
            files.move(
                self.spark,
                self.location,
                f"{self._shelf}/{self.name_of(self.location)}",
            )
        files.move(self.spark, folder, self.location)
        _log.info("published %s", self.location)
        return self.location


def publish(rows: DataFrame, location: str) -> DataFrame:
    """Replace the Parquet table at ``location`` with ``rows`` and read it back."""
    return Table(rows.sparkSession, location).publish(rows)


def publish_tables(
    rows: DataFrame,
    table_col: Column,
    output: str,
    columns_by_table: Mapping[str, Sequence[str]],
) -> list[DataFrame]:
    """Replace several tables under ``output`` in one pass over ``rows``, and read them back.

    ``table_col`` gives each row's target table, and ``columns_by_table`` lists each table's columns.
    The files contain every column of ``rows``, so external tools also see the other tables' columns.
    """
    staging_dir = f"{output}/_versions/_drafts/{uuid.uuid4().hex}"
    published_dfs = []
    rows.withColumn("_table", table_col).write.partitionBy("_table").parquet(
        staging_dir
    )
    for name, columns in columns_by_table.items():
        target = Table(rows.sparkSession, f"{output}/{name}")
        folder = target.adopt(
            f"{staging_dir}/_table={name}", rows.select(*columns).schema
        )
        published_dfs.append(target.read_folder(folder))
    return published_dfs


def publish_csv(rows: DataFrame, location: str) -> str:
    """Replace the CSV report at ``location`` with ``rows`` and return its folder."""
    return Table(rows.sparkSession, location).store_csv(rows)
