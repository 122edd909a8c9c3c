"""Table-level checkpoints for resuming interrupted jobs."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.sources import files
from doctriage.sources.tables import Table

_PLAN_IDS = re.compile(r"(?:(?<=lambda \w)_\d+)?#\d+")
_IN_MEMORY_RELATION = re.compile("LocalRelation|LogicalRDD")

_log = logging.getLogger(__name__)


class JobCheckpoints:
    """Track the tables written by one job run so that a restart skips the completed ones.

    A run stays open until ``finish`` is called. Restarting the job resumes an open run if its
    ``inputs`` are unchanged: the DataFrames it reads, plus plain values for anything else that
    affects its result. Otherwise the job starts from scratch and overwrites every table.
    """

    def __init__(
        self, spark: SparkSession, output: str, job_name: str, inputs: Sequence
    ) -> None:
        self.spark = spark
        self.output = output.rstrip("/")
        progress_dir = f"{self.output}/_progress/{job_name}"
        self._pass = f"{progress_dir}/{len(files.glob_paths(spark, progress_dir, '*.done')) + 1:06d}"
        signatures = [
            _get_plan_signature(item) if isinstance(item, DataFrame) else item
            for item in inputs
        ]
        self._notes = (
            f"{self._pass}/{hashlib.sha256(repr(signatures).encode()).hexdigest()[:32]}"
        )

    def table(self, name: str) -> Table:
        """Return the table ``name`` under the job's output."""
        return Table(self.spark, f"{self.output}/{name}")

    def store(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write the table ``name`` unless this run wrote its current version; return its path."""
        table = self.table(name)
        self.run([name], lambda: table.store(build_fn(), partition_by=partition_by))
        return table.current().folder

    def run(self, table_names: Sequence[str], write_fn: Callable[[], object]) -> None:
        """Write the tables with ``write_fn``, unless this run wrote the current version of each."""
        markers = [self._note_on(name) for name in table_names]
        if all(marker and files.exists(self.spark, marker) for marker in markers):
            _log.info("finished before the stop: %s", ", ".join(table_names))
            return
        write_fn()
        for name in table_names:
            files.write_text(self.spark, self._note_on(name), "")

    def keep(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Write a table with ``store`` and read it back."""
        return self.table(name).read_folder(self.store(name, build_fn))

    def finish(self) -> None:
        """Mark the run as complete so that the next invocation starts a new one."""
        files.write_text(self.spark, f"{self._pass}.done", self.output)

    def _note_on(self, name: str) -> str | None:
        """Return this run's completion marker path for the table's current version, if any."""
        table = self.table(name)
        current_version = table.current()
        return (
            f"{self._notes}/{name}.{table.name_of(current_version.folder)}"
            if current_version
            else None
        )


def _get_plan_signature(df: DataFrame) -> tuple:
    """Fingerprint a DataFrame by its plan and its input files' names, sizes and timestamps.

    Uses a content checksum instead of file metadata if the plan reads in-memory data or no files.
    """
    plan = _PLAN_IDS.sub("", df._jdf.queryExecution().analyzed().toString())
    file_metadata = files.get_input_file_metadata(df)
    if file_metadata and not _IN_MEMORY_RELATION.search(plan):
        return plan, file_metadata
    return plan, tuple(
        df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))).first()
    )
