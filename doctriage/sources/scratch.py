"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``; only local sessions may omit it."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="doctriage-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/doctriage/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a new scratch directory."""
    return new_scratch_dir(spark, "output") if output is None else output.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet to allow column pruning.

    Use this in loops: a checkpoint retains its size estimate, which each join multiplies.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "staged")
    rows.write.parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)
