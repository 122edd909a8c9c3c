"""Repartition small inputs to parallelize expensive per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doctriage.sources import files

# Below this on-disk size per core, an input with few files has too few row groups to use all cores.
SMALL_INPUT_BYTES_PER_CORE = 16 * 1024 * 1024
_MAX_FILES_TO_REPARTITION = 64


def repartition_small_input(
    df: DataFrame, *, chosen_from: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores if it reads a few small files; otherwise return it as is.

    If ``df`` is a table filtered by a join, pass that table as ``chosen_from`` to count only its files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    source = df if chosen_from is None else chosen_from
    size_bytes = (
        None
        if df.isStreaming
        else files.input_bytes(source, min(num_cores - 1, _MAX_FILES_TO_REPARTITION))
    )
    if size_bytes is None or size_bytes > num_cores * SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores)
