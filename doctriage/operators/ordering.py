"""Row numbers, ranks and running aggregates over groups of any size.

A window function sorts each group in a single task. To avoid that, rows are range-partitioned into
blocks and aggregated per block, so only one summary row per block is combined across the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from doctriage.operators.joins import lookup_join
from doctriage.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

_VALUES_PER_BLOCK = 1000


def block_id(value: Column) -> Column:
    """Return a block ID for rows that are unique on a dense integer, such as a depth or length."""
    return F.floor(value / _VALUES_PER_BLOCK)


def with_running_aggregates(
    df: DataFrame,
    order_by: SortOrder,
    *,
    group: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates within each group, ordered by ``order_by``.

    ``sums`` and ``minima`` cover the rows up to and including the current one; ``totals`` sum the
    whole group. ``order_by`` must be unique within a group, and ``group`` columns must not be null.

    Blocks come from range partitioning and are checkpointed to keep their boundaries stable. A
    caller that knows the data distribution can avoid that shuffle by passing a ``block`` ID that is
    non-null and non-decreasing in ``order_by``.
    """
    sums, minima, totals = sums or {}, minima or {}, totals or {}
    use_range_partitioning = block is None
    if use_range_partitioning:
        df = df.repartitionByRange(*group, *order_by)
        block = F.spark_partition_id()
    blocks, block_key = _checkpoint_blocks(
        df.withColumns({**sums, **minima, **totals}), group, block
    )

    preceding_window = _block_summary_window(block_key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = _block_summary_window(block_key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = blocks.groupBy(*block_key).agg(
        *(F.sum(name).alias(name) for name in [*sums, *totals]),
        *(F.min(name).alias(name) for name in minima),
    )
    carry_rows = summaries.withColumns(
        {
            **{name: F.sum(name).over(preceding_window) for name in sums},
            **{name: F.min(name).over(preceding_window) for name in minima},
            **{name: F.sum(name).over(full_window) for name in totals},
            "_carried": F.lit(True),
        }
    )

    # Prepend a row to each block with the aggregates carried over from the other blocks.
    combined = blocks.unionByName(carry_rows, allowMissingColumns=True)
    if use_range_partitioning:
        # Each block fills a task, and hash partitioning would put several in the same partition.
        combined = combined.repartitionById(
            max(blocks.rdd.getNumPartitions(), 1), "_block"
        )
    block_window = Window.partitionBy(*block_key).orderBy(
        F.desc_nulls_last("_carried"), *order_by
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    accumulated = combined.withColumns(
        {
            **{name: F.sum(name).over(running_window) for name in sums},
            **{name: F.min(name).over(running_window) for name in minima},
            **{name: F.first(name).over(running_window) for name in totals},
        }
    )
    return accumulated.filter(F.isnull("_carried")).select(
        *df.columns, *sums, *minima, *totals
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: SortOrder, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. ``group`` columns must not be null.

    Rows are sorted once and given consecutive IDs within each block. A per-block offset then
    converts the IDs to row numbers without moving the rows again.
    """
    indexed = df.orderBy(*group, *order_by).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    blocks, block_key = _checkpoint_blocks(indexed, group, F.spark_partition_id())
    summaries = blocks.groupBy(*block_key).agg(
        F.count("*").alias("rows"), F.max("_row").alias("last")
    )
    offset = F.sum("rows").over(_block_summary_window(block_key)) - F.col("last")
    offsets = checkpoint(summaries.select(*block_key, offset.alias("_shift")))
    row_number = (F.col("_row") + F.col("_shift")).alias(output_col)
    return lookup_join(blocks, offsets, block_key).select(*df.columns, row_number)


def _checkpoint_blocks(
    df: DataFrame, group: Sequence[str], block: Column
) -> tuple[DataFrame, list[str]]:
    """Add ``_block`` and return the checkpointed DataFrame along with its block key columns."""
    block_cols = {"_block": block} if group else {"_table": F.lit(0), "_block": block}
    return checkpoint(df.withColumns(block_cols)), [*group, *block_cols]


def _block_summary_window(block_key: list[str]) -> WindowSpec:
    """Return a window over each group's summary rows, one per block."""
    *group, block = block_key
    return Window.partitionBy(*group).orderBy(block)


def with_rank(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based ``rank`` by ``order_cols`` descending, with gaps after ties.

    Ties are aggregated first, so only one row per distinct value is sorted.
    """
    value_counts = df.groupBy(*order_cols).agg(F.count("*").alias("tied"))
    value_counts = with_running_aggregates(
        value_counts,
        [F.desc(name) for name in order_cols],
        sums={"reached": F.col("tied")},
    )
    ranks = value_counts.select(
        *order_cols, (F.col("reached") - F.col("tied") + 1).alias("rank")
    )
    return lookup_join(df, checkpoint(ranks), order_cols).select(*df.columns, "rank")


def top_n_per_group(
    df: DataFrame, n: int, order_by: SortOrder, group: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``position``.

    Spark applies the limit in each input partition before the shuffle, so a large group shuffles at
    most ``n`` rows per partition. This optimization applies only to small limits; larger ones fall
    back to ``with_row_number``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold:
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        df = df.withColumn("position", row_number)
    else:
        df = with_row_number(df, "position", order_by, group)
    top_rows = df.filter(F.col("position") <= n)
    return top_rows.withColumn("position", F.col("position").cast("int"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` per key, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_row.*")
