"""A skew-resistant as-of join that keeps tasks balanced when one key holds most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doctriage.session import get_shuffle_partitions
from doctriage.sources.scratch import stage_to_parquet


def asof_join(
    left: DataFrame, right: DataFrame, key_col: str, time_col: str, output_col: str
) -> DataFrame:
    """Join each ``left`` row to the latest strictly earlier ``right`` row with the same key.

    ``output_col`` is a struct of the right side's non-key columns, or null if there is no match.
    Ties on time go to the right row with the highest values in those columns. Null keys and times
    never match. Both inputs are scanned twice, so they should be materialised.

    The inputs are unioned and range-partitioned into blocks by key and time. Only a block's last
    key can continue into the next block, so one carry-over row per block holds all the state that
    later blocks need.
    """
    match = F.struct(
        time_col,
        *(column for column in right.columns if column not in (key_col, time_col)),
    )
    right_events = right.dropna(subset=[key_col, time_col]).select(
        key_col, time_col, match.alias("match")
    )
    left_events = left.select(key_col, time_col, F.struct(*left.columns).alias("row"))
    events = right_events.unionByName(left_events, allowMissingColumns=True).toDF(
        "key", "time", "match", "row"
    )
    sort_keys = ["key", "time", F.isnull("row")]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    partitioned = events.repartitionByRange(
        num_partitions, *sort_keys, F.xxhash64("match", "row")
    )
    blocks = stage_to_parquet(partitioned.withColumn("block", F.spark_partition_id()))

    last_per_block = blocks.filter(F.isnull("row")).groupBy("block")
    last_per_block = last_per_block.agg(F.max(F.struct("key", "match")).alias("last"))
    block_ids = left.sparkSession.range(num_partitions).select(
        F.col("id").cast("int").alias("block")
    )
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_over = block_ids.join(last_per_block, "block", "left").withColumn(
        "last", F.max("last").over(preceding_window)
    )

    combined = blocks.unionByName(
        carry_over.select("block", "last.*"), allowMissingColumns=True
    )
    key_window = Window.partitionBy("block", "key").orderBy(*sort_keys[1:])
    latest_match = F.max("match").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = combined.repartitionById(num_partitions, "block").withColumn(
        "match", latest_match
    )
    valid_match = F.when(F.col("match")[time_col] < F.col("time"), F.col("match"))
    return matched.filter(F.isnotnull("row")).select(
        "row.*", valid_match.alias(output_col)
    )
