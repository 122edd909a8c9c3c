"""Partition and cache links once so iterative algorithms can join them without reshuffling."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.session import get_shuffle_partitions

SOURCE = ["run_id", "from_page"]

# Minimum target number of links per partition. Pages with fewer links are never salted.
LINKS_PER_SLICE = 100_000


@contextmanager
def laid_out(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins pages to their outgoing links on ``run_id`` and ``from_page``.

    ``links`` should be materialized. It is partitioned, sorted by page and cached, so each join
    shuffles only the pages. A hub page whose links exceed one partition is salted, and its row is
    replicated for each salt value. There are always fewer hubs than partitions.
    """
    num_links = links.count()
    num_partitions = min(
        get_shuffle_partitions(links.sparkSession), num_links // LINKS_PER_SLICE + 1
    )
    page_hash = F.xxhash64(*SOURCE)
    partition_size = max(LINKS_PER_SLICE, num_links // num_partitions)
    hub_degrees = dict(
        links.groupBy(page_hash)
        .count()
        .filter(F.col("count") > partition_size)
        .collect()
    )
    salts_per_hub = math.ceil(max(hub_degrees.values(), default=1) / partition_size)
    num_salts = F.when(page_hash.isin(list(hub_degrees)), salts_per_hub).otherwise(1)

    join_keys = [*SOURCE, "slice"]
    salted_links = links.withColumn("slice", F.pmod(F.hash("url"), num_salts))
    salted_links = (
        salted_links.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    def join_links(pages: DataFrame) -> DataFrame:
        return pages.withColumn("slice", exploded_salts).join(
            salted_links.hint("merge"), join_keys
        )

    try:
        yield join_links
    finally:
        salted_links.unpersist()
