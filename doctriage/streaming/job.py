"""Shared streaming utilities: query startup, backlog processing and deduplication.

Arbitrarily late data must still be processed, so no job uses a watermark. The state store holds
only keys and uses RocksDB unless the session configures another provider. All other state is kept
in stored tables.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store options.

    A query copies the session config on startup, so the config can be restored right afterwards.
    """
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query's sink and checkpoint location, plus a function that reads its output.

    Spark replays an interrupted micro-batch with the same batch ID. Every sink keys its writes by
    that ID, so a restart neither loses nor duplicates rows.
    """

    spark: SparkSession
    sink: DataStreamWriter
    checkpoint: str
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self.sink.trigger(**trigger).option(
            "checkpointLocation", self.checkpoint
        )
        with _use_state_store_defaults(self.spark):
            return writer.start()

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(interval).awaitTermination()
        return self.result()


def first_deliveries(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by ``keys`` over the lifetime of the stream.

    Streaming ``dropDuplicates`` shuffles every row, sending all duplicates of a hot key to one
    task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    @F.pandas_udf("boolean")
    def is_first_in_arrow_batch(key_batch: pd.DataFrame) -> pd.Series:
        return ~key_batch.duplicated()

    is_first = is_first_in_arrow_batch.asNondeterministic()(F.struct(*keys))
    return stream.filter(is_first).dropDuplicates(list(keys))
