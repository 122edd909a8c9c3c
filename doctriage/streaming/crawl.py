"""Streaming jobs that track a crawl from its fetch and link streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.functions import times
from doctriage.operators import anchors, links
from doctriage.operators.anchors import fetch_succeeded
from doctriage.operators.joins import lookup_join
from doctriage.operators.links import PAGE_KEY
from doctriage.sources.scratch import checkpoint
from doctriage.sources.stream_tables import AppendTable, KeyedTable, get_batch_versions
from doctriage.streaming.job import StreamJob, first_deliveries

# A page only advances through these states, even if its events arrive out of order.
PAGE_STATES = ("queued", "failed", "visited")

_PDF_QUEUE_SCHEMA = "run_id bigint, pdf_url string, from_page string"
_FRONTIER_SCHEMA = "run_id bigint, url string, state string, first_seen timestamp_ntz"
_PROGRESS_SCHEMA = (
    "run_id bigint, hour_start timestamp_ntz, fetches bigint, ok bigint, unreachable bigint, "
    "http_errors bigint, html_chars bigint"
)


class RunGate:
    """Buffers rows until the record of their run arrives, however late.

    ``runs_stream`` is the runs table read as a stream. It only triggers a micro-batch when a run
    arrives; the known runs are then loaded with ``read_runs``.
    """

    def __init__(
        self, runs_stream: DataFrame, read_runs: Callable[[], DataFrame]
    ) -> None:
        self._arriving = runs_stream
        self._read = read_runs

    def watching(self, stream: DataFrame) -> DataFrame:
        """Union ``stream`` with incoming run IDs so that new runs also trigger a micro-batch."""
        return stream.unionByName(
            self._arriving.select("run_id"), allowMissingColumns=True
        )

    def admit(
        self, batch_df: DataFrame, batch_id: int, location: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the new and buffered rows whose run is known, along with the runs table.

        The decision is persisted under ``location`` and reused if the batch is replayed.
        """
        spark, runs = batch_df.sparkSession, self._read()
        decision_store = get_batch_versions(spark, location, batch_id)
        candidates = checkpoint(batch_df.dropna(subset="url"))
        if not decision_store.current():
            if batch_id > 0:
                prior_df = get_batch_versions(spark, location, batch_id - 1).read()
                candidates = candidates.unionByName(
                    prior_df.filter(F.isnull("admitted")).drop("admitted")
                )
            known_runs = runs.select("run_id", F.lit(True).alias("admitted"))
            decision_store.store(
                lookup_join(candidates, known_runs, ["run_id"], "left")
            )
        return decision_store.read().filter("admitted").drop("admitted"), runs


def pdf_links(fetches: DataFrame, run_buffer: RunGate, output: str) -> StreamJob:
    """Append each crawlable PDF link to ``pdf_queue`` the first time it is seen in a run."""
    spark = fetches.sparkSession
    queue = AppendTable(spark, f"{output}/pdf_queue", _PDF_QUEUE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The site filter joins with the runs. Doing so per batch allows salting skewed runs.
        crawlable_links = links.filter_crawlable_pdf_links(
            *run_buffer.admit(batch_df, batch_id, f"{output}/_admitted/pdf_links")
        )
        queue.append(crawlable_links.select("run_id", "pdf_url", "from_page"), batch_id)

    new_links = first_deliveries(
        links.filter_pdf_links(anchors.extract_page_links(fetches)), PAGE_KEY
    )
    sink = run_buffer.watching(new_links).writeStream.foreachBatch(write_batch)
    return StreamJob(spark, sink, f"{output}/_checkpoints/pdf_links", queue.read)


def track_frontier(
    link_log: DataFrame, fetches: DataFrame, run_buffer: RunGate, output: str
) -> StreamJob:
    """Upsert the state and first-seen time of each page in a run into ``frontier``."""
    spark, (queued, failed, visited) = fetches.sparkSession, PAGE_STATES
    fetch_state = F.when(fetch_succeeded(), visited).otherwise(failed)
    events = (
        link_log.select(*PAGE_KEY, F.lit(queued), "found_at")
        .union(fetches.select(*PAGE_KEY, fetch_state, "fetched_at"))
        .toDF(*PAGE_KEY, "state", "first_seen")
    )
    states_sql = f"array({', '.join(map(repr, PAGE_STATES))})"
    merges = {
        "state": f"element_at({states_sql}, int(max(array_position({states_sql}, state))))",
        "first_seen": "min(first_seen)",
    }
    table = KeyedTable(spark, f"{output}/frontier", _FRONTIER_SCHEMA, merges)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.groupBy(*PAGE_KEY, "state").agg(
            F.min("first_seen").alias("first_seen")
        )
        pages, runs = run_buffer.admit(
            changes, batch_id, f"{output}/_admitted/frontier"
        )
        is_link = F.col("state") == queued
        crawlable_links = links.filter_crawlable_page_links(pages.filter(is_link), runs)
        table.upsert(crawlable_links.unionByName(pages.filter(~is_link)), batch_id)

    sink = run_buffer.watching(events).writeStream.foreachBatch(write_batch)
    return StreamJob(spark, sink, f"{output}/_checkpoints/frontier", table.read)


def track_progress(fetches: DataFrame, output: str) -> StreamJob:
    """Aggregate fetch counts, failure counts and HTML volume per run and hour into ``progress``."""
    succeeded = fetch_succeeded()
    status = F.col("http_status")
    metrics = {
        "fetches": F.lit(1),
        "ok": succeeded,
        "unreachable": status.isNull(),
        "http_errors": status.isNotNull() & ~succeeded,
        "html_chars": F.coalesce(F.when(succeeded, F.length("html")), F.lit(0)),
    }
    metrics_df = fetches.select(
        "fetch_id",
        "run_id",
        times.truncate_to_hour(F.col("fetched_at")).alias("hour_start"),
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )
    spark = fetches.sparkSession
    merges = {name: f"sum({name})" for name in metrics}
    table = KeyedTable(spark, f"{output}/progress", _PROGRESS_SCHEMA, merges)
    sink = first_deliveries(metrics_df, ["fetch_id"]).writeStream.foreachBatch(
        table.upsert
    )
    return StreamJob(spark, sink, f"{output}/_checkpoints/progress", table.read)
