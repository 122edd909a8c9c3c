"""Jobs that persist the queues needed to resume a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doctriage.operators import queues
from doctriage.operators.links import PAGE_KEY
from doctriage.sources.scratch import checkpoint
from doctriage.sources.tables import publish


def resume_crawl(
    link_log: DataFrame,
    runs: DataFrame,
    fetches: DataFrame,
    queue: DataFrame,
    output: str,
) -> DataFrame:
    """Write each run's ``visited`` set and rebuilt ``queue``, and return the queue."""
    visited = publish(queues.get_visited_pages(fetches), f"{output}/visited")
    return publish(
        queues.rebuild_queue(link_log, runs, visited, queue), f"{output}/queue"
    )


def extend_queue(
    link_log: DataFrame,
    runs: DataFrame,
    fetches: DataFrame,
    queue: DataFrame,
    output: str,
) -> DataFrame:
    """Write ``visit_queue`` with deduplicated new page links appended, and return the new links."""
    new_links = checkpoint(queues.new_page_links(link_log, runs, fetches, queue))
    new_entries = new_links.select(*PAGE_KEY, "first_found_at")
    publish(
        queue.select(*PAGE_KEY, "queued_at").union(new_entries), f"{output}/visit_queue"
    )
    return new_links
