"""Crawl state tracking: visited, pending and failed URLs, and budget usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.operators import links
from doctriage.operators.anchors import fetch_succeeded
from doctriage.operators.joins import lookup_join
from doctriage.operators.links import PAGE_KEY
from doctriage.operators.ordering import with_row_number
from doctriage.sources.scratch import checkpoint

# The last PDF worker of a run may process this many PDFs beyond the per-worker budget.
LAST_WORKER_EXTRA = 20


def page_budget() -> Column:
    """Return the maximum number of pages a run may visit, based on its ``crawl_runs`` columns."""
    return F.col("web_processes").cast("long") * F.col("pages_per_process")


def pdf_worker_for_position(queue_position: Column) -> Column:
    """Return the worker for a position in a run's PDF queue, or null if all budgets are exhausted.

    PDFs are assigned round-robin up to the per-worker budget. Overflow goes to the last worker.
    """
    num_workers = F.col("pdf_processes")
    base_capacity = num_workers.cast("long") * F.col("pdfs_per_process")
    round_robin_worker = ((queue_position - 1) % num_workers + 1).cast("int")
    return F.when(queue_position <= base_capacity, round_robin_worker).when(
        queue_position <= base_capacity + LAST_WORKER_EXTRA, num_workers
    )


def with_budgets(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the worker counts and budgets of each row's run; rows of unknown runs are dropped."""
    budgets = runs.select(
        "run_id",
        "web_processes",
        "pages_per_process",
        "pdf_processes",
        "pdfs_per_process",
    )
    return lookup_join(df, budgets, ["run_id"])


def get_visited_pages(fetches: DataFrame) -> DataFrame:
    """Return the distinct URLs each run attempted to fetch, whether or not it succeeded."""
    return fetches.select(*PAGE_KEY).distinct()


def new_page_links(
    link_log: DataFrame, runs: DataFrame, fetches: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return the page links that their run has neither fetched nor queued.

    Few links are new, so they are identified first and only their log rows are shuffled to count.
    """
    known_pages = fetches.select(*PAGE_KEY).union(queue.select(*PAGE_KEY)).distinct()
    pages = links.filter_crawlable_page_links(links.deduplicate_links(link_log), runs)
    new_pages = checkpoint(pages.join(known_pages, PAGE_KEY, "anti"))
    return (
        lookup_join(link_log.select(*PAGE_KEY, "link_id"), new_pages, PAGE_KEY)
        .groupBy(*PAGE_KEY, F.col("found_at").alias("first_found_at"))
        .agg(F.count_distinct("link_id").alias("n_links"))
    )


def rebuild_queue(
    link_log: DataFrame, runs: DataFrame, visited: DataFrame, queue: DataFrame
) -> DataFrame:
    """Rebuild each run's FIFO queue of unvisited pages, flagging those within its page budget."""
    candidates = (
        runs.select("run_id", "start_page", "started_at")
        .union(queue.select(*PAGE_KEY, "queued_at"))
        .union(
            links.filter_crawlable_page_links(links.deduplicate_links(link_log), runs)
        )
        .toDF(*PAGE_KEY, "seen_at")
    )
    pending = (
        candidates.groupBy(*PAGE_KEY)
        .agg(F.min("seen_at").alias("first_seen"))
        .join(visited, PAGE_KEY, "anti")
    )
    ordered = with_row_number(
        pending, "queue_position", ["first_seen", "url"], ["run_id"]
    )

    visit_counts = visited.groupBy("run_id").agg(F.count("*").alias("spent"))
    remaining = (page_budget() - F.coalesce("spent", F.lit(0))).alias("budget_left")
    budgets = checkpoint(
        runs.join(visit_counts, "run_id", "left").select("run_id", remaining)
    )
    within_budget = (F.col("queue_position") <= F.col("budget_left")).alias(
        "within_budget"
    )
    return lookup_join(ordered, budgets, ["run_id"]).select(
        *ordered.columns, within_budget
    )


def dead_links(fetches: DataFrame, link_log: DataFrame) -> DataFrame:
    """Return URLs whose fetches all failed in a run, with a count and example of linking pages."""
    dead_links = checkpoint(
        fetches.select("fetch_id", *PAGE_KEY, "fetched_at", "http_status")
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias(
                "last_status"
            ),
            F.max("fetched_at").alias("last_tried_at"),
            F.bool_or(fetch_succeeded()).alias("alive"),
        )
        .filter(~F.col("alive"))
        .drop("alive")
    )
    inlink_stats = (
        lookup_join(link_log, dead_links.select(*PAGE_KEY), PAGE_KEY, "semi")
        .groupBy(*PAGE_KEY)
        .agg(
            F.count_distinct("from_page").alias("linking_pages"),
            F.min("from_page").alias("example_page"),
        )
    )
    return dead_links.join(inlink_stats, PAGE_KEY, "left").fillna(0, ["linking_pages"])


def assign_pdf_workers(link_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign each run's PDF links to workers in arrival order; the worker is null if over budget."""
    pdf_links = links.filter_crawlable_pdf_links(
        links.deduplicate_links(link_log), runs
    )
    queue = with_row_number(
        pdf_links, "queue_position", ["found_at", "pdf_url"], ["run_id"]
    )
    worker = pdf_worker_for_position(F.col("queue_position"))
    return with_budgets(queue, runs).select(
        "run_id",
        "pdf_url",
        "queue_position",
        worker.isNotNull().alias("accepted"),
        worker.alias("worker"),
    )


def compute_crawler_budget_usage(fetches: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each crawler's distinct and over-budget page counts, and last page within budget."""
    crawler_key = ["run_id", "crawler"]
    pages = fetches.groupBy(*crawler_key, "url").agg(
        F.min("fetched_at").alias("first_at")
    )
    ordered = with_budgets(
        with_row_number(pages, "page_no", ["first_at", "url"], crawler_key), runs
    )
    within_budget = F.col("page_no") <= F.col("pages_per_process")
    return ordered.groupBy(*crawler_key).agg(
        F.count("*").alias("pages"),
        F.count_if(~within_budget).alias("over_budget"),
        F.max_by("url", F.when(within_budget, F.col("page_no"))).alias("last_url"),
        F.max(F.when(within_budget, F.col("first_at"))).alias("last_at"),
    )


def compute_worker_budget_usage(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each worker's budget and distinct PDF counts: total, over budget and without text."""
    worker_key = ["run_id", "worker"]
    usage = (
        extracts.filter(F.col("pdf_url").isNotNull())
        .groupBy(*worker_key, "pdf_url")
        .agg(F.count("text").alias("texts"))
        .groupBy(*worker_key)
        .agg(
            F.count("*").alias("pdfs"),
            F.count_if(F.col("texts") == 0).alias("without_text"),
        )
    )
    extra_budget = F.when(
        F.col("worker") == F.col("pdf_processes"), LAST_WORKER_EXTRA
    ).otherwise(0)
    budget = F.col("pdfs_per_process").cast("long") + extra_budget
    return usage.join(runs, "run_id").select(
        *worker_key,
        budget.alias("budget"),
        "pdfs",
        F.greatest(F.col("pdfs") - budget, F.lit(0)).alias("over_budget"),
        "without_text",
    )


def summarize_runs(
    link_log: DataFrame, runs: DataFrame, fetches: DataFrame, queue: DataFrame
) -> DataFrame:
    """Count each run's fetched, failed and pending pages and its distinct PDF links."""
    crawlable = links.filter_crawlable_links(
        link_log.select(*PAGE_KEY).distinct(), runs, keys_like=link_log
    )
    url_roles = (
        crawlable.select(
            *PAGE_KEY, F.when(F.col("is_pdf"), "pdf").otherwise("wanted").alias("role")
        )
        .union(runs.select("run_id", "start_page", F.lit("wanted")))
        .union(queue.select(*PAGE_KEY, F.lit("wanted")))
        .union(
            fetches.select(
                *PAGE_KEY, F.when(fetch_succeeded(), "got").otherwise("refused")
            )
        )
    )
    roles = ("pdf", "wanted", "got", "refused")
    is_pdf, is_discovered, has_succeeded, has_failed = map(F.col, roles)
    return (
        url_roles.groupBy(*PAGE_KEY)
        .agg(*(F.bool_or(F.col("role") == role).alias(role) for role in roles))
        .groupBy("run_id")
        .agg(
            F.count_if(has_succeeded).alias("visited"),
            F.count_if(has_failed & ~has_succeeded).alias("failed"),
            F.count_if(is_discovered & ~has_succeeded & ~has_failed).alias("waiting"),
            F.count_if(is_pdf).alias("pdf_links"),
        )
        .join(runs.select("run_id", page_budget().alias("page_budget")), "run_id")
    )
