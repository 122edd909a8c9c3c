"""Reachability from a crawl's start page: visit order, shortest paths and unreachable pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.functions import urls
from doctriage.operators import queues
from doctriage.operators.anchors import fetch_succeeded
from doctriage.operators.joins import lookup_join
from doctriage.operators.links import PAGE_KEY, filter_crawlable_links, filter_by_runs
from doctriage.operators.ordering import (
    block_id,
    with_row_number,
    with_running_aggregates,
)
from doctriage.operators.walk import traverse_links, with_paths
from doctriage.sources.scratch import checkpoint


def with_visit_order(reached: DataFrame, runs: DataFrame) -> DataFrame:
    """Number traversed pages with ``visit_no``, marking those within budget as ``visited``."""
    pages = reached.filter(~F.col("is_pdf")).select(*PAGE_KEY, "depth")
    ordered = with_row_number(pages, "visit_no", ["depth", "url"], ["run_id"])
    is_visited = (F.col("visit_no") <= queues.page_budget()).alias("visited")
    return queues.with_budgets(ordered, runs).select(*ordered.columns, is_visited)


def crawl_order(link_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages each run visits within its budget, numbered by depth and then URL."""
    page_links = filter_crawlable_links(link_log, runs).filter(~F.col("is_pdf"))
    reached = checkpoint(
        traverse_links(runs, page_links, page_budget=queues.page_budget())
    )
    return with_visit_order(reached, runs).filter("visited").drop("visited")


def select_pdfs_within_budget(
    reached: DataFrame, pages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the PDFs on visited ``pages`` that fit the worker budgets, each with its ``worker``.

    The traversal attributes a PDF to its first-visited linking page, so only that page matters.
    """
    visits = pages.filter("visited").select(
        "run_id", F.col("url").alias("from_page"), "visit_no"
    )
    pdfs = reached.filter("is_pdf").select(
        "run_id", "from_page", F.col("url").alias("pdf_url")
    )
    discovered_pdfs = lookup_join(pdfs, visits, ["run_id", "from_page"])
    queue = with_row_number(
        discovered_pdfs, "queue_position", ["visit_no", "pdf_url"], ["run_id"]
    )
    worker = queues.pdf_worker_for_position(F.col("queue_position")).alias("worker")
    return (
        queues.with_budgets(queue, runs)
        .select("run_id", "pdf_url", "from_page", "queue_position", worker)
        .filter(F.col("worker").isNotNull())
    )


def find_failed_visits(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return visited pages that have no successful fetch.

    The ``reason`` is ``dead`` if the server responded, otherwise ``never_reached``.
    """
    outcomes = fetches.groupBy(*PAGE_KEY).agg(
        F.bool_or(fetch_succeeded()).alias("alive"),
        F.count("http_status").alias("answers"),
    )
    reason = F.when(F.col("answers") > 0, "dead").otherwise("never_reached")
    return (
        pages.filter("visited")
        .join(outcomes, PAGE_KEY, "left")
        .filter(~F.col("alive").eqNullSafe(True))
        .select(*PAGE_KEY, reason.alias("reason"))
    )


def find_pdf_click_paths(link_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the shortest path from the start page to each PDF."""
    reached = traverse_links(runs, filter_crawlable_links(link_log, runs))
    return with_paths(
        reached.filter("is_pdf"), reached.filter(~F.col("is_pdf"))
    ).select(
        "run_id", F.col("url").alias("pdf_url"), F.col("depth").alias("clicks"), "path"
    )


def compute_yield_by_depth(link_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count pages and the PDFs first linked from them per run and depth, with running totals."""
    is_pdf = F.col("is_pdf")
    depth_counts = checkpoint(
        traverse_links(runs, filter_crawlable_links(link_log, runs))
        .groupBy("run_id", (F.col("depth") - is_pdf.cast("int")).alias("depth"))
        .agg(F.count_if(~is_pdf).alias("pages"), F.count_if(is_pdf).alias("new_pdfs"))
    )
    sums = {"pages_so_far": F.col("pages"), "pdfs_so_far": F.col("new_pdfs")}
    return with_running_aggregates(
        depth_counts,
        ["depth"],
        group=["run_id"],
        sums=sums,
        block=block_id(F.col("depth")),
    )


def find_unreachable_pages(
    link_log: DataFrame, runs: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return live pages that are unreachable through crawlable links.

    The ``cause`` is ``skip_words`` if a page is reachable without that filter, else ``unlinked``.
    """
    # Traverse two variants of each run in the same passes: with and without the skip-word filter.
    filter_modes = F.explode(F.lit([True, False]))
    variant_key = F.struct("run_id", "by_the_rules")
    links = filter_crawlable_links(link_log, runs, skip_words=()).filter(
        ~F.col("is_pdf")
    )
    links = links.withColumn("by_the_rules", filter_modes).withColumn(
        "run_id", variant_key
    )
    links = links.filter(~(F.col("by_the_rules") & urls.has_skip_word(F.lower("url"))))
    reached = traverse_links(
        runs.withColumn("by_the_rules", filter_modes).withColumn("run_id", variant_key),
        links,
    )

    reachability = reached.groupBy("run_id.run_id", "url").agg(
        F.max("run_id.by_the_rules").alias("found")
    )
    live_pages = filter_by_runs(
        fetches.filter(fetch_succeeded()).select(*PAGE_KEY), runs
    ).distinct()
    unreachable = live_pages.join(reachability, PAGE_KEY, "left").filter(
        ~F.col("found").eqNullSafe(True)
    )
    cause = F.when(F.isnull("found"), "unlinked").otherwise("skip_words")
    return unreachable.select(*PAGE_KEY, cause.alias("cause"))
