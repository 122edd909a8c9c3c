"""Queries over links, crawl queues and the structure of the crawled sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.functions.text import FILLABLE
from doctriage.jobs import collect, crawl_state
from doctriage.operators import (
    anchors,
    extracts,
    links,
    pagerank,
    queues,
    reach,
    sketches,
)
from doctriage.operators.downloads import OK
from doctriage.operators.links import PAGE_KEY
from doctriage.sources.folder import DataFolder
from doctriage.sources.schemas import EXTRACTED_COLUMNS
from doctriage.sources.scratch import checkpoint, resolve_output_dir
from doctriage.sources.tables import publish


def collect_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Traverse each site within its budgets and write the text of discovered PDFs as shards."""
    tables = DataFolder(spark, data_dir).tables(
        "crawl_runs", "page_fetches", "pdf_extracts"
    )
    corpus = collect.collect_corpus(*tables, resolve_output_dir(spark, output))
    return corpus.select("run_id", "pdf_url", "from_page", *EXTRACTED_COLUMNS)


def collect_from_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Traverse each site within its budgets, parse the discovered PDFs' bytes and write shards."""
    tables = DataFolder(spark, data_dir).tables(
        "crawl_runs", "page_fetches", "pdf_downloads"
    )
    corpus = collect.collect_from_downloads(*tables, resolve_output_dir(spark, output))
    fillable = F.when(F.col("status") == OK, F.col("is_fillable") == FILLABLE)
    columns = ["run_id", "pdf_url", "from_page", "download_id", "text", "num_pages"]
    return corpus.select(*columns, fillable.alias("fillable"))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link target from the fetched HTML, in document order."""
    return anchors.extract_page_hrefs(DataFolder(spark, data_dir).table("page_fetches"))


def resolve_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve the links on fetched pages to absolute URLs and write each run's link graph."""
    graph = anchors.build_link_graph(DataFolder(spark, data_dir).table("page_fetches"))
    return publish(graph, f"{resolve_output_dir(spark, output)}/links")


def classify_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each discovered URL as non-web, off-site, skipped, a PDF or a page to visit."""
    return links.classify(*DataFolder(spark, data_dir).tables("link_log", "crawl_runs"))


def skip_word_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and PDFs excluded by each skip word."""
    return links.count_skip_word_exclusions(
        *DataFolder(spark, data_dir).tables("link_log", "crawl_runs")
    )


def distinct_pdf_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's distinct PDFs, where each was first seen and how many pages link to it."""
    link_log, runs = DataFolder(spark, data_dir).tables("link_log", "crawl_runs")
    linking_pages = F.count_distinct("from_page").alias("linking_pages")
    return links.distinct_pdf_links(link_log, runs, linking_pages)


def pdf_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PDFs added or removed between the last two crawls of each site."""
    return links.pdf_link_changes(
        *DataFolder(spark, data_dir).tables("link_log", "crawl_runs")
    )


def attach_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PDF link with its source page and text (null for failed or missing extracts)."""
    data = DataFolder(spark, data_dir)
    link_log, runs, attempts = data.tables("link_log", "crawl_runs", "pdf_extracts")
    pdfs = links.distinct_pdf_links(link_log, runs).drop("found_at")
    return extracts.with_last_attempt(pdfs, attempts)


def _load_crawl_state(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.tables("link_log", "crawl_runs", "page_fetches", "visit_queue")


def new_page_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enqueue the page links that are neither visited nor already queued."""
    return crawl_state.extend_queue(
        *_load_crawl_state(spark, data_dir), resolve_output_dir(spark, output)
    )


def resume_crawl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the queue of each stopped crawl, so that no page is fetched twice."""
    return crawl_state.resume_crawl(
        *_load_crawl_state(spark, data_dir), resolve_output_dir(spark, output)
    )


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose fetch attempts all failed, with the pages that link to them."""
    return queues.dead_links(
        *DataFolder(spark, data_dir).tables("page_fetches", "link_log")
    )


def assign_pdf_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run's PDF links to its workers in discovery order, within budget."""
    return queues.assign_pdf_workers(
        *DataFolder(spark, data_dir).tables("link_log", "crawl_runs")
    )


def crawler_page_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawler's page budget usage and its last page within budget."""
    return queues.compute_crawler_budget_usage(
        *DataFolder(spark, data_dir).tables("page_fetches", "crawl_runs")
    )


def pdf_worker_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each PDF worker's budget usage and its number of PDFs with no extracted text."""
    return queues.compute_worker_budget_usage(
        *DataFolder(spark, data_dir).tables("pdf_extracts", "crawl_runs")
    )


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's visited, failed and pending pages and its discovered PDF links."""
    return queues.summarize_runs(*_load_crawl_state(spark, data_dir))


def crawl_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's breadth-first visit order, up to its page budget."""
    return reach.crawl_order(
        *DataFolder(spark, data_dir).tables("link_log", "crawl_runs")
    )


def pdf_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest click path from the start page to each PDF."""
    return reach.find_pdf_click_paths(
        *DataFolder(spark, data_dir).tables("link_log", "crawl_runs")
    )


def crawl_yield_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and newly discovered PDFs at each crawl depth."""
    return reach.compute_yield_by_depth(
        *DataFolder(spark, data_dir).tables("link_log", "crawl_runs")
    )


def unreachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live pages that are unreachable from the start page, with the cause."""
    data = DataFolder(spark, data_dir)
    return reach.find_unreachable_pages(
        *data.tables("link_log", "crawl_runs", "page_fetches")
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank within each run, so the next crawl can prioritize central pages."""
    link_log, runs = DataFolder(spark, data_dir).tables("link_log", "crawl_runs")
    return pagerank.compute_page_rank(links.filter_crawlable_page_links(link_log, runs))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs and linking pages, per run and overall."""
    return sketches.estimate_distinct_urls(
        DataFolder(spark, data_dir).table("link_log")
    )


def approx_visited_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the visited URLs and probe it with every discovered URL."""
    fetches, link_log = DataFolder(spark, data_dir).tables("page_fetches", "link_log")
    bloom_filter = sketches.build_bloom_filter(
        checkpoint(queues.get_visited_pages(fetches)), PAGE_KEY
    )
    published_filter = publish(
        bloom_filter, f"{resolve_output_dir(spark, output)}/visited_filter"
    )
    discovered_urls = (
        link_log.select(*PAGE_KEY).filter(F.col("url").isNotNull()).distinct()
    )
    return sketches.probe_bloom_filter(
        published_filter, discovered_urls, "maybe_visited"
    )
