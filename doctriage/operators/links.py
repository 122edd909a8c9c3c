"""Classify and filter links according to the crawl rules.

Sites repeat their menus on every page, so the link log contains many duplicate URLs. Where it does
not affect the result, the log is deduplicated by URL before the rules are evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions import urls
from doctriage.functions.binding import evaluate_once
from doctriage.functions.urls import SKIP_WORDS
from doctriage.operators.joins import lookup_join
from doctriage.operators.ordering import top_n_per_group
from doctriage.sources.scratch import checkpoint

PAGE_KEY = ["run_id", "url"]


def with_url_attributes(
    links: DataFrame, skip_words: Sequence[str] = SKIP_WORDS
) -> DataFrame:
    """Derive the crawl rule inputs from ``url``: ``is_web``, ``host``, ``skipped`` and ``is_pdf``."""
    lowercase_url = F.col("lowered")
    return links.withColumn("lowered", evaluate_once(F.lower("url"))).withColumns(
        {
            "is_web": urls.is_web_url(lowercase_url),
            "host": urls.extract_web_host(lowercase_url),
            "skipped": urls.has_skip_word(lowercase_url, skip_words),
            "is_pdf": urls.is_pdf(lowercase_url),
        }
    )


def _with_run_site(
    links: DataFrame, runs: DataFrame, keys_like: DataFrame | None
) -> DataFrame:
    sites = runs.select(
        "run_id", urls.normalize_host(F.col("site_domain")).alias("site")
    )
    return lookup_join(links, sites, ["run_id"], keys_like=keys_like)


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows whose ``run_id`` appears in ``runs``."""
    return lookup_join(df, runs.select("run_id"), ["run_id"], "semi")


def filter_crawlable_links(
    links: DataFrame,
    runs: DataFrame,
    skip_words: Sequence[str] = SKIP_WORDS,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return the on-site links that contain no skip words, with an added ``is_pdf`` column."""
    candidates = with_url_attributes(links, skip_words).filter(
        F.col("is_web") & ~F.col("skipped")
    )
    links_with_site = _with_run_site(
        candidates, runs, links if keys_like is None else keys_like
    )
    return links_with_site.filter(F.col("host") == F.col("site")).select(
        *links.columns, "is_pdf"
    )


def filter_crawlable_page_links(links: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the crawlable non-PDF links."""
    return filter_crawlable_links(links, runs).filter(~F.col("is_pdf")).drop("is_pdf")


def filter_crawlable_pdf_links(links: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the crawlable PDF links, with ``url`` renamed to ``pdf_url``."""
    pdf_links = filter_crawlable_links(links, runs).filter("is_pdf")
    return pdf_links.drop("is_pdf").withColumnRenamed("url", "pdf_url")


def filter_pdf_links(links: DataFrame) -> DataFrame:
    """Return links to PDFs on any website. Needs no join and supports streaming DataFrames."""
    return (
        with_url_attributes(links)
        .filter(F.col("is_web") & F.col("is_pdf"))
        .select(*links.columns)
    )


def deduplicate_links(link_log: DataFrame) -> DataFrame:
    """Return one row per run and URL, with its earliest ``found_at``."""
    return link_log.groupBy(*PAGE_KEY).agg(F.min("found_at").alias("found_at"))


def classify(
    link_log: DataFrame, runs: DataFrame, skip_words: Sequence[str] = SKIP_WORDS
) -> DataFrame:
    """Classify each run's URLs by the crawl rules and count the distinct links to each."""
    verdict = (
        F.when(~F.col("is_web"), "not_web")
        .when(F.col("host") != F.col("site"), "off_domain")
        .when(F.col("skipped"), "skipped")
        .when(F.col("is_pdf"), "pdf")
        .otherwise("page")
    )
    link_counts = (
        link_log.filter(F.col("url").isNotNull())
        .groupBy(*PAGE_KEY)
        .agg(F.count_distinct("link_id").alias("n_links"))
    )
    enriched = _with_run_site(
        with_url_attributes(link_counts, skip_words), runs, link_log
    )
    return enriched.select(*PAGE_KEY, verdict.alias("verdict"), "n_links")


def count_skip_word_exclusions(
    link_log: DataFrame, runs: DataFrame, skip_words: Sequence[str] = SKIP_WORDS
) -> DataFrame:
    """Count the on-site pages and PDFs each skip word excludes, and how many match only that word."""
    words = F.lit([word.lower() for word in skip_words])
    on_site_links = filter_crawlable_links(
        link_log.select(*PAGE_KEY).distinct(), runs, (), keys_like=link_log
    )
    exclusions = (
        with_url_attributes(on_site_links, skip_words)
        .filter("skipped")
        .withColumn("causes", F.filter(words, F.col("lowered").contains))
        .select(
            F.explode_outer("causes").alias("word"),
            "is_pdf",
            F.size("causes").alias("causes"),
        )
    )
    all_words = link_log.sparkSession.tvf.explode(words).toDF("word")
    return (
        exclusions.unionByName(all_words, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.count_if(~F.col("is_pdf")).alias("pages"),
            F.count_if("is_pdf").alias("pdfs"),
            F.count_if(F.col("causes") == 1).alias("sole_cause"),
        )
    )


def distinct_pdf_links(
    link_log: DataFrame, runs: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per run and PDF, with where and when it was first seen and any ``aggregates``."""
    first_page = F.min_by("from_page", F.struct("found_at", "link_id"))
    deduplicated = (
        filter_pdf_links(link_log)
        .groupBy(*PAGE_KEY)
        .agg(
            first_page.alias("from_page"),
            F.min("found_at").alias("found_at"),
            *aggregates,
        )
    )
    return filter_crawlable_pdf_links(deduplicated, runs)


def pdf_link_changes(link_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the PDFs added or removed between each site's two most recent crawls."""
    runs_with_site = runs.withColumn("site", urls.normalize_host(F.col("site_domain")))
    latest_runs = top_n_per_group(
        runs_with_site, 2, [F.desc("started_at"), F.desc("run_id")], ["site"]
    )
    new_run, old_run = (
        F.max(F.when(F.col("position") == n, F.col("run_id"))) for n in (1, 2)
    )
    run_pairs = checkpoint(
        latest_runs.groupBy("site")
        .agg(old_run.alias("old_run_id"), new_run.alias("new_run_id"))
        .filter(F.col("old_run_id").isNotNull())
        .withColumn("run_id", F.explode(F.array("old_run_id", "new_run_id")))
    )
    run_links = lookup_join(
        link_log.select(*PAGE_KEY), run_pairs, ["run_id"]
    ).distinct()
    is_on_site = F.col("is_web") & (F.col("host") == F.col("site"))
    is_new_run = F.col("run_id") == F.col("new_run_id")
    return (
        with_url_attributes(run_links)
        .filter(F.col("is_pdf") & is_on_site & ~F.col("skipped"))
        .groupBy("site", F.col("url").alias("pdf_url"), "old_run_id", "new_run_id")
        .agg(
            F.bool_or(is_new_run).alias("in_new"),
            F.bool_or(~is_new_run).alias("in_old"),
        )
        .filter(F.col("in_new") != F.col("in_old"))
        .withColumn("change", F.when(F.col("in_new"), "added").otherwise("removed"))
        .select("site", "pdf_url", "change", "old_run_id", "new_run_id")
    )
