"""Extract links from fetched pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions import html, urls
from doctriage.operators.partitions import repartition_small_input


def fetch_succeeded() -> Column:
    """Check whether a fetch returned HTTP 200. A null status means the server was unreachable."""
    return F.col("http_status").eqNullSafe(200)


def _extract_hrefs(fetches: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from successful fetches, with ``hrefs`` replacing the large HTML body."""
    pages = repartition_small_input(
        fetches.filter(fetch_succeeded()).select(*columns, "html")
    )
    return pages.select(*columns, html.extract_hrefs(F.col("html")).alias("hrefs"))


def _resolve_hrefs(pages: DataFrame) -> DataFrame:
    url = F.col("url")
    return (
        pages.select(
            "run_id",
            url.alias("from_page"),
            urls.parse_base_url(url).alias("base"),
            "hrefs",
        )
        # A plain explode would add a filter on the array size, which parses the page again.
        .withColumn("href", F.explode_outer("hrefs"))
        .filter(F.col("href").isNotNull())
        .withColumn("url", urls.resolve_url(F.col("base"), F.col("href")))
        .select(
            "run_id",
            "from_page",
            urls.remove_dot_segments(url, F.col("href")).alias("url"),
        )
    )


def extract_page_hrefs(fetches: DataFrame) -> DataFrame:
    """Return the raw hrefs of each successful fetch, numbered in page order."""
    return (
        _extract_hrefs(fetches, "fetch_id")
        .distinct()
        .select("fetch_id", F.posexplode_outer("hrefs").alias("position", "href"))
        .filter(F.col("href").isNotNull())
        .withColumn("position", F.col("position") + 1)
    )


def extract_page_links(fetches: DataFrame) -> DataFrame:
    """Return ``run_id``, ``from_page`` and the absolute ``url`` per anchor in successful fetches.

    Duplicate fetch rows produce duplicate links. This is stateless, so it also works on streams.
    """
    return _resolve_hrefs(_extract_hrefs(fetches, "run_id", "url"))


def build_link_graph(fetches: DataFrame) -> DataFrame:
    """Return each run's distinct links with their anchor counts."""
    links = _resolve_hrefs(
        _extract_hrefs(fetches, "fetch_id", "run_id", "url").distinct()
    )
    return links.groupBy("run_id", "from_page", "url").agg(
        F.count("*").alias("n_links")
    )
