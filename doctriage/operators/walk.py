"""Breadth-first search (BFS) from the start pages of all runs at once, with no depth limit.

Links are organized by source page. Each level joins only the previous level's pages (the frontier)
to the links, and is checkpointed with a parent pointer for each page. PDFs are leaf nodes, so they
are joined once, at the end.

Most pages are close to the start page, but a few chains continue for many levels. When the frontier
becomes small, the links are pruned to those that can still reach an unvisited page. Later levels
then scan neither the pruned links nor the pages visited before pruning.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.operators.joins import (
    get_broadcast_threshold,
    fits_in_memory,
    lookup_join,
)
from doctriage.operators.link_layout import SOURCE, laid_out
from doctriage.operators.links import PAGE_KEY, filter_by_runs
from doctriage.sources.scratch import stage_to_parquet

CheckpointFn = Callable[[str, Callable[[], DataFrame]], DataFrame]

# Fan-in for tiered compaction: this many tables in one tier are merged into one in the next.
_TABLES_PER_MERGE = 8

# Pruning is worthwhile once the current links have reached this many pages and the latest level
# contains less than this fraction of them.
PAGES_BEFORE_NARROWING = 100_000
_THIN_LEVEL_SHARE = 1 / 8

_log = logging.getLogger(__name__)


def _checkpoint_to_scratch(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return stage_to_parquet(build())


def traverse_links(
    runs: DataFrame,
    links: DataFrame,
    *,
    page_budget: Column | None = None,
    keep: CheckpointFn = _checkpoint_to_scratch,
) -> DataFrame:
    """Return every page and PDF reachable from its run's ``start_page``.

    ``links`` has ``run_id``, ``from_page``, ``url`` and ``is_pdf``. The result has the same columns
    plus ``depth``, the shortest path length. Its ``from_page`` is the shallowest page that links to
    ``url``, with ties broken by code point order, and is null for the start page.

    ``page_budget`` is an optional expression over the columns of ``runs``. A run's traversal stops
    after the level that exhausts the budget, and includes the PDFs linked from the visited pages.

    ``keep`` checkpoints each level by name; pass ``Steps.keep`` to make the traversal resumable.
    """
    edges = keep(
        "walk/links", lambda: links.select(*SOURCE, "url", "is_pdf").dropna().distinct()
    )
    starts = runs.select(
        "run_id",
        F.col("start_page").alias("url"),
        F.lit(None).cast("string").alias("from_page"),
        (F.lit(None) if page_budget is None else page_budget)
        .cast("long")
        .alias("pages_left"),
        F.lit(0).alias("depth"),
    )
    level = keep("walk/level0", lambda: starts)
    apply_budget = (
        (lambda pages: pages) if page_budget is None else _make_budget_filter(level)
    )
    active_links = edges.filter(~F.col("is_pdf")).drop("is_pdf")
    completed_tables, tables, depths = [], [level], itertools.count(1)

    def build_next_level() -> DataFrame:
        frontier = apply_budget(level).select(
            "run_id", F.col("url").alias("from_page"), "pages_left"
        )
        return _unseen(expand(frontier), _union_all(tables)).withColumn(
            "depth", F.lit(depth)
        )

    def prune_active_links() -> DataFrame:
        return _prune_links(
            active_links, apply_budget(level), _union_all([*tables, level])
        )

    while True:
        with laid_out(active_links) as expand:
            num_visited = 0
            for num_levels, depth in enumerate(depths, start=2):
                level = keep(f"walk/level{depth}", build_next_level)
                level_size = level.count()
                num_visited += level_size
                if not level_size or num_visited >= max(
                    PAGES_BEFORE_NARROWING, level_size / _THIN_LEVEL_SHARE
                ):
                    break
                _log.info("walked to depth %d", depth)
                tables.append(level)
                _compact_recent_tables(tables, num_levels)
        completed_tables += tables
        if not level_size:
            break
        _log.info("walked to depth %d, narrowing the links", depth)
        active_links, tables = keep(f"walk/links{depth}", prune_active_links), [level]

    pages = _union_all(completed_tables).drop("pages_left")
    pdfs = _first_pdf_links(edges.filter("is_pdf"), pages).withColumn(
        "is_pdf", F.lit(True)
    )
    return pages.withColumn("is_pdf", F.lit(False)).unionByName(pdfs)


def with_paths(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a ``path`` column listing the ``pages`` from the start page to each row's ``from_page``.

    Uses pointer jumping: each iteration doubles the length of each page's resolved path.
    """
    partial_paths = pages.select(*PAGE_KEY, "from_page", F.array("url").alias("path"))

    def extend_paths(df: DataFrame) -> DataFrame:
        segment = F.struct("from_page", "path").alias("above")
        ancestors = partial_paths.select(
            "run_id", F.col("url").alias("from_page"), segment
        )
        path = F.coalesce(F.concat("above.path", "path"), "path")
        joined = lookup_join(df, ancestors, SOURCE, "left")
        extended = joined.withColumns(
            {"from_page": F.col("above.from_page"), "path": path}
        )
        return extended.drop("above")

    for _ in range((pages.agg(F.max("depth")).first()[0] or 0).bit_length()):
        partial_paths = stage_to_parquet(extend_paths(partial_paths).hint("rebalance"))
    return extend_paths(
        targets.withColumn("path", F.array().cast("array<string>"))
    ).drop("from_page")


def _make_budget_filter(starts: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that deducts a level's pages from run budgets and drops exhausted runs."""
    can_broadcast = fits_in_memory(
        starts.select("run_id", "pages_left"),
        get_broadcast_threshold(starts.sparkSession),
    )

    def apply_budget(level: DataFrame) -> DataFrame:
        budgets = level.groupBy("run_id").agg(
            (F.max("pages_left") - F.count("*")).alias("pages_left")
        )
        budgets = budgets.filter(F.col("pages_left") > 0)
        pages = level.drop("pages_left")
        if can_broadcast:
            return pages.join(F.broadcast(budgets), "run_id")
        return lookup_join(pages, stage_to_parquet(budgets), ["run_id"])

    return apply_budget


def _unseen(links: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the distinct link targets not in ``seen``, each with its minimum ``from_page``."""
    combined = links.unionByName(
        seen.select(*PAGE_KEY, "depth"), allowMissingColumns=True
    )
    min_exprs = (
        F.min(name).alias(name) for name in ("from_page", "pages_left", "depth")
    )
    return combined.groupBy(*PAGE_KEY).agg(*min_exprs).filter(F.isnull("depth"))


def _prune_links(links: DataFrame, frontier: DataFrame, seen: DataFrame) -> DataFrame:
    """Keep links whose run still has a ``frontier`` and whose target is not in ``seen``."""
    active_runs = stage_to_parquet(frontier.select("run_id").distinct())
    visited = stage_to_parquet(
        filter_by_runs(seen.select(*PAGE_KEY), active_runs).hint("rebalance")
    )
    return lookup_join(
        filter_by_runs(links, active_runs), visited, PAGE_KEY, "anti"
    ).hint("rebalance")


def _compact_recent_tables(tables: list[DataFrame], num_levels: int) -> None:
    while num_levels % _TABLES_PER_MERGE == 0:
        merged = _union_all(tables[-_TABLES_PER_MERGE:])
        tables[-_TABLES_PER_MERGE:] = [stage_to_parquet(merged.hint("rebalance"))]
        num_levels //= _TABLES_PER_MERGE


def _union_all(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _first_pdf_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    child_depth = (F.col("depth") + 1).alias("depth")
    depths = pages.select("run_id", F.col("url").alias("from_page"), child_depth)
    nearest_parent = F.min(F.struct("depth", "from_page")).alias("first")
    reachable_pdfs = (
        lookup_join(links, depths, SOURCE).groupBy(*PAGE_KEY).agg(nearest_parent)
    )
    return reachable_pdfs.select(*PAGE_KEY, "first.*")
