"""PageRank within each run's link graph.

In each iteration, a page distributes a ``DAMPING`` fraction of its rank over its outgoing links. The
remainder, including all the rank of dangling pages, is redistributed uniformly as a base rank, so
a run's ranks always sum to 1.

Propagation is linear, so the loop needs no per-run totals. It starts every page at 1 and propagates
these values one hop per iteration, producing the terms of a power series. The result is a weighted
sum in which term k is scaled by the base rank from k iterations before the last. The base ranks are
derived from the total mass of each term.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.operators.joins import lookup_join
from doctriage.operators.link_layout import SOURCE, laid_out
from doctriage.operators.links import PAGE_KEY
from doctriage.sources.scratch import stage_to_parquet

DAMPING = 0.85
ITERATIONS = 20

_log = logging.getLogger(__name__)


def compute_page_rank(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute ``importance`` for each source and target page, ignoring duplicates and self-links."""
    non_self_links = links.filter(F.col("from_page") != F.col("url"))
    edges = stage_to_parquet(non_self_links.select(*SOURCE, "url").distinct())
    edge_weights = stage_to_parquet(
        edges.groupBy(*SOURCE).agg((DAMPING / F.count("*")).alias("share"))
    )
    pages = edges.select(
        "run_id", F.explode(F.array("from_page", "url")).alias("url")
    ).distinct()
    terms = [
        stage_to_parquet(pages.withColumns({"value": F.lit(1.0), "step": F.lit(0)}))
    ]
    incoming_rank = F.sum(F.col("value") * F.col("share")).alias("value")
    next_step = (F.max("step") + 1).alias("step")
    with laid_out(lookup_join(edges, edge_weights, SOURCE)) as join_links:
        for iteration in range(1, iterations + 1):
            _log.info("ranking pages: iteration %d of %d", iteration, iterations)
            contributions = join_links(terms[-1].withColumnRenamed("url", "from_page"))
            terms.append(
                stage_to_parquet(
                    contributions.groupBy(*PAGE_KEY).agg(incoming_rank, next_step)
                )
            )

    all_terms = reduce(DataFrame.union, terms)
    terms_with_base_ranks = lookup_join(
        all_terms,
        stage_to_parquet(_compute_base_ranks(all_terms, iterations)),
        ["run_id"],
    )
    importance = F.sum(F.col("value") * F.col("shares")[F.col("step")])
    return terms_with_base_ranks.groupBy(*PAGE_KEY).agg(importance.alias("importance"))


def _compute_base_ranks(terms: DataFrame, iterations: int) -> DataFrame:
    """Return each run's uniform per-page base rank for every iteration, latest first."""
    step_masses = terms.groupBy("run_id", "step").agg(F.sum("value").alias("size"))
    mass_by_step = F.map_from_entries(F.collect_list(F.struct("step", "size"))).alias(
        "sizes"
    )

    def prepend_base_rank(base_ranks: Column, _: Column) -> Column:
        propagated_masses = F.transform(
            base_ranks, lambda base_rank, step: base_rank * F.col("sizes")[step + 1]
        )
        residual_mass = F.aggregate(
            propagated_masses, F.lit(1.0), lambda acc, mass: acc - F.zeroifnull(mass)
        )
        return F.array_prepend(base_ranks, residual_mass / F.col("sizes")[0])

    steps = F.sequence(F.lit(0), F.lit(iterations))
    empty_array = F.array().cast("array<double>")
    base_ranks = F.aggregate(steps, empty_array, prepend_base_rank).alias("shares")
    return step_masses.groupBy("run_id").agg(mass_by_step).select("run_id", base_ranks)
