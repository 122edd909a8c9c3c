"""Tests that approximate queries stay within their error bounds of the exact results."""

import bisect
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from doctriage.operators import evaluation, sketches, vocabulary
from doctriage.plans import corpus, crawl, quality, quality_sql, terms, terms_sql
from doctriage.sources.tables import publish
from tests.support import rows


def test_distinct_url_estimates(spark, folder):
    links_by_run = defaultdict(list, {None: []})
    for link in rows.read(folder, "link_log"):
        links_by_run[link["run_id"]].append(link)
        links_by_run[None].append(link)
    actual = rows.to_dicts(crawl.approx_distinct_urls(spark, folder))
    assert Counter(row["run_id"] for row in actual) == Counter(list(links_by_run))
    for row in actual:
        links = links_by_run[row["run_id"]]
        assert row["n_rows"] == len(links)
        for estimate_col, source_col in (
            ("approx_urls", "url"),
            ("approx_pages", "from_page"),
        ):
            exact = len({link[source_col] for link in links} - {None})
            assert row[estimate_col] == pytest.approx(exact, rel=0.03)


def test_distinct_url_estimates_for_high_cardinality_and_all_null_columns(spark):
    url = F.concat(F.lit("https://town.example/"), F.col("id") % 300_000)
    links_df = spark.range(500_000).select(
        F.lit(1).alias("run_id"),
        url.alias("url"),
        F.lit(None).cast("string").alias("from_page"),
    )
    for row in sketches.estimate_distinct_urls(links_df).collect():
        assert (row.approx_urls, row.approx_pages) == (
            pytest.approx(300_000, rel=0.03),
            0,
        )


def test_length_quantiles(spark, folder):
    lengths = defaultdict(list)
    for row in rows.read(folder, "pdf_corpus"):
        if len(row["text"] or "") > 10:
            bisect.insort(
                lengths[int(row["is_fillable"] == "Fillable PDF.")], len(row["text"])
            )
    actual = sorted(rows.to_tuples(corpus.approx_length_quantiles(spark, folder)))
    percentiles = (5, 25, 50, 75, 95, 99)
    assert [row[:2] for row in actual] == [
        (k, p) for k in sorted(lengths) for p in percentiles
    ]
    for label, percentile, n_docs, length in actual:
        assert n_docs == len(lengths[label])
        ranks = [
            rank for rank, exact in enumerate(lengths[label], 1) if exact == length
        ]
        assert (
            min(abs(rank - n_docs * percentile / 100) for rank in ranks)
            <= 0.002 * n_docs + 1
        )


def assert_heavy_hitters(actual, exact):
    total = sum(exact.values())
    counts = {row["term"]: row["approx_count"] for row in actual}
    assert all(row["total_tokens"] == total for row in actual)
    assert {term for term, count in exact.items() if count >= total / 1000} <= set(
        counts
    )
    for term, count in counts.items():
        assert exact[term] >= total / 2000 and abs(count - exact[term]) <= total / 2000


def test_frequent_terms(spark, folder):
    exact = rows.run_sql(folder, terms_sql.VOCABULARY_IDF).select(
        ["term", "occurrences"]
    )
    approx_df = terms.approx_frequent_terms(spark, folder)
    assert_heavy_hitters(rows.to_dicts(approx_df), dict(rows.to_tuples(exact)))


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    words = [f"rare{n}" for n in range(300_000)]
    words += [f"common{n}" for n in range(100) for _ in range(100 + 5 * n)]
    random.Random(5).shuffle(words)
    docs = [(words[start : start + 1000],) for start in range(0, len(words), 1000)]
    approx_df = vocabulary.find_frequent_terms(
        spark.createDataFrame(docs, "tokens array<string>")
    )
    assert_heavy_hitters(rows.to_dicts(approx_df), Counter(words))


def test_visited_filter(spark, folder):
    visited = {(row["run_id"], row["url"]) for row in rows.read(folder, "page_fetches")}
    links = [link for link in rows.read(folder, "link_log") if link["url"] is not None]
    discovered = {(link["run_id"], link["url"]) for link in links}
    actual = rows.to_tuples(crawl.approx_visited_filter(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(discovered)
    positives = {
        (run_id, url) for run_id, url, maybe_visited in actual if maybe_visited
    }
    assert discovered & visited <= positives
    assert len(positives - visited) <= len(discovered - visited) / 100 + 5


def test_large_bloom_filter_is_compact_with_low_false_positive_rate(spark, output):
    url = F.concat(F.lit("https://town.example/pages/"), "id").alias("url")
    members_df = spark.range(200_000).select(url)
    non_members_df = spark.range(200_000, 400_000).select(url)
    bloom_df = publish(sketches.build_bloom_filter(members_df, ["url"]), output)
    assert (
        sum(file.stat().st_size for file in Path(output).rglob("*.parquet"))
        < 5 * 200_000
    )
    assert (
        sketches.probe_bloom_filter(bloom_df, members_df, "hit")
        .filter("NOT hit")
        .isEmpty()
    )
    assert (
        sketches.probe_bloom_filter(bloom_df, non_members_df, "hit")
        .filter("hit")
        .count()
        < 200_000 / 200
    )


def assert_downsampled_curve(actual, exact, max_points):
    def compute_auc(points):
        sorted_points = sorted((fpr, tpr) for _, fpr, tpr in points)
        fpr, tpr = zip((0, 0), *sorted_points)
        return np.trapezoid(tpr, fpr)

    assert len(set(actual)) == len(actual) <= max_points and set(actual) <= set(exact)
    assert min(actual, default=None) == min(exact, default=None)
    assert compute_auc(actual) == pytest.approx(compute_auc(exact), abs=2 / max_points)


def test_binned_roc_curve(spark, folder):
    curve = rows.to_tuples(rows.run_sql(folder, quality_sql.ROC_CURVE))
    exact = [point[1:] for point in curve if point[1] is not None]
    assert_downsampled_curve(
        rows.to_tuples(quality.binned_roc_curve(spark, folder)), exact, 1000
    )


def test_binned_roc_curve_with_skewed_high_cardinality_scores(spark):
    prob = F.when(F.col("id") % 3 == 0, 0.25).otherwise(F.col("id") / 30_000)
    label = (F.pmod(F.hash("id"), F.lit(1000)) < 1000 * prob**4).cast("int")
    scored_df = spark.range(30_000).select(prob.alias("prob"), label.alias("label"))
    confusion_df = evaluation.confusion_by_threshold(scored_df)
    exact_df = evaluation.roc_curve(confusion_df).dropna().drop("point")
    binned_df = evaluation.binned_roc_curve(confusion_df, 100)
    assert_downsampled_curve(rows.to_tuples(binned_df), rows.to_tuples(exact_df), 100)
