"""Tests for the correctness and shuffle size of scoring with per-batch document frequencies."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from doctriage.model import NUM_BUCKETS, FormModel
from doctriage.operators import features, joins, scoring
from doctriage.sources.scratch import checkpoint
from tests.support import rows

MODEL = FormModel(
    -0.25, np.random.default_rng(0).normal(0, 0.05, NUM_BUCKETS), ("the",)
)
SCHEMA = "pdf_id long, site string, text string"
WORDS_PER_TEXT = 200


def generate_text(seed):
    return " ".join(
        f"w{word}" for word in random.Random(seed).sample(range(5000), WORDS_PER_TEXT)
    )


@pytest.fixture(autouse=True)
def all_rows_probed(monkeypatch):
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)


@pytest.fixture
def shuffled_bytes(set_option):
    """Return a function that runs a DataFrame without auto-broadcast and sums its shuffle writes."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.enabled", "false")

    def sum_shuffle_bytes(node):
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    def measure(df):
        df.collect()
        return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())

    return measure


@pytest.mark.parametrize(
    "broadcast_bytes, without_site", [("10MB", 9), ("-1", 9), ("-1", 500)]
)
def test_batches_are_scored_independently(
    spark, set_option, broadcast_bytes, without_site
):
    set_option("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    batch_sizes = {"large": 1500, "small": 12, "": 8, None: without_site}
    records = [
        (i, site, f"w{i % 2} w{i % 3} w{i % 3} w{i % 50}")
        for site, size in batch_sizes.items()
        for i in range(size)
    ]
    edge_case_texts = ["", "?!", "the THE", "w1 " * 40_000 + "w0", "w0 w2", "w0 w2"]
    records += [(1, site, text) for site in batch_sizes for text in edge_case_texts]
    records += [(None, "too small", "w0 w1")] * 4
    docs_df = spark.createDataFrame(records, SCHEMA)

    scored_df = scoring.score_within_batches(docs_df, MODEL, "site")
    assert scored_df.columns == ["pdf_id", "site", "prob", "batch_prob"]
    rows.assert_same_rows(scored_df.drop("batch_prob"), scoring.score(docs_df, MODEL))

    intercept_only_prob = round(1 / (1 + math.exp(-MODEL.intercept)), 6)
    expected = [
        (pdf_id, site, intercept_only_prob)
        for pdf_id, site, _ in records
        if site is None
    ]
    for site in ("large", "small", "", "too small"):
        expected += rows.to_tuples(
            scoring.score(docs_df.filter(F.col("site") == site), MODEL)
        )
    rows.assert_same_rows(scored_df.drop("prob"), expected)


def test_batch_scoring_shuffles_under_four_bytes_per_word(spark, shuffled_bytes):
    records = [(i, f"site{i % 100}", generate_text(i)) for i in range(1000)]
    scored_df = scoring.score_within_batches(
        spark.createDataFrame(records, SCHEMA), MODEL, "site"
    )
    assert 0 < shuffled_bytes(scored_df) < 4 * WORDS_PER_TEXT * len(records)


def test_small_batch_idf_avoids_shuffling_a_row_per_word(spark, shuffled_bytes):
    records = [(i, f"site{i % 100}", generate_text(i)) for i in range(1000)]
    term_counts_df = features.compute_term_counts(
        spark.createDataFrame(records, SCHEMA), ()
    )
    idf_df = features.compute_idf_per_group(term_counts_df, "site")
    assert 0 < shuffled_bytes(idf_df) < 3 * WORDS_PER_TEXT * len(records)


def test_large_batch_idf_uses_map_side_aggregation(spark, shuffled_bytes):
    def measure_idf_shuffle(num_docs):
        columns = {"site": F.lit("large"), "text": F.lit(generate_text(0))}
        docs_df = checkpoint(spark.range(0, num_docs, 1, 4).withColumns(columns))
        return shuffled_bytes(
            features.compute_idf_per_group(
                features.compute_term_counts(docs_df, ()), "site"
            )
        )

    assert measure_idf_shuffle(2000) < 1.2 * measure_idf_shuffle(200)
