"""Tests for tables too large to broadcast and groups too large for a single task.

Thresholds are lowered so that small inputs exercise the large-input code paths.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from doctriage.operators import (
    downloads,
    joins,
    link_layout,
    ordering,
    pagerank,
    reports,
)
from doctriage.operators import walk as walking
from doctriage.operators.partitions import repartition_small_input
from doctriage.operators.walk import traverse_links, with_paths
from doctriage.sources.scratch import stage_to_parquet
from tests.support import rows
from tests.support.statements import QUERIES, assert_matches_statement


@pytest.fixture
def no_broadcasts(set_option, monkeypatch):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(joins, "PROBED_SHARE", 0.5)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id") % 1000)
    return spark.range(0, 30_000, 1, 24).withColumn("key", key)


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    lookup = spark.range(0, 600, 2).select(
        F.col("id").cast("int").alias("key"), F.lit("x")
    )
    joined = joins.lookup_join(skewed, lookup, ["key"], how)
    rows.assert_same_rows(joined, skewed.join(lookup, "key", how))


def test_salted_join_on_staged_struct_key_with_duplicates(spark, skewed, no_broadcasts):
    facts = skewed.select(
        "id", F.struct("key", F.lit(1).alias("never_null")).alias("key")
    )
    joined = joins.lookup_join(
        facts, stage_to_parquet(facts.select("key")), ["key"], has_copies=True
    )
    assert joined.count() == 30_000


def test_salted_join_balances_partitions(spark, skewed, no_broadcasts):
    lookup = spark.range(1000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    for facts in (skewed, skewed.select("key"), stage_to_parquet(skewed.coalesce(1))):
        assert (
            largest_partition_share(joins.lookup_join(facts, lookup, ["key"], "left"))
            < 1 / 4
        )


def test_size_is_measured_in_memory_not_on_disk(spark):
    df = stage_to_parquet(
        spark.range(3000).withColumn("text", F.repeat(F.lit("x"), 10_000))
    )
    assert joins.fits_in_memory(df, 31_000_000) and not joins.fits_in_memory(
        df, 29_000_000
    )
    assert not joins.fits_in_memory(
        df.select(F.array("text").alias("texts")), 29_000_000
    )
    assert not joins.fits_in_memory(spark.range(10**12), 1000)


def test_size_check_short_circuits_on_large_table(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 4_000_000, 1, 160).mapInArrow(count_rows, "id long")
    assert not joins.fits_in_memory(df, 1_000_000) and rows_read.value < 400_000


@pytest.mark.parametrize(
    "nested", ["zeros", "struct(zeros)", "map(1, zeros)", "array(zeros, null)"]
)
def test_size_check_counts_nested_numbers_at_full_width(spark, nested):
    df = (
        spark.range(10)
        .selectExpr("array_repeat(0L, 1000) AS zeros")
        .selectExpr(f"{nested} x")
    )
    assert joins.fits_in_memory(df, 81_000) and not joins.fits_in_memory(df, 80_000)


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("512", 512), ("10MB", 10 * 2**20)]
)
def test_broadcast_threshold_uses_session_config(spark, set_option, setting, limit):
    set_option("spark.sql.autoBroadcastJoinThreshold", setting)
    assert joins.get_broadcast_threshold(spark) == limit


@pytest.mark.parametrize("known_blocks", [False, True])
def test_running_aggregates_match_window_without_skew(
    skewed, no_broadcasts, known_blocks
):
    df = skewed.fillna(0)
    value = F.hash("id").cast("long")
    actual = ordering.with_running_aggregates(
        df,
        ["id"],
        group=["key"],
        sums={"so_far": value},
        minima={"lowest": value},
        totals={"total": value},
        block=ordering.block_id(F.col("id")) if known_blocks else None,
    )
    by_key = Window.partitionBy("key")
    running = by_key.orderBy("id")
    windows = [
        F.sum(value).over(running),
        F.min(value).over(running),
        F.sum(value).over(by_key),
    ]
    rows.assert_same_rows(actual, df.select("*", *windows))
    max_share = 1 / 3 if known_blocks else 1 / 5
    assert largest_partition_share(actual.filter("so_far IS NOT NULL")) < max_share


@pytest.mark.parametrize("group", [["key"], []])
def test_row_numbers_match_window_without_skew(skewed, set_option, group):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = skewed.fillna(0)
    actual = ordering.with_row_number(df, "position", [F.desc("id")], group)
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("id")))
    rows.assert_same_rows(actual, df.select("*", row_number))
    assert largest_partition_share(actual) < 1 / 5


def test_sort_distributes_tied_scores_across_partitions(skewed, no_broadcasts):
    ordered = reports.sort_by_score(skewed.fillna(0), "key").checkpoint()
    assert largest_partition_share(ordered) < 1 / 4


def test_top_n_is_unchanged_above_window_group_limit(skewed, set_option):
    def collect_top_n():
        return rows.to_tuples(
            ordering.top_n_per_group(skewed.dropna(), 3, [F.desc("id")], ["key"])
        )

    expected = collect_top_n()
    set_option("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    rows.assert_same_rows(collect_top_n(), expected)


def test_only_small_file_inputs_are_repartitioned(spark, tmp_path, monkeypatch):
    location = str(tmp_path / "a b%20c")
    spark.range(1000, numPartitions=1).write.parquet(location)
    stored = spark.read.parquet(location)
    computed = spark.range(1000)
    assert (
        repartition_small_input(stored) is not stored
        or spark.sparkContext.defaultParallelism == 1
    )
    assert repartition_small_input(computed) is computed
    monkeypatch.setattr("doctriage.operators.partitions.SMALL_INPUT_BYTES_PER_CORE", 1)
    assert repartition_small_input(stored) is stored


def test_single_file_downloads_are_repartitioned_regardless_of_link_partitions(
    spark, monkeypatch
):
    read_pdfs, shares = downloads.read_pdfs, []

    def spy_read_pdfs(files):
        shares.append(largest_partition_share(files))
        return read_pdfs(files)

    monkeypatch.setattr(downloads, "read_pdfs", spy_read_pdfs)
    links = spark.range(0, 4000, 1, 80).selectExpr(
        "1L AS run_id", "string(id) AS pdf_url"
    )
    failures = links.selectExpr(
        "*",
        "bigint(pdf_url) AS download_id",
        "timestamp_ntz'2025-03-01 00:00:00' AS downloaded_at",
        "404 AS http_status",
        "binary('') AS body",
    )
    downloads.with_last_download(links, stage_to_parquet(failures.coalesce(1)))
    assert max(shares) < 1.5 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "name",
    [
        "classify_links",
        "pdf_link_changes",
        "new_page_links",
        "resume_crawl",
        "dead_links",
        "assign_pdf_workers",
        "retry_failed_pdfs",
        "write_worker_shards",
        "upsert_corpus",
        "reindex_corpus",
        "top_terms_per_document",
        "score_site_batches",
        "paper_only_forms",
        "auc_by_site",
        "stream_frontier",
        "stream_pdf_queue_wait",
    ],
)
def test_queries_without_broadcasts(spark, awkward_folder, no_broadcasts, name):
    assert_matches_statement(QUERIES[name](spark, awkward_folder), name, awkward_folder)


def test_page_rank_with_sliced_hubs_and_no_broadcast(spark, no_broadcasts, monkeypatch):
    links = spark.range(60).selectExpr(
        "1L AS run_id",
        "string(if(id % 2 = 0, 0, id % 7)) AS from_page",
        "string(id % 23) AS url",
    )
    expected = rows.to_tuples(pagerank.compute_page_rank(links, iterations=2))
    monkeypatch.setattr(link_layout, "LINKS_PER_SLICE", 3)
    rows.assert_same_rows(pagerank.compute_page_rank(links, iterations=2), expected)


def test_link_join_splits_hubs_without_reshuffling_links(
    spark, skewed, no_broadcasts, monkeypatch, capsys
):
    monkeypatch.setattr(link_layout, "LINKS_PER_SLICE", 100)
    links = stage_to_parquet(
        skewed.fillna(0).selectExpr("1 AS run_id", "key AS from_page", "id AS url")
    )
    with link_layout.laid_out(links) as follow:
        outlinks = follow(
            spark.range(1000).selectExpr("int(id >= 0) AS run_id", "id AS from_page")
        )
        assert outlinks.count() == 30_000 and largest_partition_share(outlinks) < 1 / 2
        outlinks.explain()
        assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def make_link_chain(spark, length):
    runs = rows.frame(spark, "crawl_runs", [{"run_id": 1, "start_page": "0"}])
    links = spark.range(length).selectExpr(
        "1L AS run_id",
        "string(id) AS from_page",
        "string(id + 1) AS url",
        "false AS is_pdf",
    )
    return runs, links


def test_deep_traversal_preserves_paths(spark):
    runs, links = make_link_chain(spark, 18)
    visited = traverse_links(runs, links.withColumn("is_pdf", F.col("url") == "18"))
    expected = [(depth, [str(page) for page in range(depth)]) for depth in range(19)]
    rows.assert_same_rows(
        with_paths(visited, visited).select("depth", "path"), expected
    )


@pytest.mark.parametrize(
    "budget, broadcast_bytes", [(1, "10MB"), (2, "10MB"), (3, "-1")]
)
def test_traversal_stops_after_level_that_exhausts_page_budget(
    spark, set_option, budget, broadcast_bytes
):
    set_option("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    visited = traverse_links(
        *make_link_chain(spark, 1000), page_budget=F.lit(budget)
    ).select("depth")
    rows.assert_same_rows(visited, [(depth,) for depth in range(budget)])


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_traversal_prunes_visited_links_and_pages_at_deeper_levels(
    spark, set_option, monkeypatch, broadcast_bytes
):
    set_option("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    # Forty pages form a clique. One of them starts a chain whose pages link back to the clique.
    clique = [f"w{number:02d}" for number in range(40)]
    chain = ["d2", "d3", "d4"]
    edges = [
        (page, url) for page in ["start", *clique, *chain] for url in ["start", *clique]
    ]
    edges += [("w07", "d2"), ("d2", "d3"), ("d3", "d2"), ("d3", "d4"), ("d4", "a.pdf")]
    links = spark.createDataFrame(
        [(run, page, url, url == "a.pdf") for run in (1, 2) for page, url in edges],
        "run_id long, from_page string, url string, is_pdf boolean",
    )
    runs = spark.range(1, 3).selectExpr("id AS run_id", "'start' AS start_page")
    laid_out = walking.laid_out
    unseen = walking._unseen
    link_counts = []
    page_counts = []

    def record_link_count(links):
        link_counts.append(links.count())
        return laid_out(links)

    def record_page_count(links, seen):
        page_counts.append(seen.count())
        return unseen(links, seen)

    monkeypatch.setattr(walking, "laid_out", record_link_count)
    monkeypatch.setattr(walking, "_unseen", record_page_count)
    monkeypatch.setattr(walking, "PAGES_BEFORE_NARROWING", 10, raising=False)
    visited = traverse_links(
        runs, links, page_budget=F.when(F.col("run_id") == 1, 100).otherwise(42)
    )

    shallow = [
        ("start", None, 0),
        *((url, "start", 1) for url in clique),
        ("d2", "w07", 2),
    ]
    deep = [("d3", "d2", 3), ("d4", "d3", 4), ("a.pdf", "d4", 5)]
    expected = [(1, *page) for page in shallow + deep] + [
        (2, *page) for page in shallow
    ]
    rows.assert_same_rows(
        visited.select("run_id", "url", "from_page", "depth"), expected
    )
    assert link_counts[1:] == [2] and page_counts[2:] == [2, 3, 4]
