"""Filter the PDF workers' extraction attempts and upsert the results into the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions import times
from doctriage.operators.joins import lookup_join
from doctriage.operators.ordering import get_latest_per_key, with_running_aggregates
from doctriage.sources.schemas import EXTRACTED_COLUMNS
from doctriage.sources.scratch import checkpoint, stage_to_parquet

# Attempts are ordered by timestamp, with the id as a tiebreaker.
ATTEMPT_ORDER = ("scraped_at", "extract_id")

# An extraction is only attributed to a link discovered at most this many hours earlier.
MAX_QUEUE_WAIT_HOURS = 24


def filter_successful_extracts(extracts: DataFrame) -> DataFrame:
    """Keep attempts with a non-null URL and non-null text, including blank text."""
    return extracts.filter(F.col("pdf_url").isNotNull() & F.col("text").isNotNull())


def get_latest_texts(extracts: DataFrame) -> DataFrame:
    """Return the latest successful attempt per URL, ignoring any later failures."""
    successful = filter_successful_extracts(extracts).select(
        "pdf_url", "extract_id", "scraped_at", *EXTRACTED_COLUMNS
    )
    return get_latest_per_key(successful, ["pdf_url"], ATTEMPT_ORDER)


def with_last_attempt(pdf_links: DataFrame, extracts: DataFrame) -> DataFrame:
    """Add the run's latest extraction result and a ``status`` to distinct PDF links.

    The status is ``ok``, ``failed`` (null text) or ``missing`` (never attempted).
    """
    join_keys = ["run_id", "pdf_url"]
    latest = get_latest_per_key(
        extracts.select(*join_keys, *ATTEMPT_ORDER, *EXTRACTED_COLUMNS),
        join_keys,
        ATTEMPT_ORDER,
    )
    status = (
        F.when(F.col("extract_id").isNull(), "missing")
        .when(F.col("text").isNull(), "failed")
        .otherwise("ok")
    )
    joined = pdf_links.join(latest, join_keys, "left")
    return joined.select(*pdf_links.columns, *EXTRACTED_COLUMNS, status.alias("status"))


def with_from_page(df: DataFrame, pdf_links: DataFrame) -> DataFrame:
    """Add ``from_page`` by looking up each row's PDF in distinct links; null if unmatched."""
    join_keys = ["run_id", "pdf_url"]
    return lookup_join(df, pdf_links.select(*join_keys, "from_page"), join_keys, "left")


def to_corpus_rows(extracts: DataFrame, pdf_links: DataFrame) -> DataFrame:
    """Return two rows per attempt, keyed by its id: one with its text, one with its ``from_page``.

    Only the key columns are joined to the distinct links. A downstream aggregation by id merges
    the two rows, which avoids a separate shuffle of the text.
    """
    attempts = extracts.withColumnRenamed("extract_id", "pdf_id")
    key_cols = ["run_id", "worker", "pdf_id", "pdf_url"]
    pages = with_from_page(attempts.select(*key_cols), pdf_links)
    return attempts.select(*key_cols, *EXTRACTED_COLUMNS).unionByName(
        pages, allowMissingColumns=True
    )


def find_failing_urls(extracts: DataFrame) -> DataFrame:
    """Return URLs whose latest attempt failed, with their number of consecutive failures."""
    attempts = checkpoint(
        extracts.filter(F.col("pdf_url").isNotNull())
        .select("pdf_url", *ATTEMPT_ORDER, F.col("text").isNull().alias("failed"))
        .distinct()
    )
    sort_key = F.struct(*ATTEMPT_ORDER)
    last_success = checkpoint(
        attempts.filter(~F.col("failed"))
        .groupBy("pdf_url")
        .agg(F.max(sort_key).alias("success"))
    )
    in_failure_streak = F.col("success").isNull() | (sort_key > F.col("success"))
    return (
        lookup_join(attempts, last_success, ["pdf_url"], "left")
        .groupBy("pdf_url")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(in_failure_streak).alias("failures_in_a_row"),
            F.max("scraped_at").alias("last_failed_at"),
            F.max("success.scraped_at").alias("last_success_at"),
        )
        .filter(F.col("failures_in_a_row") > 0)
    )


def merge_into_corpus(corpus: DataFrame, extracts: DataFrame) -> DataFrame:
    """Upsert the latest text per URL into the corpus, recording each row's ``action``.

    All rows with a matching URL receive the new values. New URLs are inserted with their extraction
    id as ``pdf_id``. Other corpus columns are preserved, and are null in inserted rows.
    """
    source = stage_to_parquet(get_latest_texts(extracts))
    update_cols = {name: f"_new_{name}" for name in EXTRACTED_COLUMNS}
    updates = source.select("pdf_url", *EXTRACTED_COLUMNS).withColumnsRenamed(
        update_cols
    )

    has_update = F.col(update_cols["text"]).isNotNull()
    has_changed = has_update & ~F.struct(*update_cols.values()).eqNullSafe(
        F.struct(*update_cols)
    )
    merged_cols = {
        name: F.when(has_update, F.col(update_col)).otherwise(F.col(name))
        for name, update_col in update_cols.items()
    }
    existing = lookup_join(corpus, updates, ["pdf_url"], "left").withColumns(
        {**merged_cols, "action": F.when(has_changed, "updated").otherwise("unchanged")}
    )
    inserted = source.join(
        corpus.select("pdf_url").distinct(), "pdf_url", "anti"
    ).select(
        F.col("extract_id").alias("pdf_id"),
        "pdf_url",
        *EXTRACTED_COLUMNS,
        F.lit("inserted").alias("action"),
    )
    return existing.select(*corpus.columns, "action").unionByName(
        inserted, allowMissingColumns=True
    )


def earliest_discovery_time(scraped_at: Column) -> Column:
    """Return the start of an attempt's lookback window for link discoveries."""
    return scraped_at - F.make_dt_interval(hours=F.lit(MAX_QUEUE_WAIT_HOURS))


def queue_waits(discoveries: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute each attempt's wait since its URL's earliest discovery in the preceding 24 hours.

    ``discoveries`` has ``run_id``, ``pdf_url`` and ``found_at``. Joining on the URL would pair every
    discovery of a popular PDF with every attempt. Instead, this is a forward as-of join: both inputs
    are unioned into one timeline, with each attempt placed at the start of its lookback window and
    matched to the next discovery.
    """
    key_cols = ["run_id", "pdf_url"]
    window_start = earliest_discovery_time(F.col("scraped_at"))
    attempt_events = attempts.select(
        *key_cols, "extract_id", "scraped_at", window_start.alias("at")
    )
    discovery_events = discoveries.select(
        *key_cols, "found_at", F.col("found_at").alias("at")
    )
    timeline = (
        attempt_events.unionByName(discovery_events, allowMissingColumns=True)
        .dropna(subset=key_cols)
        .distinct()
    )
    # In descending time order, a discovery (null id) sorts before an attempt at the same timestamp.
    sort_order = [F.desc("at"), F.asc_nulls_first("extract_id")]
    return (
        with_running_aggregates(
            timeline,
            sort_order,
            group=key_cols,
            minima={"next_found_at": F.col("found_at")},
        )
        .filter(F.col("next_found_at") <= F.col("scraped_at"))
        .select(
            "extract_id",
            *key_cols,
            F.col("next_found_at").alias("found_at"),
            times.seconds_between(F.col("next_found_at"), F.col("scraped_at")).alias(
                "wait_seconds"
            ),
        )
    )
