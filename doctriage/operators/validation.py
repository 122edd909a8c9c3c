"""Corpus data quality checks: row-level rules and ``pdf_id`` uniqueness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions import text, urls
from doctriage.operators.joins import lookup_join
from doctriage.sources.scratch import checkpoint

ANY_RULE = "any"


def _violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each rule. A null result is not a violation."""
    url = F.col("pdf_url")
    fillable_flag = F.col("is_fillable")
    scraped_pages = F.col("num_pages_scraped")
    total_pages = F.col("num_pages")
    return {
        "missing_text": F.col("text").isNull(),
        "missing_from_page": F.col("from_page").isNull(),
        "bad_url": url.isNull() | ~urls.is_web_url(F.lower(url)),
        "bad_page_count": (total_pages < 1) | (scraped_pages < 0),
        "scraped_over_total": scraped_pages > total_pages,
        "flag_near_miss": F.lower(fillable_flag).startswith("fillable")
        & (fillable_flag != text.FILLABLE),
        "repeated_id": ~F.col("id_is_unique"),
    }


def _find_duplicate_ids(corpus: DataFrame) -> DataFrame:
    """Return duplicate ``pdf_id`` values, checkpointed so that the join can estimate their size."""
    return checkpoint(
        corpus.groupBy("pdf_id").count().filter(F.col("count") > 1).drop("count")
    )


def with_id_is_unique(corpus: DataFrame) -> DataFrame:
    """Add ``id_is_unique``: whether no other row has the same ``pdf_id``."""
    df = corpus.drop("id_is_unique")
    duplicate_ids = _find_duplicate_ids(df).withColumn("_shared", F.lit(True))
    flagged = lookup_join(df, duplicate_ids, ["pdf_id"], "left")
    return flagged.select(*df.columns, F.col("_shared").isNull().alias("id_is_unique"))


def find_invalid_rows(corpus: DataFrame) -> DataFrame:
    """Return the rows that violate any rule, with the rule names in ``broken_rules``."""
    violations = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in _violation_conditions().items()
            )
        )
    )
    checked = with_id_is_unique(corpus).select(
        *corpus.columns, violations.alias("broken_rules")
    )
    return checked.filter(F.size("broken_rules") > 0)


def count_rule_violations(invalid_rows: DataFrame) -> DataFrame:
    """Count ``bad_rows`` per rule, including rules with no violations, and overall as ``any``."""
    counts = invalid_rows.agg(
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in _violation_conditions()
        ),
        F.count("*").alias(ANY_RULE),
    )
    return counts.unpivot([], counts.columns, "rule", "bad_rows")


def summarize_duplicate_ids(corpus: DataFrame) -> DataFrame:
    """Count the rows, distinct documents and distinct URLs for each duplicate ``pdf_id``.

    Text is compared by its SHA-256 hash to avoid shuffling the full text.
    """
    hashed = corpus.withColumn("text", F.unhex(F.sha2("text", 256)))
    return (
        hashed.groupBy(*corpus.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("pdf_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.count_distinct("pdf_url").alias("n_urls"),
        )
        .filter(F.col("n_rows") > 1)
    )
