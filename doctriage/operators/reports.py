"""Score reports by document, page and site. Inputs have a ``prob`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.functions import text, urls
from doctriage.operators.joins import lookup_join
from doctriage.operators.ordering import with_rank, top_n_per_group
from doctriage.operators.scoring import is_form
from doctriage.sources.scratch import checkpoint

# The columns of the ranked result list, in output order.
RESULT_COLUMNS = (
    "from_page",
    "pdf_url",
    "num_pages",
    "num_pages_scraped",
    "is_fillable",
    "prediction",
    "prob",
)


def sort_by_score(df: DataFrame, score_col: str = "prob") -> DataFrame:
    """Sort globally by descending score.

    Ties are broken by input partition ID, so a very common score is spread over many tasks.
    """
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(F.desc(score_col), "_origin").drop("_origin")


def build_result_list(scored: DataFrame) -> DataFrame:
    """Build the user-facing result list: ``RESULT_COLUMNS`` sorted by descending score."""
    return sort_by_score(scored.select(*RESULT_COLUMNS))


def top_documents(scored: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` highest-scoring documents, numbered by ``position``.

    Each row also has ``pdf_id``, ``pdf_url``, ``preview``, ``label`` and ``prob``.
    """
    entry = F.struct(
        (-F.col("prob")).alias("order"),
        "pdf_id",
        F.col("pdf_url").isNull().alias("no_url"),
        "pdf_url",
        "preview",
        "label",
        "prob",
    )
    top_entries = scored.select(entry.alias("entry")).orderBy("entry").limit(top_n)
    return (
        top_entries.agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select((F.col("index") + 1).alias("position"), "entry.*")
        .drop("order", "no_url")
    )


def max_score_per_url(scored: DataFrame) -> DataFrame:
    """Return the highest document score for each non-null ``pdf_url``."""
    with_url = scored.filter(F.col("pdf_url").isNotNull())
    return with_url.groupBy("pdf_url").agg(F.max("prob").alias("prob"))


def top_urls_per_site(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-scoring URLs for each site."""
    url_scores = max_score_per_url(scored).withColumn(
        "site", urls.site(F.col("pdf_url"))
    )
    top_urls = top_n_per_group(url_scores, top_n, [F.desc("prob"), "pdf_url"], ["site"])
    return top_urls.select("site", "position", "pdf_url", "prob")


def find_pages_with_forms(scored: DataFrame) -> DataFrame:
    """Return the web pages that link to at least one likely form, with their top-scoring PDF."""
    return (
        scored.dropna(subset=["from_page", "pdf_url"])
        .groupBy("from_page", "pdf_url")
        .agg(F.max("prob").alias("prob"))
        .groupBy("from_page")
        .agg(
            F.count("*").alias("n_pdfs"),
            F.count_if(is_form()).alias("n_forms"),
            F.max("prob").alias("max_prob"),
            F.min_by("pdf_url", F.struct(-F.col("prob"), "pdf_url")).alias(
                "best_pdf_url"
            ),
        )
        .filter(F.col("n_forms") > 0)
    )


def count_forms_by_section(scored: DataFrame) -> DataFrame:
    """Count likely forms by the PDF's site and the linking page's section."""
    return scored.groupBy(
        urls.site(F.col("pdf_url")).alias("site"),
        urls.extract_section(F.col("from_page")).alias("section"),
    ).agg(
        F.count("*").alias("n_docs"),
        F.count_if(is_form()).alias("n_forms"),
        F.count_if(is_form() & (F.col("label") == 0)).alias("n_paper_only"),
        F.sum("prob").alias("expected_forms"),
    )


def paper_only_forms(
    scored: DataFrame, corpus: DataFrame, link_log: DataFrame
) -> DataFrame:
    """Rank likely forms that were never recorded as fillable by their number of linking pages."""
    fillable = (
        corpus.filter(F.col("is_fillable") == text.FILLABLE)
        .select("pdf_url")
        .distinct()
    )
    forms = checkpoint(
        max_score_per_url(scored).filter(is_form()).join(fillable, "pdf_url", "anti")
    )
    links = link_log.select(F.col("url").alias("pdf_url"), "from_page")
    inlink_counts = (
        lookup_join(links, forms.select("pdf_url"), ["pdf_url"], "semi")
        .groupBy("pdf_url")
        .agg(F.count_distinct("from_page").alias("linking_pages"))
    )
    forms_with_counts = forms.join(inlink_counts, "pdf_url", "left").fillna(
        0, ["linking_pages"]
    )
    return with_rank(checkpoint(forms_with_counts), ["linking_pages", "prob"])
