"""DuckDB reference SQL for the queries in ``plans.corpus``."""

from doctriage.plans.shared_sql import CORPUS_COLUMNS, LABEL_EXPR, PDF_SITE_EXPR

REINDEX_CORPUS = f"""
SELECT {CORPUS_COLUMNS}, count(*) OVER (PARTITION BY pdf_id) = 1 AS id_is_unique FROM pdf_corpus
"""

VALIDATE_CORPUS = """
WITH checked AS (
    SELECT text IS NULL AS missing_text,
        from_page IS NULL AS missing_from_page,
        pdf_url IS NULL OR NOT regexp_matches(lower(pdf_url), '^https?://') AS bad_url,
        num_pages < 1 OR num_pages_scraped < 0 AS bad_page_count,
        num_pages_scraped > num_pages AS scraped_over_total,
        is_fillable ILIKE 'fillable%' AND is_fillable <> 'Fillable PDF.' AS flag_near_miss,
        count(*) OVER (PARTITION BY pdf_id) > 1 AS repeated_id
    FROM pdf_corpus
),
counted AS (
    SELECT count(*) AS total_rows, count(CASE WHEN COLUMNS(*) THEN 1 END)
    FROM (
        SELECT *, missing_text OR missing_from_page OR bad_url OR bad_page_count
            OR scraped_over_total OR flag_near_miss OR repeated_id AS "any"
        FROM checked
    )
)
SELECT rule, bad_rows, total_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule VALUE bad_rows)
"""

REPEATED_PDF_IDS = f"""
SELECT pdf_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
    count(DISTINCT pdf_url) AS n_urls
FROM (SELECT {CORPUS_COLUMNS}, count(*) AS copies FROM pdf_corpus GROUP BY ALL)
GROUP BY pdf_id HAVING n_rows > 1
"""

CLEANING_FUNNEL = r"""
SELECT count(*) AS total_rows,
    count(*) FILTER (text IS NULL) AS null_text,
    count(*) FILTER (length(text) <= 10) AS too_short,
    count(*) FILTER (length(text) > 10) AS training_rows,
    count(*) FILTER (length(text) > 20) AS scoring_rows,
    count(*) FILTER (length(text) > 10 AND regexp_full_match(text, '[ \t\n\r\f]*')) AS blank_kept,
    count(*) FILTER (length(text) > 10 AND is_fillable = 'Fillable PDF.') AS positives
FROM pdf_corpus
"""

LENGTH_HISTOGRAM = """
SELECT row_number() OVER (ORDER BY len NULLS FIRST) AS position, len, num_pdfs
FROM (SELECT length(trim(text, ' '))::INT AS len, count(*) AS num_pdfs FROM pdf_corpus GROUP BY 1)
"""

NEAR_EMPTY_TEXTS = """
SELECT trim(text, ' ') AS trimmed_text, count(*) AS num_pdfs, min(pdf_id) AS example_pdf_id
FROM pdf_corpus WHERE length(text) <= 10 GROUP BY 1
"""

FILLABLE_COUNTS = f"""
SELECT is_fillable, count(*) AS num_pdfs, count(*) / sum(count(*)) OVER () AS share,
    {LABEL_EXPR} AS label
FROM pdf_corpus WHERE length(text) > 10 GROUP BY is_fillable
"""

EXTRACTION_QUALITY_BY_SITE = f"""
SELECT {PDF_SITE_EXPR} AS site,
    count(*) AS pdfs,
    count(*) FILTER (text IS NULL) AS failed,
    count(*) FILTER (length(text) <= 20) AS too_short,
    count(*) FILTER (length(text) > 20) AS usable,
    count(unread) AS partly_read,
    coalesce(sum(unread), 0)::BIGINT AS unread_pages,
    usable / pdfs AS usable_share
FROM (
    SELECT *, CASE WHEN 0 <= num_pages_scraped AND num_pages_scraped < num_pages
        THEN num_pages - num_pages_scraped END AS unread
    FROM pdf_corpus
)
GROUP BY site
"""

LABELLED_TRAINING_SET = f"""
SELECT {CORPUS_COLUMNS}, {LABEL_EXPR} AS label FROM pdf_corpus WHERE length(text) > 10
"""

TRAIN_TEST_SPLIT = f"""
SELECT pdf_id, count(*) AS n_rows, max({LABEL_EXPR}) = 1 AS has_form,
    CASE WHEN ('0x' || md5('100:' || pdf_id)[:8])::BIGINT % 10 < 7 THEN 'train' ELSE 'test' END
        AS split
FROM pdf_corpus WHERE length(text) > 10 GROUP BY pdf_id
"""
