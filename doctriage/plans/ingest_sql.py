"""DuckDB reference SQL for the queries in ``plans.ingest``."""

from doctriage.plans.shared_sql import CORPUS_COLUMNS, LINKS_CTE, RECORDS_CTE

TRIAGE_DOWNLOADS = """
SELECT DISTINCT download_id, pdf_url, coalesce(octet_length(body), 0) AS n_bytes,
    CASE WHEN http_status IS NULL THEN 'unreachable'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN n_bytes = 0 THEN 'empty'
         WHEN NOT regexp_matches(left(hex(body), 2048), '^(..)*' || hex('%PDF-')) THEN 'not_pdf'
         WHEN NOT regexp_matches(right(hex(body), 2048), '^(..)*' || hex('%%EOF')) THEN 'truncated'
         ELSE 'ok' END AS verdict
FROM pdf_downloads
"""

RETRY_FAILED_PDFS = """
WITH history AS (
    SELECT *, count(text) OVER (PARTITION BY pdf_url ORDER BY scraped_at DESC, extract_id DESC)
        AS successes_since
    FROM (SELECT DISTINCT * FROM pdf_extracts WHERE pdf_url IS NOT NULL)
)
SELECT pdf_url, count(*) AS attempts, count(*) FILTER (successes_since = 0) AS failures_in_a_row,
    max(scraped_at) AS last_failed_at, max(scraped_at) FILTER (text IS NOT NULL) AS last_success_at
FROM history GROUP BY pdf_url HAVING failures_in_a_row > 0
"""

WRITE_WORKER_SHARDS = f"""
WITH {LINKS_CTE},
first_pages AS (
    SELECT run_id, pdf_url, first(from_page ORDER BY found_at, link_id) AS from_page
    FROM pdf_links GROUP BY run_id, pdf_url
)
SELECT DISTINCT run_id, worker, extract_id AS pdf_id, nullif(text, '') AS text,
    nullif(from_page, '') AS from_page, nullif(pdf_url, '') AS pdf_url,
    num_pages, num_pages_scraped, nullif(is_fillable, '') AS is_fillable
FROM pdf_extracts LEFT JOIN first_pages USING (run_id, pdf_url)
"""

QUARANTINE_SHARD_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT run_id, worker, record_no, verdict AS reason, raw_record
FROM records WHERE verdict NOT IN ('good', 'header')
"""

CONVERT_SHARDS = f"""
WITH {RECORDS_CTE}
SELECT run_id, worker, coalesce(file_prefix, 'scrape') || '_' || worker AS shard_name,
    count(*) FILTER (verdict = 'good') AS good_records,
    count(*) FILTER (verdict NOT IN ('good', 'header')) AS bad_records,
    count(*) FILTER (verdict = 'good' AND text IS NULL) AS null_text,
    coalesce(sum(length(text)) FILTER (verdict = 'good'), 0)::BIGINT AS text_chars
FROM records LEFT JOIN crawl_runs USING (run_id) GROUP BY ALL
"""

MERGE_SHARDS = f"""
WITH {RECORDS_CTE}
SELECT run_id, worker, record_no, {CORPUS_COLUMNS} FROM records WHERE verdict = 'good'
"""

UPSERT_CORPUS = """
WITH newest AS (
    SELECT pdf_url, extract_id,
        struct_pack(text, num_pages, num_pages_scraped, is_fillable) AS fresh
    FROM pdf_extracts WHERE pdf_url IS NOT NULL AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pdf_url ORDER BY scraped_at DESC, extract_id DESC) = 1
),
stored AS (
    SELECT pdf_id, from_page, pdf_url,
        struct_pack(text, num_pages, num_pages_scraped, is_fillable) AS held
    FROM pdf_corpus
),
merged AS (SELECT *, coalesce(fresh, held) AS kept FROM stored FULL JOIN newest USING (pdf_url))
SELECT coalesce(pdf_id, extract_id) AS pdf_id, kept.text, from_page, pdf_url,
    kept.num_pages, kept.num_pages_scraped, kept.is_fillable,
    CASE WHEN pdf_id IS NULL THEN 'inserted' WHEN kept IS DISTINCT FROM held THEN 'updated'
         ELSE 'unchanged' END AS action
FROM merged
"""
