"""DuckDB reference SQL for the results of ``plans.live`` once all input is processed."""

from doctriage.plans.shared_sql import (
    CORPUS_COLUMNS,
    FREQUENCIES_CTE,
    LINKS_CTE,
    RECORDS_CTE,
    SCORED_CORPUS_CTE,
    scores_cte,
    terms_cte,
)

STREAM_INGEST_SHARDS = f"""
WITH {RECORDS_CTE}
SELECT run_id, worker, record_no, written_at, {CORPUS_COLUMNS} FROM records WHERE verdict = 'good'
"""

STREAM_FRONTIER = f"""
WITH {LINKS_CTE}
SELECT run_id, url,
    CASE WHEN bool_or(http_status = 200) THEN 'visited' WHEN count(fetch_id) > 0 THEN 'failed'
         ELSE 'queued' END AS state,
    min(coalesce(found_at, fetched_at)) AS first_seen
FROM (SELECT * FROM page_links UNION ALL BY NAME SELECT * FROM page_fetches)
SEMI JOIN crawl_runs USING (run_id)
GROUP BY run_id, url
"""

STREAM_CRAWL_PROGRESS = """
SELECT run_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(*) FILTER (http_status = 200) AS ok,
    count(*) FILTER (http_status IS NULL) AS unreachable,
    count(*) FILTER (http_status <> 200) AS http_errors,
    coalesce(sum(length(html)) FILTER (http_status = 200), 0)::BIGINT AS html_chars
FROM (SELECT DISTINCT * FROM page_fetches) GROUP BY ALL
"""

STREAM_LATEST_EXTRACTS = """
SELECT pdf_url, extract_id, scraped_at, text, num_pages, num_pages_scraped, is_fillable
FROM pdf_extracts WHERE pdf_url IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pdf_url ORDER BY scraped_at DESC, extract_id DESC) = 1
"""

STREAM_PDF_QUEUE_WAIT = """
SELECT extract_id, attempt.run_id, pdf_url, min(link.found_at) AS found_at,
    (epoch_us(scraped_at) - epoch_us(min(link.found_at))) // 1000000 AS wait_seconds
FROM pdf_extracts attempt JOIN link_log link
    ON link.run_id = attempt.run_id AND url = pdf_url
    AND link.found_at BETWEEN scraped_at - INTERVAL 24 HOURS AND scraped_at
GROUP BY extract_id, attempt.run_id, pdf_url, scraped_at
"""

STREAM_DOCUMENT_FREQUENCIES = f"""
WITH {terms_cte("(SELECT DISTINCT * FROM pdf_extracts)", 20)}, {FREQUENCIES_CTE}
SELECT bucket, doc_freq, idf FROM frequencies
"""

STREAM_SCORE_EXTRACTS = f"""
WITH {SCORED_CORPUS_CTE}, {terms_cte("pdf_extracts", 20, "new_")}, {scores_cte("new_scores", prefix="new_")}
SELECT DISTINCT extract_id, run_id, pdf_url, (prob > 0.5)::DOUBLE AS prediction, prob
FROM new_scores
"""
