"""DuckDB reference SQL for the queries in ``plans.crawl``."""

from doctriage.plans.shared_sql import LINKS_CTE


def _reachable_pages_cte(name: str, links: str) -> str:
    """Build a recursive CTE ``name`` of the pages reachable via ``links``, with depth and path."""
    return f"""
{name} (run_id, url, depth, path) USING KEY (run_id, url) AS (
    SELECT run_id, start_page, 0, [start_page] FROM crawl_runs
    UNION ALL
    SELECT link.run_id, link.url, min(page.depth) + 1,
        list_append(arg_min(page.path, page.url), link.url)
    FROM {name} page
    JOIN {links} link ON link.run_id = page.run_id AND link.from_page = page.url
    ANTI JOIN recurring.{name} seen ON seen.run_id = link.run_id AND seen.url = link.url
    GROUP BY link.run_id, link.url
)"""


_WALK = f"""
WITH RECURSIVE {LINKS_CTE}, {_reachable_pages_cte("reached", "page_links")},
reached_pdfs AS (
    SELECT link.run_id, pdf_url, page.depth, page.path
    FROM pdf_links link JOIN reached page ON link.run_id = page.run_id AND link.from_page = page.url
    QUALIFY row_number() OVER (PARTITION BY link.run_id, pdf_url ORDER BY depth, page.url) = 1
)"""

_FIRST_SIGHTINGS = """
first_sightings AS (
    SELECT run_id, pdf_url, from_page, found_at,
        count(DISTINCT from_page) OVER (PARTITION BY run_id, pdf_url) AS linking_pages
    FROM pdf_links
    QUALIFY row_number() OVER (PARTITION BY run_id, pdf_url ORDER BY found_at, link_id) = 1
)"""

CLASSIFY_LINKS = f"""
WITH {LINKS_CTE}
SELECT run_id, url,
    CASE WHEN NOT is_web THEN 'not_web' WHEN NOT on_site THEN 'off_domain'
         WHEN skipped THEN 'skipped' WHEN is_pdf THEN 'pdf' ELSE 'page' END AS verdict,
    count(DISTINCT link_id) AS n_links
FROM links GROUP BY ALL
"""

SKIP_WORD_LOSSES = f"""
WITH {LINKS_CTE},
hidden AS (
    SELECT word, is_pdf, count(*) OVER (PARTITION BY run_id, url) AS causes
    FROM (SELECT DISTINCT run_id, url, is_pdf FROM links WHERE is_web AND on_site)
    JOIN skip_words ON contains(lower(url), word)
)
SELECT word, count(*) FILTER (NOT is_pdf) AS pages, count(*) FILTER (is_pdf) AS pdfs,
    count(*) FILTER (causes = 1) AS sole_cause
FROM skip_words LEFT JOIN hidden USING (word) GROUP BY word
"""

DISTINCT_PDF_LINKS = (
    f"WITH {LINKS_CTE}, {_FIRST_SIGHTINGS} SELECT * FROM first_sightings"
)

PDF_LINK_CHANGES = f"""
WITH {LINKS_CTE},
compared AS (
    SELECT site, lead(run_id) OVER newest_first AS old_run_id, run_id AS new_run_id
    FROM runs
    WINDOW newest_first AS (PARTITION BY site ORDER BY started_at DESC, run_id DESC)
    QUALIFY row_number() OVER newest_first = 1 AND old_run_id IS NOT NULL
)
SELECT site, pdf_url, CASE WHEN min(run_id) = new_run_id THEN 'added' ELSE 'removed' END AS change,
    old_run_id, new_run_id
FROM compared JOIN pdf_links ON run_id IN (old_run_id, new_run_id)
GROUP BY site, pdf_url, old_run_id, new_run_id HAVING count(DISTINCT run_id) = 1
"""

ATTACH_PROVENANCE = f"""
WITH {LINKS_CTE}, {_FIRST_SIGHTINGS}
SELECT run_id, pdf_url, from_page, text, num_pages, num_pages_scraped, is_fillable,
    CASE WHEN extract_id IS NULL THEN 'missing' WHEN text IS NULL THEN 'failed' ELSE 'ok' END
        AS status
FROM first_sightings LEFT JOIN pdf_extracts USING (run_id, pdf_url)
QUALIFY row_number() OVER (
    PARTITION BY run_id, pdf_url ORDER BY scraped_at DESC, extract_id DESC
) = 1
"""

NEW_PAGE_LINKS = f"""
WITH {LINKS_CTE}
SELECT run_id, url, min(found_at) AS first_found_at, count(DISTINCT link_id) AS n_links
FROM page_links ANTI JOIN page_fetches USING (run_id, url) ANTI JOIN visit_queue USING (run_id, url)
GROUP BY run_id, url
"""

RESUME_CRAWL = f"""
WITH {LINKS_CTE},
waiting AS (
    SELECT run_id, url, min(seen_at) AS first_seen
    FROM (
        SELECT run_id, start_page AS url, started_at AS seen_at FROM crawl_runs
        UNION ALL SELECT run_id, url, queued_at FROM visit_queue
        UNION ALL SELECT run_id, url, found_at FROM page_links
    ) ANTI JOIN page_fetches USING (run_id, url)
    GROUP BY run_id, url
),
spent AS (SELECT run_id, count(DISTINCT url) AS fetched FROM page_fetches GROUP BY run_id)
SELECT run_id, url, first_seen,
    row_number() OVER (PARTITION BY run_id ORDER BY first_seen, url) AS queue_position,
    queue_position + coalesce(fetched, 0) <= web_processes::BIGINT * pages_per_process
        AS within_budget
FROM waiting JOIN crawl_runs USING (run_id) LEFT JOIN spent USING (run_id)
"""

DEAD_LINKS = """
WITH dead AS (
    SELECT run_id, url, count(DISTINCT fetch_id) AS attempts,
        last(http_status ORDER BY fetched_at, fetch_id) AS last_status,
        max(fetched_at) AS last_tried_at
    FROM page_fetches GROUP BY run_id, url HAVING count(*) FILTER (http_status = 200) = 0
)
SELECT dead.*, count(DISTINCT from_page) AS linking_pages, min(from_page) AS example_page
FROM dead LEFT JOIN link_log USING (run_id, url) GROUP BY ALL
"""

ASSIGN_PDF_WORKERS = f"""
WITH {LINKS_CTE}, {_FIRST_SIGHTINGS},
queue AS (
    SELECT *, pdf_processes::BIGINT * pdfs_per_process AS dealt,
        row_number() OVER (PARTITION BY run_id ORDER BY found_at, pdf_url) AS queue_position
    FROM first_sightings JOIN crawl_runs USING (run_id)
)
SELECT run_id, pdf_url, queue_position, queue_position <= dealt + 20 AS accepted,
    CASE WHEN queue_position <= dealt THEN (queue_position - 1) % pdf_processes + 1
         WHEN accepted THEN pdf_processes END::INT AS worker
FROM queue
"""

CRAWLER_PAGE_BUDGET = """
WITH visits AS (
    SELECT run_id, crawler, url, min(fetched_at) AS first_at,
        row_number() OVER (PARTITION BY run_id, crawler ORDER BY first_at, url) AS page_no
    FROM page_fetches GROUP BY run_id, crawler, url
)
SELECT run_id, crawler, count(*) AS pages,
    count(*) FILTER (page_no > pages_per_process) AS over_budget,
    arg_max(url, page_no) FILTER (page_no <= pages_per_process) AS last_url,
    arg_max(first_at, page_no) FILTER (page_no <= pages_per_process) AS last_at
FROM visits JOIN crawl_runs USING (run_id) GROUP BY run_id, crawler
"""

PDF_WORKER_BUDGET = """
SELECT run_id, worker,
    pdfs_per_process::BIGINT + CASE WHEN worker = pdf_processes THEN 20 ELSE 0 END AS budget,
    count(DISTINCT pdf_url) AS pdfs, greatest(pdfs - budget, 0) AS over_budget,
    pdfs - count(DISTINCT pdf_url) FILTER (text IS NOT NULL) AS without_text
FROM pdf_extracts JOIN crawl_runs USING (run_id)
WHERE pdf_url IS NOT NULL GROUP BY run_id, worker, pdfs_per_process, pdf_processes
"""

CRAWL_SUMMARY = f"""
WITH {LINKS_CTE},
untried AS (
    SELECT * FROM (
        SELECT run_id, start_page AS url FROM crawl_runs
        UNION SELECT run_id, url FROM visit_queue
        UNION SELECT run_id, url FROM page_links
    ) ANTI JOIN page_fetches USING (run_id, url)
)
SELECT run_id,
    (SELECT count(DISTINCT url) FROM page_fetches WHERE run_id = run.run_id AND http_status = 200)
        AS visited,
    (SELECT count(DISTINCT url) FROM page_fetches WHERE run_id = run.run_id)
    - (SELECT count(DISTINCT url) FROM page_fetches WHERE run_id = run.run_id AND http_status = 200)
        AS failed,
    (SELECT count(*) FROM untried WHERE run_id = run.run_id) AS waiting,
    (SELECT count(DISTINCT url) FROM pdf_links WHERE run_id = run.run_id) AS pdf_links,
    web_processes::BIGINT * pages_per_process AS page_budget
FROM crawl_runs run
"""

CRAWL_ORDER = f"""
{_WALK}
SELECT run_id, url, depth, row_number() OVER (PARTITION BY run_id ORDER BY depth, url) AS visit_no
FROM reached JOIN crawl_runs USING (run_id)
QUALIFY visit_no <= web_processes::BIGINT * pages_per_process
"""

PDF_CLICK_PATHS = (
    f"{_WALK} SELECT run_id, pdf_url, depth + 1 AS clicks, path FROM reached_pdfs"
)

CRAWL_YIELD_BY_DEPTH = f"""
{_WALK},
levels AS (
    SELECT run_id, depth, count(url) AS pages, count(pdf_url) AS new_pdfs
    FROM (SELECT * FROM reached UNION ALL BY NAME SELECT * FROM reached_pdfs)
    GROUP BY run_id, depth
)
SELECT *, (sum(pages) OVER so_far)::BIGINT AS pages_so_far,
    (sum(new_pdfs) OVER so_far)::BIGINT AS pdfs_so_far
FROM levels WINDOW so_far AS (PARTITION BY run_id ORDER BY depth)
"""

UNREACHABLE_PAGES = f"""
{_WALK},
unfiltered_links AS (SELECT * FROM links WHERE is_web AND on_site AND NOT is_pdf),
{_reachable_pages_cte("without_skipping", "unfiltered_links")}
SELECT DISTINCT run_id, url, CASE WHEN depth IS NULL THEN 'unlinked' ELSE 'skip_words' END AS cause
FROM page_fetches SEMI JOIN crawl_runs USING (run_id)
ANTI JOIN reached USING (run_id, url) LEFT JOIN without_skipping USING (run_id, url)
WHERE http_status = 200
"""

PAGE_IMPORTANCE = f"""
WITH RECURSIVE {LINKS_CTE},
edges AS MATERIALIZED (
    SELECT DISTINCT run_id, from_page, url FROM page_links WHERE from_page <> url
),
nodes AS MATERIALIZED (
    SELECT run_id, url, sum(leaves) AS out_degree, count(*) OVER (PARTITION BY run_id) AS n
    FROM (
        SELECT run_id, url, 0 AS leaves FROM edges UNION ALL SELECT run_id, from_page, 1 FROM edges
    )
    GROUP BY run_id, url
),
ranks AS (
    SELECT *, 0 AS step, 1 / n AS importance FROM nodes
    UNION ALL
    SELECT run_id, url, out_degree, n, step + 1,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(stranded, 0) / n)
    FROM ranks
    LEFT JOIN (
        SELECT edges.run_id, edges.url, sum(importance / out_degree) AS inflow
        FROM edges JOIN ranks ON edges.run_id = ranks.run_id AND edges.from_page = ranks.url
        GROUP BY ALL
    ) USING (run_id, url)
    LEFT JOIN (
        SELECT run_id, sum(importance) AS stranded FROM ranks WHERE out_degree = 0 GROUP BY run_id
    ) USING (run_id)
    WHERE step < 20
)
SELECT run_id, url, importance FROM ranks WHERE step = 20
"""
