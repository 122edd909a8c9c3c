"""DuckDB reference SQL for the queries in ``plans.ranking``."""

from doctriage.plans.shared_sql import (
    COEFFICIENTS_CTE,
    FREQUENCIES_CTE,
    RECORDS_CTE,
    SCORED_CORPUS_CTE,
    scores_cte,
    terms_cte,
)

_URL_SCORES = """
url_scores AS (
    SELECT site, pdf_url, max(prob) AS prob FROM scored WHERE pdf_url IS NOT NULL GROUP BY ALL
)"""

SCORE_CORPUS = f"""
WITH {SCORED_CORPUS_CTE}
SELECT pdf_id, from_page, pdf_url, num_pages, num_pages_scraped, is_fillable,
    (prob > 0.5)::DOUBLE AS prediction, prob
FROM scored
"""

SHARDS_TO_RANKING = f"""
WITH {RECORDS_CTE}, good AS (SELECT * FROM records WHERE verdict = 'good'),
{terms_cte("good", 20)}, {FREQUENCIES_CTE}, {COEFFICIENTS_CTE}, {scores_cte("scored")}
SELECT run_id, worker, record_no, pdf_id, from_page, pdf_url, prob,
    rank() OVER (ORDER BY prob DESC) AS rank
FROM scored
"""

REFRESH_SCORES = f"""
WITH {SCORED_CORPUS_CTE}, {_URL_SCORES},
{terms_cte("pdf_extracts", 20, "new_")}, {scores_cte("new_scores", prefix="new_")},
fresh AS (
    SELECT pdf_url, last(prob ORDER BY scraped_at, extract_id) AS prob
    FROM new_scores WHERE pdf_url IS NOT NULL GROUP BY pdf_url
)
SELECT pdf_url, url_scores.prob AS old_prob, coalesce(fresh.prob, url_scores.prob) AS prob,
    CASE WHEN fresh.prob IS NULL THEN 'kept' WHEN url_scores.prob IS NULL THEN 'new'
         ELSE 'rescored' END AS status
FROM url_scores FULL JOIN fresh USING (pdf_url)
"""

SCORE_SITE_BATCHES = f"""
WITH {SCORED_CORPUS_CTE},
site_counts AS (
    SELECT *, count(*) OVER (PARTITION BY site, bucket) AS doc_freq
    FROM (SELECT document, site, count(*) OVER (PARTITION BY site) AS n FROM documents)
    JOIN counts USING (document)
),
site_totals AS (
    SELECT document, sum(uses * ln((n + 1) / (doc_freq + 1)) * coefficient) AS total
    FROM site_counts JOIN weights USING (bucket)
    WHERE model_name = 'current' AND doc_freq >= 5 GROUP BY document
),
both_scores AS (
    SELECT pdf_id, pdf_url, site, prob,
        round(1 / (1 + exp(least(
            -coalesce(total, 0) - (SELECT intercept FROM saved_models WHERE model_name = 'current'),
            700
        ))), 6) AS site_prob
    FROM scored LEFT JOIN site_totals USING (document)
)
SELECT *, (prob > 0.5) <> (site_prob > 0.5) AS flipped FROM both_scores
"""

TOP_FORMS = f"""
WITH {SCORED_CORPUS_CTE}
SELECT (row_number() OVER (ORDER BY prob DESC, pdf_id, pdf_url NULLS LAST, preview, label))::INT
        AS position,
    pdf_id, pdf_url, preview, label, prob
FROM (
    SELECT *, CASE WHEN length(text) <= 40 THEN text ELSE text[:37] || '...' END AS preview
    FROM scored
)
QUALIFY position <= 50
"""

TOP_FORMS_PER_SITE = f"""
WITH {SCORED_CORPUS_CTE}, {_URL_SCORES}
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY prob DESC, pdf_url))::INT AS position,
    pdf_url, prob
FROM url_scores QUALIFY position <= 10
"""

PAGES_WITH_FORMS = f"""
WITH {SCORED_CORPUS_CTE}
SELECT from_page, count(DISTINCT pdf_url) AS n_pdfs,
    count(DISTINCT pdf_url) FILTER (prob > 0.5) AS n_forms, max(prob) AS max_prob,
    first(pdf_url ORDER BY prob DESC, pdf_url) AS best_pdf_url
FROM scored WHERE from_page IS NOT NULL AND pdf_url IS NOT NULL
GROUP BY from_page HAVING n_forms > 0
"""

PAPER_ONLY_FORMS = f"""
WITH {SCORED_CORPUS_CTE}, {_URL_SCORES}
SELECT pdf_url, prob, count(DISTINCT from_page) AS linking_pages,
    rank() OVER (ORDER BY linking_pages DESC, prob DESC) AS rank
FROM url_scores
ANTI JOIN (SELECT pdf_url FROM pdf_corpus WHERE is_fillable = 'Fillable PDF.') USING (pdf_url)
LEFT JOIN link_log ON url = pdf_url
WHERE prob > 0.5 GROUP BY pdf_url, prob
"""

FORMS_BY_SITE_SECTION = f"""
WITH {SCORED_CORPUS_CTE}
SELECT site,
    coalesce(lower(regexp_extract(from_page, '://[^/?#]*/?([^/?#]*)', 1)), '') AS section,
    count(*) AS n_docs, count(*) FILTER (prob > 0.5) AS n_forms,
    count(*) FILTER (prob > 0.5 AND label = 0) AS n_paper_only, sum(prob) AS expected_forms
FROM scored GROUP BY ALL
"""

EXPLAIN_SCORES = f"""
WITH {SCORED_CORPUS_CTE},
parts AS (
    SELECT document, bucket, round(sum(uses) * idf * coefficient, 6) AS contribution,
        list(term ORDER BY term) AS terms
    FROM terms JOIN frequencies USING (bucket) JOIN weights USING (bucket)
    WHERE model_name = 'current' GROUP BY document, bucket, idf, coefficient
)
SELECT pdf_id, prob,
    (row_number() OVER (PARTITION BY document ORDER BY contribution DESC, bucket))::INT AS position,
    bucket, contribution, terms
FROM scored JOIN parts USING (document)
WHERE prob > 0.5 AND contribution > 0 QUALIFY position <= 3
"""
