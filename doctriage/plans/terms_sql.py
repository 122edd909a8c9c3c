"""DuckDB reference SQL for the queries in ``plans.terms``."""

from doctriage.plans.shared_sql import (
    COEFFICIENTS_CTE,
    FREQUENCIES_CTE,
    IDF_EXPR,
    terms_cte,
)

_TRAINING_TERMS = terms_cte("pdf_corpus", 10)
_SCORING_TERMS = terms_cte("pdf_corpus", 20)

TOKENIZE_DOCUMENTS = f"""
WITH {_TRAINING_TERMS}
SELECT pdf_id, coalesce(n_words, 0)::INT AS n_words, coalesce(kept, []) AS tokens
FROM documents
LEFT JOIN (SELECT document, count(*) AS n_words FROM words GROUP BY document) USING (document)
LEFT JOIN (
    SELECT document, list(term ORDER BY word_no) AS kept FROM tokens GROUP BY document
) USING (document)
"""

BUCKET_IDF = f"""
WITH {_TRAINING_TERMS}, {FREQUENCIES_CTE}
SELECT bucket::INT AS bucket, coalesce(term_count, 0) AS term_count,
    coalesce(doc_freq, 0) AS doc_freq, coalesce(idf, 0) AS idf
FROM range(10000) every (bucket) LEFT JOIN frequencies USING (bucket)
"""

TFIDF_FEATURES = f"""
WITH {_TRAINING_TERMS}, {FREQUENCIES_CTE}
SELECT pdf_id, bucket, uses::INT AS term_count, uses * idf AS tfidf
FROM documents JOIN counts USING (document) JOIN frequencies USING (bucket)
"""

VOCABULARY_IDF = f"""
WITH {_TRAINING_TERMS}
SELECT term, bucket, sum(uses)::BIGINT AS occurrences, count(*) AS doc_freq, {IDF_EXPR} AS idf,
    count(*) OVER (PARTITION BY bucket) AS bucket_terms
FROM terms GROUP BY term, bucket
"""

FORM_INDICATIVE_TERMS = f"""
WITH {_TRAINING_TERMS},
held AS (
    SELECT term, count(*) FILTER (label = 1) AS form_docs,
        count(*) FILTER (label = 0) AS other_docs,
        (SELECT count(*) FROM documents WHERE label = 1) AS forms,
        (SELECT count(*) FROM documents WHERE label = 0) AS others
    FROM terms JOIN documents USING (document) GROUP BY term HAVING count(*) >= 5
)
SELECT term, form_docs, other_docs,
    round(
        ln((form_docs + 0.5::DOUBLE) / (forms - form_docs + 0.5))
        - ln((other_docs + 0.5::DOUBLE) / (others - other_docs + 0.5)),
        6
    ) AS log_odds
FROM held
"""

TOP_TERMS_PER_DOCUMENT = f"""
WITH {_SCORING_TERMS},
weighted AS (
    SELECT document, term, round(uses * idf, 6) AS weight
    FROM terms JOIN (SELECT term, {IDF_EXPR} AS idf FROM terms GROUP BY term) USING (term)
)
SELECT pdf_id,
    (row_number() OVER (PARTITION BY document ORDER BY weight DESC, term))::INT AS position,
    term, weight
FROM weighted JOIN documents USING (document) WHERE weight > 0 QUALIFY position <= 5
"""

COEFFICIENT_TERMS = f"""
WITH {_SCORING_TERMS}, {COEFFICIENTS_CTE},
vocabulary AS (SELECT term, bucket, sum(uses)::BIGINT AS uses FROM terms GROUP BY ALL)
SELECT bucket, coefficient, (row_number() OVER (ORDER BY coefficient, bucket))::INT AS position,
    count(term) AS n_terms, first(term ORDER BY uses DESC, term) AS top_term,
    coalesce(max(uses), 0) AS top_term_count
FROM weights LEFT JOIN vocabulary USING (bucket)
WHERE model_name = 'current' GROUP BY bucket, coefficient
"""
