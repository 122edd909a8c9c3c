"""DuckDB reference SQL for the queries in ``plans.quality``."""

from doctriage.plans.shared_sql import SCORED_CORPUS_CTE, scores_cte

_CONFUSION = f"""
WITH {SCORED_CORPUS_CTE},
confusion AS (
    SELECT row_number() OVER downwards AS point, prob AS threshold,
        (sum(sum(label)) OVER downwards)::BIGINT AS tp,
        (sum(sum(1 - label)) OVER downwards)::BIGINT AS fp,
        (sum(sum(label)) OVER () - tp)::BIGINT AS fn,
        (sum(sum(1 - label)) OVER () - fp)::BIGINT AS tn,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        tp / (tp + fp) AS "precision",
        2 * tp / (2 * tp + fp + fn) AS f_measure
    FROM scored GROUP BY prob WINDOW downwards AS (ORDER BY prob DESC)
)"""

# ROC AUC computed with the rank-sum (Mann-Whitney U) formula.
_AUC = """
count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
(sum(middle_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
    AS auc"""

ROC_AUC = f"""
WITH {SCORED_CORPUS_CTE}
SELECT {_AUC}
FROM (
    SELECT label, (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank
    FROM scored WINDOW upwards AS (ORDER BY prob)
)
"""

AUC_BY_SITE = f"""
WITH {SCORED_CORPUS_CTE}
SELECT site, {_AUC}
FROM (
    SELECT site, label, (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank
    FROM scored WINDOW upwards AS (PARTITION BY site ORDER BY prob)
)
GROUP BY site
"""

ROC_CURVE = f"""
{_CONFUSION}
SELECT point, threshold, coalesce(fp / nullif(fp + tn, 0), 0) AS fpr, recall AS tpr FROM confusion
UNION ALL SELECT 0, NULL, 0, 0
UNION ALL SELECT count(*) + 1, NULL, 1, 1 FROM confusion
"""

PR_CURVE = f"""
{_CONFUSION}
SELECT point, threshold, recall, "precision" FROM confusion
UNION ALL SELECT 0, NULL, 0, "precision" FROM confusion WHERE point = 1
"""

F_MEASURE_BY_THRESHOLD = (
    f"{_CONFUSION} SELECT threshold, tp, fp, fn, f_measure FROM confusion"
)

BEST_THRESHOLD = f"""
{_CONFUSION}
SELECT 'default' AS choice, 0.5::DOUBLE AS threshold,
    count(*) FILTER (prob > 0.5 AND label = 1) AS tp,
    count(*) FILTER (prob > 0.5 AND label = 0) AS fp,
    count(*) FILTER (prob <= 0.5 AND label = 1) AS fn,
    count(*) FILTER (prob <= 0.5 AND label = 0) AS tn,
    CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f_measure
FROM scored HAVING count(*) > 0
UNION ALL
SELECT 'best', threshold, tp, fp, fn, tn, f_measure FROM confusion
QUALIFY row_number() OVER (ORDER BY f_measure DESC, threshold DESC) = 1
"""

REVIEW_GAINS = f"""
{_CONFUSION}
SELECT top_percent, threshold AS cutoff, tp + fp AS reviewed, tp AS found, "precision", recall
FROM (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS top_percent)
JOIN confusion ON tp + fp >= ((tp + fp + fn + tn) * top_percent + 99) // 100
QUALIFY row_number() OVER (PARTITION BY top_percent ORDER BY point) = 1
"""

CALIBRATION_BINS = f"""
WITH {SCORED_CORPUS_CTE}
SELECT least(floor(10 * prob), 9)::INT AS band, count(*) AS n_docs,
    sum(label)::BIGINT AS positives, avg(prob) AS mean_prob, avg(label) AS positive_share
FROM scored GROUP BY band
"""

COMPARE_SAVED_MODELS = f"""
WITH {SCORED_CORPUS_CTE}, {scores_cte("earlier", "previous")}
SELECT earlier.prob > 0.5 AS previous_form, scored.prob > 0.5 AS current_form, count(*) AS n_docs,
    sum(scored.label)::BIGINT AS positives, avg(abs(scored.prob - earlier.prob)) AS mean_abs_change
FROM scored JOIN earlier USING (document) GROUP BY ALL
"""
