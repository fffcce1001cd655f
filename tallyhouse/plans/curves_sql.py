"""DuckDB reference queries for the ROC and PR curves, thresholds and campaign lists."""

from tallyhouse.plans.common_sql import round_to_cents, parse_number

SCORED_LINES = f"""(
    SELECT row_no, team, task, entity_id, flag, amount,
           {parse_number("prediction")} AS score, trunc({parse_number("predicted_flag")}) AS guess
    FROM submissions JOIN outcomes USING (task, entity_id)
    WHERE split = 'eval' AND score IS NOT NULL
)"""

CONFUSION = f"""(
    SELECT *, row_number() OVER falling AS point,
           (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
           (sum(pos) OVER file)::BIGINT AS positives, (sum(neg) OVER file)::BIGINT AS negatives,
           point = 1 OR lead([pos, neg]) OVER falling IS DISTINCT FROM [pos, neg] AS is_corner
    FROM (
        SELECT team, task, score AS threshold, count(*) FILTER (flag = 1) AS pos, count(*) FILTER (flag <> 1) AS neg
        FROM {SCORED_LINES} WHERE task IN ('product_recommendation', 'fraud_detection') GROUP BY ALL
    )
    WINDOW file AS (PARTITION BY team, task), falling AS (PARTITION BY team, task ORDER BY threshold DESC)
)"""

PR_POINTS = f"""
WITH confusion AS {CONFUSION}
SELECT team, task, point, threshold, tp, fp, tp / (tp + fp) AS precision, tp / nullif(positives, 0) AS recall
FROM confusion
UNION ALL
SELECT DISTINCT team, task, 0, NULL, 0, 0, 1, 0 FROM confusion
"""

ROC_POINTS = f"""
WITH confusion AS {CONFUSION}
SELECT team, task, row_number() OVER (PARTITION BY team, task ORDER BY threshold DESC) AS point, threshold,
       fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM confusion WHERE is_corner
UNION ALL
SELECT DISTINCT team, task, 0, NULL, 0, 0 FROM confusion
"""

THRESHOLD_TABLE = f"""
SELECT team, task, fpr_pct, {round_to_cents("exact")} AS threshold, {round_to_cents("tpr")} AS tpr
FROM (SELECT team, task, round_even(fpr * 100, 0)::INT AS fpr_pct, threshold AS exact, tpr FROM ({ROC_POINTS}))
WHERE fpr_pct BETWEEN 1 AND 10 AND tpr IS NOT NULL
QUALIFY exact = max(exact) OVER (PARTITION BY team, task, fpr_pct)
"""

BEST_F1_THRESHOLD = f"""
SELECT team, task, threshold, 2 * tp / (tp + fp + positives) AS f1, tp, fp
FROM {CONFUSION}
QUALIFY row_number() OVER (PARTITION BY team, task ORDER BY f1 DESC, threshold DESC) = 1
"""

RECALL_AT_REVIEW_BUDGET = f"""
SELECT team, max(positives + negatives) AS n_scored, min(threshold) FILTER (affordable) AS threshold,
       coalesce(max(tp + fp) FILTER (affordable), 0) AS n_flagged,
       coalesce(max(tp) FILTER (affordable), 0) AS n_caught,
       coalesce(n_caught / nullif(max(positives), 0), 0) AS recall
FROM (SELECT *, 20 * (tp + fp) <= positives + negatives AS affordable FROM {CONFUSION})
WHERE task = 'fraud_detection' GROUP BY team
"""

CAMPAIGN_TOP_CUSTOMERS = f"""
WITH ranked AS (
    SELECT team, (row_number() OVER (PARTITION BY team ORDER BY score DESC, entity_id, row_no))::INT AS list_rank,
           entity_id AS customer_id, score AS prediction, flag AS adopted
    FROM {SCORED_LINES} WHERE task = 'product_recommendation' QUALIFY list_rank <= 1000
), counted AS (
    SELECT *, count(*) FILTER (adopted = 1) OVER (PARTITION BY team ORDER BY list_rank) AS hits,
           hits / list_rank AS precision
    FROM ranked
)
SELECT *,
       coalesce(avg(precision) FILTER (adopted = 1) OVER (PARTITION BY team ORDER BY list_rank), 0) AS hit_precision
FROM counted
"""

CURVE_AREAS = f"""
SELECT team, task, max(tp + fp) AS n_scored, max(tp) AS n_positive,
       sum((fp - fp_before) * (tp + tp_before)) / nullif(2 * max(tp) * max(fp), 0) AS auc_roc,
       coalesce(sum((recall - recall_before) * (precision + precision_before) / 2), 0) AS auc_pr
FROM (
    SELECT *, lag(tp) OVER curve AS tp_before, lag(fp) OVER curve AS fp_before,
           lag(recall) OVER curve AS recall_before, lag(precision) OVER curve AS precision_before
    FROM ({PR_POINTS}) WINDOW curve AS (PARTITION BY team, task ORDER BY point)
)
GROUP BY team, task
"""
