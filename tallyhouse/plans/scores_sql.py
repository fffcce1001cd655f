"""DuckDB SQL for validating and scoring the prediction files."""

from tallyhouse.plans.common_sql import (
    MISSING_MARKERS_SQL,
    round_to_cents,
    finite,
    round_to_four_places,
    parse_number,
)
from tallyhouse.plans.curves_sql import (
    CAMPAIGN_TOP_CUSTOMERS,
    CONFUSION,
    CURVE_AREAS,
    SCORED_LINES,
)

_REQUIRED_NAMES = """(
    SELECT * FROM (VALUES
        ('product_recommendation', 'entity_id', 'customer_id'),
        ('product_recommendation', 'prediction', 'adoption_probability'),
        ('fraud_detection', 'entity_id', 'transaction_id'),
        ('fraud_detection', 'prediction', 'fraud_probability'),
        ('cashflow_shortfall', 'entity_id', 'business_id'),
        ('cashflow_shortfall', 'prediction', 'predicted_shortfall_amount'),
        ('cashflow_shortfall', 'predicted_flag', 'predicted_shortfall_flag'),
        ('loan_default', 'entity_id', 'loan_id'),
        ('loan_default', 'prediction', 'predicted_days_to_default'),
        ('loan_default', 'predicted_flag', 'predicted_default_flag')
    ) required(task, field, name)
)"""

TEAMS = "(SELECT DISTINCT team FROM submissions WHERE NOT starts_with(team, '.'))"

SUBMISSION_ERRORS = f"""
WITH required AS {_REQUIRED_NAMES},
cells AS (
    SELECT *, CASE field WHEN 'prediction' THEN prediction ELSE predicted_flag END AS cell
    FROM submissions JOIN {TEAMS} USING (team) JOIN required USING (task)
), fatal AS (
    SELECT team, task, 'no_file' AS problem, 'file' AS field, 1::BIGINT AS n
    FROM (SELECT team, unnest((SELECT list(DISTINCT task) FROM required)) AS task FROM {TEAMS})
    ANTI JOIN submissions USING (team, task)
    UNION ALL
    SELECT DISTINCT team, task, 'missing_column', field, 1 FROM cells WHERE name NOT IN string_split(header, ',')
), checked AS (
    SELECT * FROM cells ANTI JOIN fatal USING (team, task)
)
SELECT * FROM fatal
UNION ALL
SELECT team, task, 'missing_ids', 'entity_id', count(*)
FROM (SELECT DISTINCT team, task FROM checked) JOIN outcomes USING (task)
ANTI JOIN submissions USING (team, task, entity_id)
WHERE split = 'eval' GROUP BY team, task
UNION ALL
SELECT team, task, 'missing_values', field, count(*) FROM checked
WHERE field <> 'entity_id' AND coalesce(cell, '') IN {MISSING_MARKERS_SQL} GROUP BY team, task, field
UNION ALL
SELECT team, task, 'bad_values', field, count(*) FROM checked
WHERE field <> 'entity_id' AND cell NOT IN {MISSING_MARKERS_SQL}
  AND ({parse_number("cell")} IS NULL OR field = 'predicted_flag' AND trunc({parse_number("cell")}) NOT IN (0, 1))
GROUP BY team, task, field
"""

SUBMISSION_FORMAT_AUDIT = f"""
WITH names AS (SELECT task, list(name ORDER BY name) AS names FROM {_REQUIRED_NAMES} GROUP BY task),
wanted AS (SELECT task, entity_id, true AS is_wanted FROM outcomes WHERE split = 'eval'),
lines AS (
    SELECT *, {parse_number("prediction")} AS p, {parse_number("predicted_flag")} AS f,
           CASE task WHEN 'cashflow_shortfall' THEN p IS NOT NULL AND f IN (0, 1)
                     WHEN 'loan_default' THEN p = floor(p) AND f IN (0, 1) ELSE p BETWEEN 0 AND 1 END AS is_proper
    FROM submissions JOIN {TEAMS} USING (team) JOIN names USING (task) LEFT JOIN wanted USING (task, entity_id)
)
SELECT *, header_ok AND n_missing_ids + n_unknown_ids + n_repeated_ids + n_bad_rows = 0 AS conforms
FROM (
    SELECT team, task, count(*) AS n_rows,
           (SELECT count(*) FROM wanted WHERE wanted.task = lines.task)
               - count(DISTINCT entity_id) FILTER (is_wanted) AS n_missing_ids,
           count(*) - count(is_wanted) AS n_unknown_ids,
           count(entity_id) - count(DISTINCT entity_id) AS n_repeated_ids,
           count(*) FILTER (is_proper IS NOT TRUE) AS n_bad_rows,
           bool_and(list_sort(string_split(header, ',')) = names) AS header_ok
    FROM lines GROUP BY team, task
)
"""


def _filter_valid_submissions(rows: str) -> str:
    return f"(SELECT * FROM {rows} JOIN {TEAMS} USING (team) ANTI JOIN ({SUBMISSION_ERRORS}) USING (team, task))"


SCORE_ADOPTION = f"""
SELECT team, {round_to_four_places("any_value(auc_roc)")} AS auc_roc,
       {round_to_four_places("avg((adopted = 1)::INT) FILTER (list_rank <= 100)")} AS prec_100,
       {round_to_four_places("avg((adopted = 1)::INT) FILTER (list_rank <= 500)")} AS prec_500,
       {round_to_four_places("avg((adopted = 1)::INT)")} AS prec_1000,
       {round_to_four_places("sum(precision * (adopted = 1)::INT) / least(1000, any_value(n_positive))")} AS map_1000
FROM {_filter_valid_submissions(f"({CURVE_AREAS})")} areas JOIN ({CAMPAIGN_TOP_CUSTOMERS}) USING (team)
WHERE task = 'product_recommendation' AND areas.auc_roc IS NOT NULL GROUP BY team
"""

SCORE_FRAUD = f"""
WITH cutoffs AS (
    SELECT team, task,
           coalesce(arg_min(2 * tp / (tp + fp + positives), threshold) FILTER (threshold >= 0.5), 0) AS f1,
           coalesce(max(tp / nullif(positives, 0)) FILTER (is_corner AND 20 * fp <= negatives), 0) AS recall
    FROM {CONFUSION} WHERE task = 'fraud_detection' GROUP BY team, task
)
SELECT team, {round_to_four_places("auc_pr")} AS auc_pr, {round_to_four_places("f1")} AS f1, {round_to_four_places("recall")} AS recall_at_5fpr
FROM {_filter_valid_submissions(f"({CURVE_AREAS})")} JOIN cutoffs USING (team, task)
"""

SCORE_DUAL_TARGET = f"""
WITH sums AS (
    SELECT team, task, avg(pow(score - actual, 2)) AS mse, avg(abs(score - actual)) AS mae,
           CASE WHEN min(actual) = max(actual) THEN (mse = 0)::INT ELSE 1 - mse / var_pop(actual) END AS r2,
           avg(guess) FILTER (flag = 1) AS tpr, avg(1 - guess) FILTER (flag <> 1) AS tnr,
           2 * sum(guess) FILTER (flag = 1) / (sum(guess) + count(*) FILTER (flag = 1)) AS f1
    FROM (SELECT *, {finite("amount")} AS actual FROM {_filter_valid_submissions(SCORED_LINES)})
    WHERE task IN ('cashflow_shortfall', 'loan_default') GROUP BY team, task
)
SELECT team, task, {round_to_cents("sqrt(mse)")} AS rmse, {round_to_cents("mae")} AS mae, {round_to_four_places("r2")} AS r2,
       {round_to_four_places("coalesce((tpr + tnr) / 2, 0)")} AS auc_roc, {round_to_four_places("coalesce(f1, 0)")} AS f1
FROM sums
"""

TEAM_AUC_DIFFERENCES = f"""
WITH predictions AS (
    SELECT task, team, entity_id, flag = 1 AS is_positive, arg_min({parse_number("prediction")}, row_no) + 0.0 AS score
    FROM {_filter_valid_submissions("submissions")} JOIN outcomes USING (task, entity_id)
    WHERE task IN ('product_recommendation', 'fraud_detection') AND split = 'eval'
    GROUP BY ALL
), midranks AS (
    SELECT *, count(*) OVER (PARTITION BY task, team) - count(*) OVER (PARTITION BY task, team, is_positive) AS n_other,
           (rank() OVER everyone + count(*) OVER everyone - rank() OVER own - count(*) OVER own) / 2 AS n_other_below
    FROM predictions
    WINDOW everyone AS (PARTITION BY task, team ORDER BY score),
           own AS (PARTITION BY task, team, is_positive ORDER BY score)
), placements AS (
    SELECT *, if(is_positive, n_other_below, n_other - n_other_below) / n_other AS share FROM midranks WHERE n_other > 1
), classes AS (
    SELECT task, a.team AS team_a, b.team AS team_b, is_positive, avg(a.share) AS mean_a, avg(b.share) AS mean_b,
           var_samp(a.share) / count(*) AS var_a, var_samp(b.share) / count(*) AS var_b,
           var_samp(a.share - b.share) / count(*) AS var_difference
    FROM placements a JOIN placements b USING (task, entity_id, is_positive)
    WHERE a.team < b.team GROUP BY ALL
)
SELECT task, team_a, team_b, max(mean_a) FILTER (is_positive) AS auc_a, max(mean_b) FILTER (is_positive) AS auc_b,
       sqrt(sum(var_a)) AS se_a, sqrt(sum(var_b)) AS se_b, sqrt(sum(var_difference)) AS se_difference,
       abs(auc_a - auc_b) > 1.96 * se_difference AS significant
FROM classes GROUP BY task, team_a, team_b HAVING count(*) = 2
"""
