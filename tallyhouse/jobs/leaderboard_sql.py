"""DuckDB SQL equivalent of the leaderboard."""

from tallyhouse.plans.common_sql import format_each
from tallyhouse.plans.scores_sql import (
    SCORE_ADOPTION,
    SCORE_DUAL_TARGET,
    SCORE_FRAUD,
    TEAMS,
)

LEADERBOARD = f"""
WITH dual AS ({SCORE_DUAL_TARGET}),
metrics AS (
    SELECT team, {format_each("pr.$ AS pr_$", ["auc_roc", "prec_100", "prec_500", "prec_1000", "map_1000"])},
           {format_each("fd.$ AS fd_$", ["auc_pr", "f1", "recall_at_5fpr"])},
           {format_each("cf.$ AS cf_$", ["rmse", "mae", "r2", "auc_roc", "f1"])},
           {format_each("ld.$ AS ld_$", ["rmse", "mae", "r2", "auc_roc", "f1"])}
    FROM {TEAMS}
    LEFT JOIN ({SCORE_ADOPTION}) pr USING (team)
    LEFT JOIN ({SCORE_FRAUD}) fd USING (team)
    LEFT JOIN (SELECT * FROM dual WHERE task = 'cashflow_shortfall') cf USING (team)
    LEFT JOIN (SELECT * FROM dual WHERE task = 'loan_default') ld USING (team)
), composites AS (
    SELECT team, round_even(avg(round(score * 10000)), 0) / 10000 AS composite, count(score)::INT AS tasks_scored
    FROM (SELECT team, unnest([pr_auc_roc, fd_auc_pr, cf_r2, ld_r2]) AS score FROM metrics) GROUP BY team
)
SELECT (row_number() OVER (ORDER BY composite DESC NULLS LAST, team))::INT AS team_rank, *
FROM composites JOIN metrics USING (team)
"""
