"""DuckDB SQL equivalents of the derived score, flag and target queries."""

from tallyhouse.plans.common_sql import (
    CUSTOMERS,
    FINANCIALS,
    round_to_cents,
    finite,
    percentile,
)


def _equal_width_bin(value: str, n_bins: int) -> str:
    min_expr = f"min({value}) OVER ()"
    max_expr = f"max({value}) OVER ()"
    return f"""(CASE WHEN {value} IS NULL THEN NULL WHEN {min_expr} = {max_expr} THEN {(n_bins - 1) // 2}
                     ELSE greatest(ceil(({value} - {min_expr}) / ({max_expr} - {min_expr}) * {n_bins}) - 1, 0) END)::INT"""


EQUAL_WIDTH_BINS = f"""
SELECT row_no, 300 + {_equal_width_bin(finite("transaction_amount"), 551)} AS amount_score,
       ['short', 'medium', 'long', 'very_long'][1 + {_equal_width_bin(finite("hours_since_last_txn"), 4)}] AS gap_band
FROM card_transactions
"""

PERCENTILE_FLAG = f"""
WITH distances AS (SELECT distance_from_home_miles AS x FROM card_transactions),
     amounts AS (SELECT transaction_amount AS x FROM card_transactions)
SELECT row_no, ({finite("distance_from_home_miles")} > {percentile("distances", 85)})::INT AS is_far,
       ({finite("transaction_amount")} < {percentile("amounts", 18)})::INT AS is_small
FROM card_transactions
"""

SIGNED_RESCALE = f"""
WITH margins AS (
    SELECT business_id, reporting_month, {finite("monthly_revenue")} - {finite("monthly_expenses")} AS x
    FROM {FINANCIALS}
), stretched AS (
    SELECT *, CASE WHEN gap > 0 THEN 100000 * gap / max(gap) OVER ()
                   WHEN gap < 0 THEN -50000 * gap / min(gap) OVER () ELSE gap END AS amount
    FROM (SELECT *, x - {percentile("margins", 25)} AS gap FROM margins)
)
SELECT business_id, reporting_month, {round_to_cents("amount")} AS scaled_amount, (scaled_amount < 0)::INT AS is_negative
FROM stretched
"""

CENSORED_DURATION = f"""
WITH scores AS (SELECT customer_id, {finite("credit_score")} AS x FROM {CUSTOMERS})
SELECT customer_id, is_early::INT AS is_event,
       CASE WHEN is_early THEN 30 + {_equal_width_bin("(CASE WHEN is_early THEN x END)", 691)}
            WHEN NOT is_early THEN 1095 END AS duration_days
FROM (SELECT *, x < {percentile("scores", 18)} AS is_early FROM scores)
"""
