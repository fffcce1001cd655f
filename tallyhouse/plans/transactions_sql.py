"""DuckDB SQL equivalents of the transaction log queries."""

from tallyhouse.plans.common_sql import (
    TRANSACTIONS,
    format_each,
    finite,
    finite_or_zero,
)
from tallyhouse.sources.catalog import TRANSACTION_MEASURES

HOURS_SINCE_PREVIOUS = f"""
SELECT transaction_id, customer_id, lag(transaction_id) OVER history AS previous_transaction_id,
       epoch(transaction_datetime - lag(transaction_datetime) OVER history) / 3600 AS hours_since_previous
FROM {TRANSACTIONS} WHERE transaction_datetime IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_datetime, transaction_id)
UNION ALL
SELECT transaction_id, customer_id, NULL, NULL FROM {TRANSACTIONS} WHERE transaction_datetime IS NULL
"""

RATIO_TO_CUSTOMER_MEDIAN = f"""
SELECT transaction_id, customer_id,
       median({finite("transaction_amount")}) OVER (PARTITION BY customer_id) AS median_amount,
       {finite("transaction_amount")} / nullif(median_amount, 0) AS ratio_to_median
FROM {TRANSACTIONS}
"""

TRAILING_DAY_COUNT = f"""
SELECT transaction_id, customer_id,
       CASE WHEN transaction_datetime IS NOT NULL THEN count(*) OVER (
           PARTITION BY customer_id ORDER BY transaction_datetime
           RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) END AS n_last_24h
FROM {TRANSACTIONS}
"""

FRAUD_HISTORY_FEATURES = f"""
SELECT transaction_id, {format_each(finite_or_zero("$") + " AS $", TRANSACTION_MEASURES)},
       coalesce(hour(transaction_datetime), 0)::INT AS hour_of_day,
       coalesce(isodow(transaction_datetime) - 1, 0)::INT AS day_of_week,
       {format_each(finite_or_zero("$") + " AS $", ["hours_since_previous", "ratio_to_median"])},
       coalesce(n_last_24h, 0) AS n_last_24h, is_fraud
FROM {TRANSACTIONS}
JOIN ({HOURS_SINCE_PREVIOUS}) USING (transaction_id)
JOIN ({RATIO_TO_CUSTOMER_MEDIAN}) USING (transaction_id)
JOIN ({TRAILING_DAY_COUNT}) USING (transaction_id)
"""

FRAUD_BY_HOUR_AND_WEEKDAY = f"""
SELECT (isodow(transaction_datetime) - 1)::INT AS day_of_week, hour(transaction_datetime)::INT AS hour_of_day,
       count(*) AS n_transactions, count(is_fraud) AS n_labelled, count(*) FILTER (is_fraud = 1) AS n_fraud,
       n_fraud / nullif(n_labelled, 0) AS fraud_rate
FROM {TRANSACTIONS} WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2
"""
