"""DuckDB SQL for the data quality checks and outlier handling."""

from tallyhouse.plans.common_sql import (
    CUSTOMERS,
    format_each,
    finite,
    round_to_four_places,
    percentile,
    union_all,
)
from tallyhouse.plans.quality import (
    CATEGORY_COLUMNS,
    CUT_POINT_COLUMNS,
    CUT_POINT_PCTS,
    FACT_TABLES,
    PROFILED_TABLES,
)
from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN, FEATURE_TABLES


def _nan_to_null(table: str, column: str) -> str:
    return (
        f"nullif({column}, 'NaN')"
        if column in FEATURE_TABLES[table].measures
        else column
    )


def _value_counts(table: str, column: str, order: str, rank_filter: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               (row_number() OVER (ORDER BY {order}))::INT AS place, value, n_rows
        FROM (SELECT {column} AS value, count(*) AS n_rows FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL)
        QUALIFY {rank_filter}
    """


NULL_COUNTS = union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({_nan_to_null(name, column)}) AS n_missing
        FROM {name}"""
    for name, table in FEATURE_TABLES.items()
    for column in table.columns
)

RAW_VALUE_FREQUENCIES = union_all(
    [
        _value_counts("financials", "reporting_month", "value", "place > 0"),
        *[
            _value_counts(name, column, "n_rows DESC, value", "place <= 10")
            for name, columns in CATEGORY_COLUMNS.items()
            for column in columns
        ],
    ]
)

NUMERIC_SUMMARY = union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(x) AS n_values, avg(x) AS mean,
               stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
               quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {finite(column)} AS x FROM {name})"""
    for name in FACT_TABLES
    for column in FEATURE_TABLES[name].measures
)

DUPLICATE_REPORT = union_all(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, {len(table.columns)} AS n_columns,
               count(*) AS n_keys,
               ((SELECT count(*) FROM {name}) - coalesce(sum(versions), 0))::BIGINT AS n_repeated_rows,
               count(*) FILTER (versions > 1) AS n_conflicting_keys
        FROM (SELECT count(*) AS versions
              FROM (SELECT DISTINCT {format_each("$", (c for c in table.columns if c != ARRIVAL_ORDER_COLUMN))} FROM {name})
              GROUP BY {format_each("$", table.key)})"""
    for name, table in FEATURE_TABLES.items()
)

KEY_INTEGRITY_REPORT = union_all(
    f"""WITH parent AS (SELECT DISTINCT {FEATURE_TABLES[parent].key[0]} AS id FROM {parent})
        SELECT '{name}' AS child_table, '{column}' AS child_column, count(*) AS n_rows,
               count(*) - count(id) AS n_orphans, n_orphans / nullif(n_rows, 0) AS orphan_share,
               count(DISTINCT {column}) AS n_child_keys, (SELECT count(*) FROM parent) AS n_parent_keys,
               n_child_keys / nullif((SELECT count(*) FROM parent), 0) AS coverage
        FROM {name} LEFT JOIN parent ON {column} = id"""
    for name, table in FEATURE_TABLES.items()
    for column, parent in table.parents.items()
)

ORPHAN_TRANSACTIONS = """
SELECT * FROM (
    SELECT row_no, transaction_id, customer_id, merchant_id,
           customer_id NOT IN (SELECT customer_id FROM bank_customers) AS unknown_customer,
           merchant_id NOT IN (SELECT merchant_id FROM merchants) AS unknown_merchant
    FROM card_transactions
) WHERE unknown_customer OR unknown_merchant
"""

COLUMN_PROFILE = union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, '{data_type.simpleString().upper()}' AS data_type,
               count(*) - count(x) AS n_null, count(x) AS n_not_null, count(DISTINCT x) AS n_distinct,
               {round_to_four_places("n_null / greatest(count(*), 1)")} AS null_share,
               {round_to_four_places("n_distinct / greatest(count(*), 1)")} AS distinct_share,
               null_share <= 0.5 AS null_ok, distinct_share <= 0.5 AS distinct_ok
        FROM (SELECT {_nan_to_null(name, column)} AS x FROM {name})"""
    for name in PROFILED_TABLES
    for column, data_type in FEATURE_TABLES[name].columns.items()
)

EXACT_PERCENTILES = union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, {pct} AS pct, count({finite(column)}) AS n_values,
               {percentile(f"(SELECT {column} AS x FROM {name})", pct)} AS value
        FROM {name}"""
    for name, columns in CUT_POINT_COLUMNS.items()
    for column in columns
    for pct in CUT_POINT_PCTS
)

CLASS_BALANCE = """
SELECT task, label, count(*) AS n_rows, count(*) / sum(count(*)) OVER classes AS share,
       sum(count(*)) OVER classes / (count(*) * count(*) OVER classes) AS weight
FROM (
    SELECT task, flag AS label FROM outcomes WHERE split = 'train'
    UNION ALL
    SELECT 'fraud_detection', is_fraud FROM card_transactions WHERE is_fraud IS NOT NULL
)
GROUP BY task, label
WINDOW classes AS (PARTITION BY task)
"""

_TREATED = """
    coalesce($ NOT BETWEEN $_low AND $_high, false) AS $_outlier,
    CASE WHEN $ < $_low THEN $_low WHEN $ > $_high THEN $_high ELSE $ END AS $_clipped
"""
_BOUNDS = """
    avg($) OVER () - 3 * stddev_samp($) OVER () AS $_low, avg($) OVER () + 3 * stddev_samp($) OVER () AS $_high
"""
OUTLIERS_BY_DEVIATION = f"""
WITH measured AS (
    SELECT row_no, {finite("transaction_amount")} AS amount, {finite("distance_from_home_miles")} AS distance
    FROM card_transactions
)
SELECT row_no, {format_each(_TREATED, ["amount", "distance"])}
FROM (SELECT *, {format_each(_BOUNDS, ["amount", "distance"])} FROM measured)
"""

OUTLIERS_BY_RANGE = f"""
SELECT customer_id,
       CASE WHEN credit BETWEEN 300 AND 850 THEN credit END AS credit_score,
       CASE WHEN mood BETWEEN 1 AND 10 THEN mood END AS customer_satisfaction_score,
       CASE WHEN age BETWEEN 30 AND 3650 THEN age END AS account_age_days,
       coalesce(credit NOT BETWEEN 300 AND 850, false)::INT + coalesce(mood NOT BETWEEN 1 AND 10, false)::INT
           + coalesce(age NOT BETWEEN 30 AND 3650, false)::INT AS n_out_of_range
FROM (
    SELECT customer_id, nullif(credit_score, 'NaN') AS credit, nullif(customer_satisfaction_score, 'NaN') AS mood,
           nullif(account_age_days, 'NaN') AS age
    FROM {CUSTOMERS}
)
"""
