"""DuckDB SQL for the generated tables that require no random sampling."""

from tallyhouse.plans.common_sql import CUSTOMERS, MERCHANTS, normalize_string, finite

QUOTA_DIMENSION = f"""
WITH categories AS (
    SELECT DISTINCT {normalize_string("merchant_category")} AS merchant_category FROM merchants
    WHERE merchant_category IS NOT NULL
), quotas AS (
    SELECT merchant_category,
           greatest((SELECT count(DISTINCT transaction_id) FROM card_transactions) // 100 // count(*) OVER (), 1) AS m
    FROM categories
)
SELECT merchant_category, slot,
       CASE WHEN slot > m - greatest(m * 15 // 100, 1) THEN 'Yes' ELSE 'No' END AS is_international
FROM (SELECT *, unnest(generate_series(1, m)) AS slot FROM quotas)
"""

EXPAND_TIERS = f"""
SELECT customer_id, tier_no, product_type
FROM {CUSTOMERS}
JOIN (VALUES (1, 'checking'), (2, 'savings'), (3, 'credit_card'), (4, 'mortgage'), (5, 'investment'),
             (6, 'auto_loan')) tiers(tier_no, product_type)
  ON tier_no <= {finite("num_existing_loans")}
"""

MERCHANT_GROUPS = f"""
SELECT *, row_number() OVER (alike ORDER BY merchant_id) AS member_no, count(*) OVER alike AS group_size
FROM (
    SELECT merchant_id, {normalize_string("merchant_category")} AS merchant_category,
           {normalize_string("is_international")} AS is_international
    FROM {MERCHANTS} WHERE merchant_category IS NOT NULL AND is_international IS NOT NULL
)
WINDOW alike AS (PARTITION BY merchant_category, is_international)
"""
