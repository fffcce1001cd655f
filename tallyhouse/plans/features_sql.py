"""DuckDB reference queries for the feature tables."""

from tallyhouse.plans.common_sql import (
    CUSTOMERS,
    FINANCIALS,
    LOANS,
    PAYMENTS,
    normalize_string,
    code,
    format_each,
    finite,
    deduplicate_by_key,
    finite_or_zero,
)
from tallyhouse.sources.catalog import (
    ACTIVITY_MEASURES,
    FINANCIAL_MEASURES,
    LOAN_MEASURES,
    TRANSACTION_MEASURES,
)

_FILLED = finite_or_zero("$") + " AS $"

ADOPTION_FEATURES = f"""
WITH held AS (
    SELECT customer_id, count(*) AS num_products,
           avg({finite("balance")}) AS avg_balance, sum({finite("balance")}) AS total_balance,
           count(*) FILTER ({normalize_string("status")} = 'active') AS num_active,
           list({normalize_string("product_type")}) AS kinds
    FROM products GROUP BY customer_id
)
SELECT customer_id,
       {format_each(_FILLED, ["annual_income", "credit_score", "customer_satisfaction_score"])},
       {format_each("coalesce($, 0) AS $", ["num_products", "avg_balance", "total_balance", "num_active"])},
       {format_each("coalesce('$' IN kinds, false)::INT AS has_$", ["mortgage", "credit_card", "investment", "auto_loan"])},
       {format_each(_FILLED, ACTIVITY_MEASURES)},
       {code("preferred_channel")} AS channel_encoded
FROM {CUSTOMERS}
LEFT JOIN held USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM digital_activity) USING (customer_id)
"""

FRAUD_FEATURES = f"""
WITH kept AS (
    SELECT *, 'train' AS split FROM card_transactions WHERE is_fraud IS NOT NULL
    UNION ALL
    SELECT *, 'eval' FROM {deduplicate_by_key("card_transactions", "transaction_id", "is_fraud IS NULL")}
)
SELECT row_no, transaction_id, split,
       {format_each(_FILLED, [*TRANSACTION_MEASURES, "account_age_days"])},
       {format_each(code("$") + " AS $_enc", ["is_online", "card_present", "merchant_category", "is_international"])},
       is_fraud
FROM kept LEFT JOIN bank_customers USING (customer_id) LEFT JOIN merchants USING (merchant_id)
"""

CASHFLOW_FEATURES = f"""
WITH months AS (
    SELECT business_id, reporting_month, {format_each(finite("$") + " AS $", FINANCIAL_MEASURES)} FROM {FINANCIALS}
), means AS (
    SELECT business_id, {format_each("avg($) AS $", FINANCIAL_MEASURES)} FROM months GROUP BY business_id
), debts AS (
    SELECT business_id, 1 AS has_loan, count(*) AS num_loans,
           sum({finite("outstanding_balance")}) AS total_outstanding,
           sum({finite("monthly_payment")}) AS total_monthly_payment,
           max({finite("credit_line_utilization_pct")}) AS max_utilization,
           avg({finite("interest_rate")}) AS avg_interest_rate
    FROM business_loans GROUP BY business_id
)
SELECT business_id, {format_each(_FILLED, ["years_in_business", "num_employees"])}, {code("industry")} AS industry_enc,
       {format_each("coalesce(december.$, 0) AS $_latest", FINANCIAL_MEASURES)},
       {format_each("coalesce(means.$, 0) AS $_avg", FINANCIAL_MEASURES)},
       coalesce(december.monthly_revenue - october.monthly_revenue, 0) AS revenue_trend,
       coalesce(december.monthly_revenue / nullif(december.monthly_expenses, 0), 0) AS revenue_expense_ratio,
       coalesce(december.cash_on_hand / nullif(december.monthly_expenses, 0), 0) AS cash_runway_months,
       {format_each("coalesce($, 0) AS $", ["has_loan", "num_loans", "total_outstanding", "total_monthly_payment"])},
       {format_each("coalesce($, 0) AS $", ["max_utilization", "avg_interest_rate"])}
FROM (SELECT DISTINCT * FROM businesses)
LEFT JOIN (SELECT * FROM months WHERE reporting_month = '2025-12') december USING (business_id)
LEFT JOIN (SELECT * FROM months WHERE reporting_month = '2025-10') october USING (business_id)
LEFT JOIN means USING (business_id)
LEFT JOIN debts USING (business_id)
"""

LOAN_FEATURES = f"""
WITH paid AS (
    SELECT loan_id, count(*) FILTER (days_delinquent = 0) / count(*) AS on_time,
           sum({finite("days_delinquent")}) AS days_late
    FROM {PAYMENTS} GROUP BY loan_id
)
SELECT loan_id, {format_each(_FILLED, LOAN_MEASURES)},
       {format_each(_FILLED, ["credit_score", "annual_income", "employment_years", "debt_to_income_ratio"])},
       {format_each(_FILLED, ["num_existing_loans", "previous_defaults", "months_since_last_inquiry"])},
       {code("loan_type")} AS loan_type_enc, {code("state")} AS state_enc,
       coalesce(on_time, 1) AS on_time_rate, 1 - coalesce(on_time, 1) AS delinquent_rate,
       coalesce(days_late, 0) AS total_days_delinquent
FROM {LOANS} LEFT JOIN {CUSTOMERS} ON borrower_id = customer_id LEFT JOIN paid USING (loan_id)
"""
