"""DuckDB SQL for the loan and business financials queries."""

from tallyhouse.plans.common_sql import (
    CUSTOMERS,
    FINANCIALS,
    LOANS,
    PAYMENTS,
    normalize_category,
    round_to_cents,
    normalize_string,
    format_each,
    finite,
    union_all,
)
from tallyhouse.sources.catalog import FINANCIAL_MEASURES

_KNOWN_MONTHS = f"""(
    SELECT business_id, reporting_month, {format_each(finite("$") + " AS $", FINANCIAL_MEASURES)}
    FROM {FINANCIALS} WHERE business_id IN (SELECT business_id FROM businesses)
)"""

PAYMENT_DETAIL = f"""
SELECT loan_id, count(*) AS n_months, count(*) FILTER (delay > 0) AS n_late, count(*) FILTER (paid <= 0) AS n_missed,
       max(delay) AS max_days_late,
       sum(paid) FILTER (due IS NOT NULL) / nullif(sum(due) FILTER (paid IS NOT NULL), 0) AS paid_ratio,
       CASE WHEN count(delay) > 1 THEN regr_slope(delay, month_number) END AS delay_trend
FROM (
    SELECT loan_id, month_number, {finite("days_delinquent")} AS delay,
           {finite("amount_paid")} AS paid, {finite("amount_due")} AS due
    FROM {PAYMENTS} WHERE loan_id IN (SELECT loan_id FROM loans)
)
GROUP BY loan_id
"""

FINANCIAL_SPREAD = union_all(
    f"""SELECT business_id, '{measure}' AS measure, count({measure}) AS n_months, min({measure}) AS min_value,
               max({measure}) AS max_value, stddev_samp({measure}) AS volatility
        FROM {_KNOWN_MONTHS} GROUP BY business_id"""
    for measure in FINANCIAL_MEASURES
)

FINANCIAL_MONTH_CHANGES = f"""
SELECT business_id, reporting_month, lag(reporting_month) OVER months AS previous_month,
       {format_each("$ - lag($) OVER months AS $_change", FINANCIAL_MEASURES)},
       accounts_receivable / nullif(accounts_payable, 0) AS receivables_to_payables
FROM {_KNOWN_MONTHS}
WINDOW months AS (PARTITION BY business_id ORDER BY reporting_month)
"""

LOAN_AFFORDABILITY = f"""
WITH terms AS (
    SELECT loan_id, borrower_id, {finite("principal")} AS p, {finite("interest_rate")} / 1200 AS r,
           {finite("term_months")} AS n,
           CASE WHEN p > 0 AND n > 0 AND r = 0 THEN p / n
                WHEN p > 0 AND n > 0 AND r > 0 THEN p * r * pow(1 + r, n) / (pow(1 + r, n) - 1) END AS payment
    FROM {LOANS}
)
SELECT loan_id, borrower_id, {round_to_cents(finite("payment"))} AS annuity_payment,
       CASE WHEN {finite("annual_income")} > 0 THEN annuity_payment / (annual_income / 12) END AS payment_to_income
FROM terms LEFT JOIN {CUSTOMERS} ON borrower_id = customer_id
"""

BORROWERS_FROM_LOANS = f"""
SELECT borrower_id, loan_id AS first_loan_id, {normalize_string("loan_type")} AS first_loan_type,
       {finite("principal")} AS first_principal, origination_date AS first_origination_date,
       count(*) OVER own AS n_loans, coalesce(sum({finite("principal")}) OVER own, 0) AS total_principal
FROM {LOANS}
WINDOW own AS (PARTITION BY borrower_id)
QUALIFY row_no = min(row_no) OVER own
"""

INSTALLMENT_SCHEDULE = f"""
SELECT loan_id, month_number::INT AS month_number,
       (date_trunc('month', origination_date) + to_months(month_number::INT))::DATE + 14 AS payment_due_date,
       {round_to_cents(finite("monthly_payment"))} AS amount_due
FROM (
    SELECT *, unnest(generate_series(1, term_months::INT)) AS month_number
    FROM {LOANS} WHERE term_months BETWEEN 12 AND 84 AND term_months = floor(term_months)
)
"""

_OBSERVED_LOANS = f"""(
    SELECT {normalize_category("loan_type")} AS loan_type, amount AS day, flag
    FROM {LOANS} JOIN outcomes ON loan_id = entity_id
    WHERE task = 'loan_default' AND split = 'train' AND {finite("amount")} > 0
)"""

LOAN_SURVIVAL_CURVES = f"""
WITH days AS (
    SELECT loan_type, day, count(*) FILTER (flag = 1) AS n_defaults, count(*) FILTER (flag <> 1) AS n_censored
    FROM {_OBSERVED_LOANS} GROUP BY loan_type, day
), risk_sets AS (
    SELECT *, (sum(n_defaults + n_censored) OVER (PARTITION BY loan_type ORDER BY day DESC))::BIGINT AS n_at_risk
    FROM days
)
SELECT loan_type, day, n_at_risk, n_defaults, n_censored, product(1 - n_defaults / n_at_risk) OVER so_far AS survival,
       nullif(survival, 0) * sqrt(sum(n_defaults / n_at_risk / nullif(n_at_risk - n_defaults, 0)) OVER so_far)
           AS std_error
FROM risk_sets
WINDOW so_far AS (PARTITION BY loan_type ORDER BY day)
"""

LOAN_SURVIVAL_DIFFERENCES = f"""
WITH days AS (
    SELECT day, count(*) FILTER (flag = 1) AS d, sum(count(*)) OVER (ORDER BY day DESC) AS n
    FROM {_OBSERVED_LOANS} GROUP BY day
), shares AS (
    SELECT loan_type, days.day, d, n, count(*) / n AS share
    FROM days JOIN {_OBSERVED_LOANS} own ON own.day >= days.day GROUP BY loan_type, days.day, d, n
), expected AS (
    SELECT loan_type, sum(d * share) AS expected_defaults,
           sum(d * share * (1 - share) * (n - d) / nullif(n - 1, 0)) AS variance
    FROM shares GROUP BY loan_type
)
SELECT loan_type, count(*) AS n_loans, count(*) FILTER (flag = 1) AS n_defaults, expected_defaults,
       (n_defaults - expected_defaults) / sqrt(nullif(variance, 0)) AS z_score
FROM {_OBSERVED_LOANS} JOIN expected USING (loan_type) GROUP BY loan_type, expected_defaults, variance
"""
