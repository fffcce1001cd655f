"""Test queries on a small synthetic bank dataset against hand-computed results."""

from datetime import date, datetime
from math import inf, nan, sqrt

import pytest

from tallyhouse.plans import (
    curves,
    features,
    generation,
    lending,
    quality,
    scores,
    targets,
    transactions,
)
from tallyhouse.sources.catalog import FINANCIAL_MEASURES, TRANSACTION_MEASURES
from tests.support import assert_same_rows, collect_sorted_rows, write_bank

ADOPTION = "product_recommendation"
HEADER = "customer_id,adoption_probability"


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


BANK = {
    "bank_customers": table(
        "customer_id annual_income credit_score customer_satisfaction_score account_age_days state employment_years",
        ("C1", 50_000, 850, 9.5, 30, " TX", 4),
        ("C1", 50_000, 850, 9.5, 30, " TX", 4),
        ("C2", nan, 851, inf, None, "ca"),
        ("C3", None, nan, 1, 29, "AK"),
    ),
    "products": table(
        "account_id customer_id product_type balance status",
        ("A1", "C1", " Mortgage\xa0", 100, "ACTIVE"),
        ("A1", "C1", " Mortgage\xa0", 100, "ACTIVE"),
        ("A2", "C1", "credit_card", 400, "closed"),
        ("A3", "C1", "savings", inf, None),
        ("A4", "C2", "auto_loan", None, "active"),
        ("A4", "c3", "investment", 7, "active"),
    ),
    "digital_activity": table(
        "customer_id avg_monthly_logins mobile_app_sessions_30d online_transactions_30d preferred_channel",
        ("C1", 3, nan, 5, "Web "),
        ("C1", 3, nan, 5, "Web "),
        ("C2", 1, 2, None, "branch"),
        ("X1", 9, 9, 9, "app"),
    ),
    "merchants": table(
        "merchant_id merchant_category is_international",
        ("M1", "Gas", "No"),
        ("M1", "Gas", "No"),
        ("M0", "gas ", "NO"),
        ("M2", "dining", None),
    ),
    "card_transactions": table(
        "row_no transaction_id customer_id merchant_id transaction_datetime is_online is_fraud "
        + " ".join(TRANSACTION_MEASURES),
        (1, "T1", "C1", "M1", datetime(2025, 11, 1, 9), "YES", 1, 10, 1, 2, inf, 4),
        (2, "T3", "C1", "M2", datetime(2025, 11, 2, 9), "no", None, 30, 2),
        (3, "T2", "C1", "MX", datetime(2025, 11, 2, 9), None, 0, 80, 3),
        (4, "T3", "C2", "M1", datetime(2025, 11, 5, 5), "maybe", None, 99, 50),
        (5, "T2", "CX", "M0", datetime(2025, 11, 5, 5), " No", 0, nan, None),
        (6, "T4", "C2", "M0", None, "no", 0, 10, 3),
    ),
    "businesses": table(
        "business_id years_in_business num_employees industry",
        ("B1", 5, 12, "Retail "),
        ("B1", 5, 12, "Retail "),
        ("B2", inf, None, None),
        ("B3", 1, 2, "construction"),
    ),
    "financials": table(
        f"business_id reporting_month {' '.join(FINANCIAL_MEASURES)}",
        ("B1", "2025-10", 100, 20, 6, 3, None),
        ("B1", "2025-10", 100, 20, 6, 3, None),
        ("B1", "2025-12", 160, 40, nan, 5, 100),
        ("B2", "2025-12", 50, 0, 1, 0, 9),
        ("BX", "2025-12", 1, 1, 1, 1, 1),
    ),
    "business_loans": table(
        "loan_id business_id outstanding_balance monthly_payment credit_line_utilization_pct interest_rate",
        ("D1", "B1", 1000, 10, 30, 4),
        ("D1", "B1", 1000, 10, 30, 4),
        ("D2", "B1", None, 5, inf, 10),
        ("D3", "B2"),
    ),
    "loans": table(
        "row_no loan_id borrower_id principal interest_rate term_months monthly_payment loan_type origination_date",
        (9, "L1", "C3", 1, 1, 84, 1, "auto", date(2020, 1, 1)),
        (2, "L1", "C1", 1200, 5, 12, 100.125, "Personal ", date(2023, 12, 31)),
        (1, "L2", "C1", None, 0, 12.5, inf, "student", None),
        (5, "L3", "CX", 300, 2, None, 7, None, date(2024, 5, 5)),
    ),
    "payment_history": table(
        "loan_id month_number amount_due amount_paid days_delinquent",
        ("L1", 1, 100, 100, 0),
        ("L1", 1, 100, 100, 0),
        ("L1", 2, 100, 0, 10),
        ("L1", 3, 100, None, 20),
        ("L1", 5, None, 70, None),
        ("L3", 1, 0, 5, inf),
        ("LX", 1, 1, 1, 70),
    ),
    "outcomes": table(
        "entity_id task split flag",
        *[(f"E{n}", ADOPTION, "eval", int(n < 2)) for n in range(22)],
    ),
    "submissions": table(
        "row_no team task header entity_id prediction",
        *[
            (n, "a", ADOPTION, HEADER, f"E{n}", p)
            for n, p in enumerate(["0.9", "0.614", " 0.8", "0.614", *"0" * 18])
        ],
        (30, "b", ADOPTION, f"{HEADER},note", "E5", "1.5"),
        (31, "b", ADOPTION, f"{HEADER},note", "E5", "high"),
        (32, "b", ADOPTION, f"{HEADER},note", None, "0.5"),
    ),
}

# Maps each query to a filter condition followed by the expected rows in sorted order.
EXPECTED = {
    features.adoption_features: (
        "true",
        ("C1", 50_000, 850, 9.5, 4, 200, 600, 2, 1, 1, 0, 0, 3, 0, 5, 2),
        ("C2", 0, 851, 0, 1, 0, 0, 1, 0, 0, 0, 1, 1, 2, 0, 0),
        ("C3", 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    ),
    features.fraud_features: (
        "true",
        *[(1, "T1", "train", 10, 1, 2, 0, 4, 30, 2, 0, 1, 0, 1)] * 4,
        *[(2, "T3", "eval", 30, 2, 0, 0, 0, 30, 0, 0, 0, 1, None)] * 2,
        *[(3, "T2", "train", 80, 3, 0, 0, 0, 30, 1, 0, 2, 1, 0)] * 2,
        (5, "T2", "train", 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0),
        (6, "T4", "train", 10, 3, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    ),
    features.cashflow_features: (
        "true",
        (
            "B1",
            5,
            12,
            1,
            160,
            40,
            0,
            5,
            100,
            130,
            30,
            6,
            4,
            100,
            60,
            4,
            2.5,
            1,
            3,
            2000,
            25,
            30,
            6,
        ),
        ("B2", 0, 0, 2, 50, 0, 1, 0, 9, 50, 0, 1, 0, 9, 0, 0, 0, 1, 1, 0, 0, 0, 0),
        ("B3", 1, 2, *[0] * 20),
    ),
    features.loan_features: (
        "true",
        (
            "L1",
            1200,
            5,
            12,
            100.125,
            0,
            850,
            50_000,
            4,
            0,
            0,
            0,
            0,
            0,
            0,
            0.25,
            0.75,
            30,
        ),
        ("L2", 0, 0, 12.5, 0, 0, 850, 50_000, 4, 0, 0, 0, 0, 1, 0, 1, 0, 0),
        ("L3", 300, 2, 0, 7, 0, 0, 0, 0, 0, 0, 0, 0, 2, 1, 0, 1, 0),
    ),
    quality.outliers_by_range: (
        "true",
        ("C1", 850, 9.5, 30, 0),
        ("C2", None, None, None, 2),
        ("C3", None, 1, None, 1),
    ),
    quality.null_counts: (
        "column_name IN ('annual_income', 'balance', 'account_id')",
        ("bank_customers", "annual_income", 4, 2),
        ("products", "account_id", 6, 0),
        ("products", "balance", 6, 1),
    ),
    quality.raw_value_frequencies: (
        "column_name IN ('status', 'reporting_month')",
        ("financials", "reporting_month", 1, "2025-10", 2),
        ("financials", "reporting_month", 2, "2025-12", 3),
        ("products", "status", 1, "ACTIVE", 2),
        ("products", "status", 2, "active", 2),
        ("products", "status", 3, "closed", 1),
    ),
    quality.numeric_summary: (
        "column_name IN ('days_delinquent', 'hours_since_last_txn', 'ratio_to_median_purchase')",
        ("card_transactions", "hours_since_last_txn", 1, 2, None, 2, 2, 2, 2, 2),
        ("card_transactions", "ratio_to_median_purchase", 0, *[None] * 7),
        ("payment_history", "days_delinquent", 5, 20, sqrt(850), 0, 0, 10, 20, 70),
    ),
    quality.duplicate_report: (
        "table_name IN ('digital_activity', 'loans', 'products')",
        ("digital_activity", 4, 5, 3, 1, 0),
        ("loans", 4, 10, 3, 0, 1),
        ("products", 6, 6, 4, 1, 1),
    ),
    quality.key_integrity_report: (
        "child_table IN ('products', 'card_transactions')",
        ("card_transactions", "customer_id", 6, 1, 1 / 6, 3, 3, 1),
        ("card_transactions", "merchant_id", 6, 1, 1 / 6, 4, 3, 4 / 3),
        ("products", "customer_id", 6, 1, 1 / 6, 3, 3, 1),
    ),
    lending.borrowers_from_loans: (
        "true",
        ("C1", "L2", "student", None, None, 2, 1200),
        ("CX", "L3", None, 300, date(2024, 5, 5), 1, 300),
    ),
    lending.financial_spread: (
        "measure IN ('monthly_revenue', 'accounts_receivable')",
        ("B1", "accounts_receivable", 1, 6, 6, None),
        ("B1", "monthly_revenue", 2, 100, 160, sqrt(1800)),
        ("B2", "accounts_receivable", 1, 1, 1, None),
        ("B2", "monthly_revenue", 1, 50, 50, None),
    ),
    lending.financial_month_changes: (
        "true",
        ("B1", "2025-10", *[None] * 6, 2),
        ("B1", "2025-12", "2025-10", 60, 20, None, 2, None, None),
        ("B2", "2025-12", *[None] * 7),
    ),
    lending.payment_detail: (
        "true",
        ("L1", 4, 2, 1, 20, 0.5, 10.0),
        ("L3", 1, 0, 0, None, None, None),
    ),
    lending.installment_schedule: (
        "true",
        *[("L1", month, date(2024, month, 15), 100.12) for month in range(1, 13)],
    ),
    generation.merchant_groups: (
        "true",
        ("M0", "gas", "no", 1, 2),
        ("M1", "gas", "no", 2, 2),
    ),
    generation.quota_dimension: ("true", ("dining", 1, "Yes"), ("gas", 1, "Yes")),
    # Daylight saving time ends on 2 November in the test time zone, but the day must still count as 24 hours.
    transactions.hours_since_previous: (
        "true",
        ("T1", "C1", None, None),
        ("T2", "C1", "T1", 24),
        ("T3", "C1", "T2", 0),
        ("T4", "C2", None, None),
    ),
    transactions.fraud_history_features: (
        "true",
        ("T1", 10, 1, 2, 0, 4, 9, 5, 0, 1 / 3, 0, 1),
        ("T2", 80, 3, 0, 0, 0, 9, 6, 24, 8 / 3, 1, 0),
        ("T3", 30, 2, 0, 0, 0, 9, 6, 0, 1, 1, None),
        ("T4", 10, 3, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    ),
    transactions.fraud_by_hour_and_weekday: (
        "true",
        (5, 9, 1, 1, 1, 1),
        (6, 9, 2, 1, 0, 0),
    ),
    targets.percentile_flag: (
        "true",
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 1, 0),
        (5, None, None),
        (6, 0, 0),
    ),
    curves.pr_points: (
        "true",
        ("a", ADOPTION, 0, None, 0, 0, 1, 0),
        ("a", ADOPTION, 1, 0.9, 1, 0, 1, 0.5),
        ("a", ADOPTION, 2, 0.8, 1, 1, 0.5, 0.5),
        ("a", ADOPTION, 3, 0.614, 2, 2, 0.5, 1),
        ("a", ADOPTION, 4, 0, 2, 20, 1 / 11, 1),
        ("b", ADOPTION, 0, None, 0, 0, 1, 0),
        ("b", ADOPTION, 1, 1.5, 0, 1, 0, None),
    ),
    curves.threshold_table: (
        "true",
        ("a", ADOPTION, 5, 0.8, 0.5),
        ("a", ADOPTION, 10, 0.61, 1),
    ),
    scores.submission_format_audit: (
        "true",
        ("a", ADOPTION, 22, 0, 0, 0, 0, True, True),
        ("b", ADOPTION, 3, 21, 1, 1, 2, False, False),
    ),
}


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    return write_bank(tmp_path_factory.mktemp("worked"), **BANK)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, bank_dir, query):
    condition, *expected_rows = EXPECTED[query]
    assert_same_rows(
        collect_sorted_rows(query(spark, bank_dir).where(condition)), expected_rows
    )


def test_expand_tiers_floors_loan_count(spark, tmp_path):
    customers = table(
        "customer_id num_existing_loans",
        ("C1", 2.9),
        ("C1", 2.9),
        ("C2", 40),
        ("C3", -1),
        ("C4", inf),
    )
    actual = collect_sorted_rows(
        generation.expand_tiers(spark, write_bank(tmp_path, bank_customers=customers))
    )
    assert actual[:3] == [
        ("C1", 1, "checking"),
        ("C1", 2, "savings"),
        ("C2", 1, "checking"),
    ]
    assert len(actual) == 8 and actual[-1] == ("C2", 6, "auto_loan")


def test_quota_dimension_drops_remainder_and_flags_last_slots(spark, tmp_path):
    transaction_rows = table(
        "row_no transaction_id", *[(n, f"T{n % 2999}") for n in range(3500)]
    )
    data_dir = write_bank(
        tmp_path, merchants=BANK["merchants"], card_transactions=transaction_rows
    )
    expected = [
        (category, slot, "Yes" if slot > 12 else "No")
        for category in ("dining", "gas")
        for slot in range(1, 15)
    ]
    assert collect_sorted_rows(generation.quota_dimension(spark, data_dir)) == expected
