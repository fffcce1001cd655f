"""Model-ready feature tables for the four prediction tasks.

Child tables are aggregated before they are joined, so most joins are one-to-one.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.functions.numbers import as_flag, safe_ratio
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.cleaning import normalize_strings, sanitize_features
from tallyhouse.operators.encoding import fit_label_encoding
from tallyhouse.operators.joins import lookup, repeat_rows
from tallyhouse.operators.rollups import (
    debt_rollup,
    holdings_rollup,
    payment_rollup,
    period_rollup,
)
from tallyhouse.plans.entities import read_entities
from tallyhouse.plans.fraud_rows import (
    FRAUD_CATEGORIES,
    FRAUD_FEATURES,
    encode_transactions,
    read_fraud_transactions,
)
from tallyhouse.sources.catalog import (
    ACTIVITY_MEASURES,
    FINANCIAL_MEASURES,
    LOAN_MEASURES,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.tasks import EVAL, TRAIN

FIRST_MONTH, LATEST_MONTH = "2025-10", "2025-12"

_CUSTOMER_MEASURES = ["annual_income", "credit_score", "customer_satisfaction_score"]
_FLAGGED_PRODUCTS = ["mortgage", "credit_card", "investment", "auto_loan"]
_BORROWER_MEASURES = [
    "credit_score",
    "annual_income",
    "employment_years",
    "debt_to_income_ratio",
    "num_existing_loans",
    "previous_defaults",
    "months_since_last_inquiry",
]

ADOPTION_FEATURES = [
    *_CUSTOMER_MEASURES,
    "num_products",
    "avg_balance",
    "total_balance",
    "num_active",
    *[f"has_{product}" for product in _FLAGGED_PRODUCTS],
    *ACTIVITY_MEASURES,
    "channel_encoded",
]
CASHFLOW_FEATURES = [
    "years_in_business",
    "num_employees",
    "industry_enc",
    *[f"{name}_latest" for name in FINANCIAL_MEASURES],
    *[f"{name}_avg" for name in FINANCIAL_MEASURES],
    "revenue_trend",
    "revenue_expense_ratio",
    "cash_runway_months",
    "has_loan",
    "num_loans",
    "total_outstanding",
    "total_monthly_payment",
    "max_utilization",
    "avg_interest_rate",
]
LOAN_FEATURES = [
    *LOAN_MEASURES,
    *_BORROWER_MEASURES,
    "loan_type_enc",
    "state_enc",
    "on_time_rate",
    "delinquent_rate",
    "total_days_delinquent",
]


def adoption_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build one feature row per customer from their attributes, account aggregates and digital activity."""
    customers = read_entities(spark, folder, "bank_customers", *_CUSTOMER_MEASURES)
    products = normalize_strings(
        read_table(spark, folder, "products"), ["product_type", "status"]
    )
    activity = read_entities(
        spark, folder, "digital_activity", *ACTIVITY_MEASURES, "preferred_channel"
    )
    holdings = holdings_rollup(products, _FLAGGED_PRODUCTS)
    joined_df = customers.join(holdings, "customer_id", "left").join(
        activity, "customer_id", "left"
    )
    return _encode_and_impute(
        joined_df,
        "customer_id",
        ADOPTION_FEATURES,
        {"preferred_channel": "channel_encoded"},
    )


def cashflow_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build one feature row per business with latest and mean financials, revenue trend, ratios and debt totals."""
    businesses = read_entities(
        spark, folder, "businesses", "years_in_business", "num_employees", "industry"
    )
    financials = read_entities(spark, folder, "financials", *FINANCIAL_MEASURES)
    stats = period_rollup(
        financials,
        "business_id",
        "reporting_month",
        FINANCIAL_MEASURES,
        FIRST_MONTH,
        LATEST_MONTH,
    )
    debts = debt_rollup(read_table(spark, folder, "business_loans"))
    derived = {
        "revenue_trend": col("monthly_revenue_latest") - col("monthly_revenue_first"),
        "revenue_expense_ratio": safe_ratio(
            "monthly_revenue_latest", "monthly_expenses_latest"
        ),
        "cash_runway_months": safe_ratio(
            "cash_on_hand_latest", "monthly_expenses_latest"
        ),
        "has_loan": as_flag(col("num_loans").isNotNull()),
    }
    joined_df = businesses.join(stats, "business_id", "left").join(
        debts, "business_id", "left"
    )
    return _encode_and_impute(
        joined_df.withColumns(derived),
        "business_id",
        CASHFLOW_FEATURES,
        {"industry": "industry_enc"},
    )


def loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build one feature row per loan from its terms, the borrower's credit profile and its payment history.

    Loans with no matching borrower are kept. Loans with no payment history get an on-time rate of 1.
    """
    loans = read_entities(
        spark, folder, "loans", "borrower_id", *LOAN_MEASURES, "loan_type"
    )
    customers = read_entities(
        spark, folder, "bank_customers", *_BORROWER_MEASURES, "state"
    )
    payments = payment_rollup(
        read_entities(spark, folder, "payment_history", "days_delinquent")
    )
    loans_with_payments = loans.join(payments, "loan_id", "left").fillna(
        1.0, "on_time_rate"
    )
    joined_df = lookup(
        loans_with_payments.withColumn("delinquent_rate", 1 - col("on_time_rate")),
        customers.withColumnRenamed("customer_id", "borrower_id"),
        "borrower_id",
        keys_like=read_table(spark, folder, "loans"),
    )
    return _encode_and_impute(
        joined_df,
        "loan_id",
        LOAN_FEATURES,
        {"loan_type": "loan_type_enc", "state": "state_enc"},
    )


def fraud_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build transaction features with customer and merchant attributes, using one label encoding for both splits.

    As in a plain join to the raw tables, duplicate customer or merchant rows fan out a transaction.
    """
    # Fitting the encoding reads few columns and skips the customer join, so it is cheaper than materializing all rows.
    codebook = fit_label_encoding(
        read_fraud_transactions(spark, folder, ["merchant_id"]), FRAUD_CATEGORIES
    )
    encoded_df = encode_transactions(read_fraud_transactions(spark, folder), codebook)
    split = when(col("is_fraud").isNotNull(), TRAIN).otherwise(EVAL).alias("split")
    return repeat_rows(encoded_df, col("copies")).select(
        "row_no", "transaction_id", split, *FRAUD_FEATURES, "is_fraud"
    )


def _encode_and_impute(
    df: DataFrame, key: str, features: list[str], encoded_names: Mapping[str, str]
) -> DataFrame:
    """Normalize and label-encode the columns in ``encoded_names``, and impute missing numeric features with 0.

    Fitting the encoding reads only the categorical columns, so Catalyst prunes joins that contribute none of them.
    """
    numeric_columns = [name for name in features if name not in encoded_names.values()]
    clean_df = normalize_strings(
        df.select(key, *numeric_columns, *encoded_names), encoded_names
    ).fillna(UNKNOWN, list(encoded_names))
    return (
        fit_label_encoding(clean_df, list(encoded_names))
        .encode(sanitize_features(clean_df, numeric_columns), encoded_names)
        .select(key, *features)
    )
