"""Catalog of the bank's tables: schemas, business keys and foreign key references."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_REAL = DoubleType()
_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()

ARRIVAL_ORDER_COLUMN = "row_no"


@dataclass(frozen=True)
class Table:
    """A source table definition. The key identifies an entity, but raw data may contain duplicate keys."""

    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def measures(self) -> list[str]:
        """The names of the floating-point columns."""
        return [name for name, data_type in self.columns.items() if data_type == _REAL]


FEATURE_TABLES = {
    "bank_customers": Table(
        columns={
            "customer_id": _TEXT,
            "first_name": _TEXT,
            "last_name": _TEXT,
            "email": _TEXT,
            "phone": _TEXT,
            "city": _TEXT,
            "state": _TEXT,
            "date_of_birth": _DATE,
            "account_open_date": _DATE,
            "annual_income": _REAL,
            "credit_score": _REAL,
            "customer_satisfaction_score": _REAL,
            "card_last_four": _TEXT,
            "account_age_days": _REAL,
            "debt_to_income_ratio": _REAL,
            "employment_years": _REAL,
            "num_existing_loans": _REAL,
            "previous_defaults": _REAL,
            "months_since_last_inquiry": _REAL,
        },
        key=("customer_id",),
    ),
    "products": Table(
        columns={
            "account_id": _TEXT,
            "customer_id": _TEXT,
            "product_type": _TEXT,
            "balance": _REAL,
            "open_date": _DATE,
            "status": _TEXT,
        },
        key=("account_id",),
        parents={"customer_id": "bank_customers"},
    ),
    "digital_activity": Table(
        columns={
            "customer_id": _TEXT,
            "avg_monthly_logins": _REAL,
            "mobile_app_sessions_30d": _REAL,
            "online_transactions_30d": _REAL,
            "preferred_channel": _TEXT,
        },
        key=("customer_id",),
        parents={"customer_id": "bank_customers"},
    ),
    "merchants": Table(
        columns={
            "merchant_id": _TEXT,
            "merchant_name": _TEXT,
            "merchant_category": _TEXT,
            "merchant_city": _TEXT,
            "merchant_state": _TEXT,
            "is_international": _TEXT,
        },
        key=("merchant_id",),
    ),
    "card_transactions": Table(
        columns={
            "row_no": _LONG,
            "transaction_id": _TEXT,
            "customer_id": _TEXT,
            "merchant_id": _TEXT,
            "transaction_amount": _REAL,
            "transaction_datetime": _TIME,
            "is_online": _TEXT,
            "card_present": _TEXT,
            "distance_from_home_miles": _REAL,
            "hours_since_last_txn": _REAL,
            "ratio_to_median_purchase": _REAL,
            "num_txns_last_24h": _REAL,
            "is_fraud": _INT,
        },
        key=("transaction_id",),
        parents={"customer_id": "bank_customers", "merchant_id": "merchants"},
    ),
    "businesses": Table(
        columns={
            "business_id": _TEXT,
            "business_name": _TEXT,
            "owner_name": _TEXT,
            "industry": _TEXT,
            "city": _TEXT,
            "state": _TEXT,
            "years_in_business": _REAL,
            "num_employees": _REAL,
        },
        key=("business_id",),
    ),
    "financials": Table(
        columns={
            "business_id": _TEXT,
            "reporting_month": _TEXT,
            "monthly_revenue": _REAL,
            "monthly_expenses": _REAL,
            "accounts_receivable": _REAL,
            "accounts_payable": _REAL,
            "cash_on_hand": _REAL,
        },
        key=("business_id", "reporting_month"),
        parents={"business_id": "businesses"},
    ),
    "business_loans": Table(
        columns={
            "loan_id": _TEXT,
            "business_id": _TEXT,
            "loan_type": _TEXT,
            "outstanding_balance": _REAL,
            "monthly_payment": _REAL,
            "credit_line_utilization_pct": _REAL,
            "interest_rate": _REAL,
        },
        key=("loan_id",),
        parents={"business_id": "businesses"},
    ),
    "loans": Table(
        columns={
            "row_no": _LONG,
            "loan_id": _TEXT,
            "borrower_id": _TEXT,
            "principal": _REAL,
            "interest_rate": _REAL,
            "term_months": _REAL,
            "loan_type": _TEXT,
            "monthly_payment": _REAL,
            "payment_to_income_ratio": _REAL,
            "origination_date": _DATE,
        },
        key=("loan_id",),
        parents={"borrower_id": "bank_customers"},
    ),
    "payment_history": Table(
        columns={
            "loan_id": _TEXT,
            "month_number": _INT,
            "payment_due_date": _DATE,
            "amount_due": _REAL,
            "amount_paid": _REAL,
            "days_delinquent": _REAL,
        },
        key=("loan_id", "month_number"),
        parents={"loan_id": "loans"},
    ),
}

TABLES = {
    **FEATURE_TABLES,
    "outcomes": Table(
        columns={
            "entity_id": _TEXT,
            "task": _TEXT,
            "split": _TEXT,
            "flag": _INT,
            "amount": _REAL,
        },
        key=("entity_id",),
    ),
    "submissions": Table(
        columns={
            "row_no": _LONG,
            "team": _TEXT,
            "task": _TEXT,
            "header": _TEXT,
            "entity_id": _TEXT,
            "prediction": _TEXT,
            "predicted_flag": _TEXT,
        },
        key=("row_no",),
    ),
}

TRANSACTION_MEASURES = TABLES["card_transactions"].measures
FINANCIAL_MEASURES = TABLES["financials"].measures
LOAN_MEASURES = TABLES["loans"].measures
ACTIVITY_MEASURES = TABLES["digital_activity"].measures
