"""Queries for loan repayment, affordability, survival analysis and monthly business financials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.numbers import (
    annuity_payment,
    finite_or_null,
    round_scaled,
    safe_ratio,
    total,
)
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.models.survival import log_rank_tests, kaplan_meier_curves
from tallyhouse.operators.cleaning import nullify_non_finite, normalize_strings
from tallyhouse.operators.history import period_change
from tallyhouse.operators.joins import drop_orphans, lookup
from tallyhouse.operators.rollups import (
    first_per_entity,
    period_spread,
    repayment_detail,
)
from tallyhouse.plans.entities import read_entities
from tallyhouse.scoring.lines import filter_by_tasks
from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN, FINANCIAL_MEASURES
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.synthetic.expansion import expand_monthly_installments
from tallyhouse.tasks import LOAN_DEFAULT, TRAIN

_SHORTEST_TERM, _LONGEST_TERM = 12, 84


def payment_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each known loan with payment history: late and missed months, max delay, paid ratio, delay trend."""
    history = read_entities(
        spark, folder, "payment_history", "amount_due", "amount_paid", "days_delinquent"
    )
    return repayment_detail(history).join(
        read_entities(spark, folder, "loans"), "loan_id"
    )


def financial_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum, maximum and volatility of each monthly measure per known business."""
    financials = read_entities(spark, folder, "financials", *FINANCIAL_MEASURES)
    spread = period_spread(
        financials, "business_id", FINANCIAL_MEASURES
    ).withColumnRenamed("n_periods", "n_months")
    return spread.join(read_entities(spark, folder, "businesses"), "business_id")


def financial_month_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each known business's changes since its previous reported month and its receivables-to-payables ratio."""
    financials = nullify_non_finite(
        read_entities(spark, folder, "financials", *FINANCIAL_MEASURES)
    )
    matched_financials = materialize(
        drop_orphans(financials, read_table(spark, folder, "businesses"), "business_id")
    )
    return (
        period_change(
            matched_financials, "business_id", "reporting_month", FINANCIAL_MEASURES
        )
        .withColumnRenamed("previous_period", "previous_month")
        .withColumn(
            "receivables_to_payables",
            safe_ratio("accounts_receivable", "accounts_payable"),
        )
        .drop(*FINANCIAL_MEASURES)
    )


def loan_affordability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each loan's monthly annuity payment and payment-to-income ratio."""
    loans = read_entities(
        spark,
        folder,
        "loans",
        "borrower_id",
        "principal",
        "interest_rate",
        "term_months",
    )
    payments = loans.select(
        "loan_id",
        "borrower_id",
        annuity_payment("principal", "interest_rate", "term_months").alias(
            "annuity_payment"
        ),
    )
    earners = read_entities(spark, folder, "bank_customers", "annual_income").where(
        finite_or_null("annual_income") > 0
    )
    incomes = earners.select(
        col("customer_id").alias("borrower_id"),
        (col("annual_income") / 12).alias("income"),
    )
    joined = lookup(
        payments, incomes, "borrower_id", keys_like=read_table(spark, folder, "loans")
    )
    return joined.select(
        *payments.columns,
        safe_ratio("annuity_payment", "income").alias("payment_to_income")
    )


def borrowers_from_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Build a borrower table with each borrower's first loan by arrival order, loan count and total principal."""
    attributes = ["loan_type", "principal", "origination_date"]
    loans = read_entities(
        spark, folder, "loans", ARRIVAL_ORDER_COLUMN, "borrower_id", *attributes
    )
    return first_per_entity(
        nullify_non_finite(normalize_strings(loans, ["loan_type"])),
        "borrower_id",
        ARRIVAL_ORDER_COLUMN,
        ["loan_id", *attributes],
        count("*").alias("n_loans"),
        total("principal").alias("total_principal"),
    )


def installment_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each loan with a valid term into one row per monthly installment, due on the 15th."""
    loans = read_entities(
        spark, folder, "loans", "term_months", "monthly_payment", "origination_date"
    )
    term = col("term_months")
    valid_term = when(
        term.between(_SHORTEST_TERM, _LONGEST_TERM) & (term % 1 == 0), term
    ).cast("int")
    loans_with_amount_due = loans.withColumn(
        "amount_due", round_scaled(finite_or_null("monthly_payment"), 2)
    )
    schedule = expand_monthly_installments(
        loans_with_amount_due, valid_term, "origination_date"
    )
    return schedule.select("loan_id", "month_number", "payment_due_date", "amount_due")


@releases_scratch
def loan_survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves and standard errors per loan type on the training split.

    Loans that have not defaulted are right-censored on their last observed day and then leave the risk set.
    """
    curves = kaplan_meier_curves(
        _read_loans_with_duration(spark, folder), ["loan_type"], "day", "flag"
    )
    return curves.withColumnRenamed("n_events", "n_defaults")


@releases_scratch
def loan_survival_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Run a one-vs-rest log-rank test of time to default for each loan type on the training split.

    An absolute ``z_score`` above about 2 is statistically significant. Positive means more defaults than expected.
    """
    test_results = log_rank_tests(
        materialize(_read_loans_with_duration(spark, folder)),
        ["loan_type"],
        "day",
        "flag",
    )
    return test_results.toDF(
        "loan_type", "n_loans", "n_defaults", "expected_defaults", "z_score"
    )


def _read_loans_with_duration(spark: SparkSession, folder: str) -> DataFrame:
    outcomes = filter_by_tasks(
        read_table(spark, folder, "outcomes"), [LOAN_DEFAULT]
    ).where(col("split") == TRAIN)
    durations = outcomes.select(
        col("entity_id").alias("loan_id"), col("amount").alias("day"), "flag"
    )
    loans = normalize_strings(
        read_entities(spark, folder, "loans", "loan_type"), ["loan_type"]
    ).fillna(UNKNOWN)
    return loans.join(durations.where(finite_or_null("day") > 0), "loan_id").drop(
        "loan_id"
    )
