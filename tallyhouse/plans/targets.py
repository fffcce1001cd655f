"""Scores, bands, flags and prediction targets derived from continuous columns."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import alias_columns
from tallyhouse.functions.draws import Draws
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators import binning
from tallyhouse.plans.entities import read_entities
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

GAP_BANDS = ("short", "medium", "long", "very_long")


def equal_width_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Bin each transaction's amount into a 300-850 score and its ``hours_since_last_txn`` into a band."""
    transactions = read_table(spark, folder, "card_transactions")
    amount_range, gap_range = binning.compute_ranges(
        transactions, ["transaction_amount", "hours_since_last_txn"]
    )
    return transactions.select(
        "row_no",
        amount_range.to_integers(300, 850).alias("amount_score"),
        gap_range.to_categories(GAP_BANDS).alias("gap_band"),
    )


def bin_to_range(spark: SparkSession, folder: str) -> DataFrame:
    """Map each transaction's distance to an amount from 1 to 9500, with a small random jitter."""
    transactions = read_table(spark, folder, "card_transactions")
    [distance_range] = binning.compute_ranges(
        transactions, ["distance_from_home_miles"]
    )
    return transactions.select(
        "row_no",
        *alias_columns(distance_range.to_range(1, 9500, Draws("row_no")["jitter"]))
    )


def percentile_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the top 15% of transactions by distance and the bottom 18% by amount."""
    rules = {
        "is_far": binning.PercentileRule("distance_from_home_miles", 85),
        "is_small": binning.PercentileRule("transaction_amount", 18, above=False),
    }
    return binning.add_percentile_flags(
        read_table(spark, folder, "card_transactions"), rules
    ).select("row_no", *rules)


def signed_rescale(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale monthly operating margins to signed amounts so that the bottom quartile is negative."""
    financials = read_entities(
        spark, folder, "financials", "monthly_revenue", "monthly_expenses"
    )
    margin = (
        finite_or_null("monthly_revenue") - finite_or_null("monthly_expenses")
    ).alias("margin")
    margins = materialize(financials.select("business_id", "reporting_month", margin))
    return binning.signed_rescale(margins, "margin").drop("margin")


def censored_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Derive days to event from credit scores: the bottom 18% have an event and the rest are censored."""
    scores = materialize(read_entities(spark, folder, "bank_customers", "credit_score"))
    return binning.censored_duration(scores, "credit_score").drop("credit_score")
