"""Customer behaviour features derived from the transaction log.

The source history columns are inconsistent with the log, so these queries recompute them.
Transactions are deduplicated, keeping the first record to arrive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhouse.frames import alias_columns
from tallyhouse.functions.draws import Draws
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.functions.times import time_parts
from tallyhouse.operators.cleaning import sanitize_features
from tallyhouse.operators.history import (
    ratio_to_group_median,
    time_since_previous,
    trailing_count,
)
from tallyhouse.operators.quantiles import group_medians
from tallyhouse.plans.entities import read_entities
from tallyhouse.sources.catalog import TRANSACTION_MEASURES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

_ID = "transaction_id"
_CUSTOMER = "customer_id"
_TIME = "transaction_datetime"
_AMOUNT = "transaction_amount"

HISTORY_FEATURES = ["hours_since_previous", "ratio_to_median", "n_last_24h"]
HISTORY_MODEL_FEATURES = [
    *TRANSACTION_MEASURES,
    "hour_of_day",
    "day_of_week",
    *HISTORY_FEATURES,
]


def hours_since_previous(spark: SparkSession, folder: str) -> DataFrame:
    """For each transaction, return the customer's previous transaction and the hours elapsed since it."""
    return time_since_previous(
        _read_transactions(spark, folder, _TIME), _CUSTOMER, _TIME, _ID
    ).drop(_TIME)


def ratio_to_customer_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of each transaction's amount to the exact median of all the customer's amounts."""
    ratios = ratio_to_group_median(
        _read_transactions(spark, folder, _AMOUNT), _CUSTOMER, _AMOUNT, _ID
    )
    return ratios.drop(_AMOUNT).withColumnRenamed("median", "median_amount")


def trailing_day_count(spark: SparkSession, folder: str) -> DataFrame:
    """For each transaction, count the customer's transactions in the preceding 24 hours."""
    return _with_trailing_day_count(_read_transactions(spark, folder, _TIME)).drop(
        _TIME
    )


def fraud_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build one model-ready row per transaction with its measures, time-of-week and history features."""
    transactions = _read_transactions(
        spark, folder, _TIME, *TRANSACTION_MEASURES, "is_fraud"
    )
    transactions = materialize(
        time_since_previous(transactions, _CUSTOMER, _TIME, _ID).drop(
            f"previous_{_ID}"
        ),
        replaces=[transactions],
    )
    features_df = ratio_to_group_median(
        _with_trailing_day_count(transactions),
        _CUSTOMER,
        _AMOUNT,
        _ID,
        same_as=transactions,
    )
    features_df = features_df.withColumns(time_parts(_TIME))
    return sanitize_features(
        features_df.select(_ID, *HISTORY_MODEL_FEATURES, "is_fraud"),
        HISTORY_MODEL_FEATURES,
    )


def fraud_by_hour_and_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transaction volume and fraud rate by day of week and hour."""
    transactions = read_entities(
        spark, folder, "card_transactions", _TIME, "is_fraud"
    ).dropna(subset=_TIME)
    hourly_counts = transactions.groupBy(*alias_columns(time_parts(_TIME))).agg(
        count("*").alias("n_transactions"),
        count("is_fraud").alias("n_labelled"),
        count_if(col("is_fraud") == 1).alias("n_fraud"),
    )
    return hourly_counts.withColumn("fraud_rate", safe_ratio("n_fraud", "n_labelled"))


def customer_median_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's median distance in whole miles, imputing a seeded random value where missing."""
    raw_transactions = read_table(spark, folder, "card_transactions")
    medians = group_medians(
        raw_transactions, [_CUSTOMER], "distance_from_home_miles", "row_no"
    )
    median_miles = col("median").try_cast("long")
    fallback_miles = Draws(_CUSTOMER)["miles"].integer(30, 3649)
    return (
        read_entities(spark, folder, "bank_customers")
        .join(medians, _CUSTOMER, "left")
        .select(
            _CUSTOMER,
            coalesce("n_values", lit(0)).alias("n_values"),
            median_miles.alias("median_miles"),
            coalesce(median_miles, fallback_miles).alias("filled_miles"),
        )
    )


def _read_transactions(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return materialize(
        read_entities(spark, folder, "card_transactions", _CUSTOMER, *columns)
    )


def _with_trailing_day_count(transactions: DataFrame) -> DataFrame:
    return trailing_count(
        transactions, _CUSTOMER, _TIME, _ID, timedelta(hours=24), "n_last_24h"
    )
