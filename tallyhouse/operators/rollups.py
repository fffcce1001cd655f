"""Aggregations of child rows to one row per parent key.

Each uses a single grouped aggregation, so partial aggregation runs before the shuffle and a skewed
parent key costs no more than any other. NaN and infinity are treated as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    regr_slope,
    stddev_samp,
    struct,
    when,
)

from tallyhouse.frames import rows_from
from tallyhouse.functions.numbers import as_flag, safe_ratio, total
from tallyhouse.operators.cleaning import nullify_non_finite


def category_flags(column: str, values: Sequence[str]) -> list[Column]:
    """Build a ``has_<value>`` aggregate per value, equal to 1 if any row in the group has that value."""
    return [
        F.max(as_flag(col(column).eqNullSafe(value))).alias(f"has_{value}")
        for value in values
    ]


def value_in_period(column: str, period_column: str, period: str) -> Column:
    """Build an aggregate that returns the column's value in ``period``, or null if there is none."""
    return F.max(when(col(period_column) == period, col(column)))


def holdings_rollup(products: DataFrame, flagged_types: Sequence[str]) -> DataFrame:
    """Aggregate account counts, mean and total balance, and product type flags per customer."""
    return (
        nullify_non_finite(products)
        .groupBy("customer_id")
        .agg(
            count("*").alias("num_products"),
            avg("balance").alias("avg_balance"),
            total("balance").alias("total_balance"),
            count_if(col("status") == "active").alias("num_active"),
            *category_flags("product_type", flagged_types),
        )
    )


def period_rollup(
    df: DataFrame,
    entity_key: str,
    period_column: str,
    columns: Sequence[str],
    first_period: str,
    latest_period: str,
) -> DataFrame:
    """Aggregate each column per entity into its ``_first`` and ``_latest`` period values and its ``_avg``."""
    return (
        nullify_non_finite(df)
        .groupBy(entity_key)
        .agg(
            *[
                value_in_period(name, period_column, first_period).alias(
                    f"{name}_first"
                )
                for name in columns
            ],
            *[
                value_in_period(name, period_column, latest_period).alias(
                    f"{name}_latest"
                )
                for name in columns
            ],
            *[avg(name).alias(f"{name}_avg") for name in columns],
        )
    )


def period_spread(df: DataFrame, entity_key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count, min, max and sample standard deviation per entity and ``measure``."""
    stats = {
        "n_periods": count,
        "min_value": F.min,
        "max_value": F.max,
        "volatility": stddev_samp,
    }
    wide_df = (
        nullify_non_finite(df)
        .groupBy(entity_key)
        .agg(
            *[
                agg_fn(name).alias(f"{name}_{stat}")
                for name in columns
                for stat, agg_fn in stats.items()
            ]
        )
    )
    return wide_df.select(
        entity_key,
        rows_from(
            {"measure": name, **{stat: col(f"{name}_{stat}") for stat in stats}}
            for name in columns
        ),
    )


def debt_rollup(loans: DataFrame) -> DataFrame:
    """Aggregate loan count, total balance and payment, max utilization and mean interest rate per business."""
    return (
        nullify_non_finite(loans)
        .groupBy("business_id")
        .agg(
            count("*").alias("num_loans"),
            total("outstanding_balance").alias("total_outstanding"),
            total("monthly_payment").alias("total_monthly_payment"),
            F.max("credit_line_utilization_pct").alias("max_utilization"),
            avg("interest_rate").alias("avg_interest_rate"),
        )
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Compute the on-time rate and total days delinquent per loan. A null delay does not count as on time."""
    return (
        nullify_non_finite(payments)
        .groupBy("loan_id")
        .agg(
            (count_if(col("days_delinquent") == 0) / count("*")).alias("on_time_rate"),
            total("days_delinquent").alias("total_days_delinquent"),
        )
    )


def repayment_detail(payments: DataFrame) -> DataFrame:
    """Compute late and missed payment counts, max delay, paid-to-due ratio and delay trend per loan."""
    delay = col("days_delinquent")
    due = col("amount_due")
    paid = col("amount_paid")
    has_amounts = due.isNotNull() & paid.isNotNull()
    return (
        nullify_non_finite(payments)
        .groupBy("loan_id")
        .agg(
            count("*").alias("n_months"),
            count_if(delay > 0).alias("n_late"),
            count_if(paid <= 0).alias("n_missed"),
            F.max(delay).alias("max_days_late"),
            safe_ratio(
                F.sum(when(has_amounts, paid)), F.sum(when(has_amounts, due))
            ).alias("paid_ratio"),
            regr_slope(delay, "month_number").alias("delay_trend"),
        )
    )


def first_per_entity(
    fact_df: DataFrame,
    entity_key: str,
    order_by: str,
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Derive a dimension table with ``first_<column>`` from each entity's first fact row, plus ``aggregates``."""
    grouped_df = fact_df.groupBy(entity_key).agg(
        min_by(struct(*columns), order_by).alias("_first"), *aggregates
    )
    first_columns = [col("_first")[name].alias(f"first_{name}") for name in columns]
    return grouped_df.select(
        entity_key, *first_columns, *grouped_df.drop(entity_key, "_first").columns
    )
