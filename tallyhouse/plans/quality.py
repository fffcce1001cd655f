"""Data quality checks and outlier handling for the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.frames import alias_columns, create_local_df, union_all
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.models.preparation import class_weights
from tallyhouse.operators import profiling, quantiles
from tallyhouse.operators.joins import find_orphans
from tallyhouse.operators.outliers import Bounds, nullify_out_of_range, deviation_bounds
from tallyhouse.plans.entities import read_entities
from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN, TABLES
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.tasks import FRAUD, TRAIN

CATEGORY_COLUMNS = {
    "products": ["product_type", "status"],
    "digital_activity": ["preferred_channel"],
    "card_transactions": ["is_online", "card_present"],
    "merchants": ["merchant_category"],
    "businesses": ["industry"],
    "loans": ["loan_type"],
}
CUT_POINT_COLUMNS = {
    "card_transactions": ["transaction_amount", "distance_from_home_miles"],
    "products": ["balance"],
    "business_loans": ["outstanding_balance"],
}
# Percentiles used as thresholds for flags and targets.
CUT_POINT_PCTS = (18, 25, 40, 85)
FACT_TABLES = ("payment_history", "financials", "card_transactions")
PROFILED_TABLES = ("bank_customers", "card_transactions")
DOCUMENTED_RANGES = {
    "credit_score": Bounds(300, 850),
    "customer_satisfaction_score": Bounds(1, 10),
    "account_age_days": Bounds(30, 3650),
}


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per column in each feature table."""
    return profiling.report_per_table(read_tables(spark, folder), profiling.null_counts)


def raw_value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts for the top ten raw values of each categorical column and for all reporting months."""
    reports = {
        table_name: profiling.value_counts(
            read_table(spark, folder, table_name), columns, top=10
        )
        for table_name, columns in CATEGORY_COLUMNS.items()
    }
    reports["financials"] = profiling.value_counts(
        read_table(spark, folder, "financials"), ["reporting_month"]
    )
    return profiling.union_reports(reports)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each fact table measure."""
    return profiling.describe_numeric(read_tables(spark, folder, FACT_TABLES))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feature table's size, distinct keys, duplicate rows and keys with conflicting records."""
    return report_duplicates(read_tables(spark, folder))


def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the orphan row count and parent key coverage for each foreign key."""
    return report_foreign_key_integrity(read_tables(spark, folder))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw transaction rows with an unknown customer or merchant, flagging which key is unmatched."""
    parents = TABLES["card_transactions"].parents
    transactions = read_table(spark, folder, "card_transactions").select(
        "row_no", "transaction_id", *parents
    )
    orphans = find_orphans(
        transactions,
        {key: read_table(spark, folder, parent) for key, parent in parents.items()},
    )
    return orphans.withColumnsRenamed(
        {
            "unknown_customer_id": "unknown_customer",
            "unknown_merchant_id": "unknown_merchant",
        }
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact null and distinct counts per column, and check that each is at most 50% of the row count."""
    return profiling.report_per_table(
        read_tables(spark, folder, PROFILED_TABLES), profiling.profile_columns
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feature table in a single scan, with about 1% relative error on distinct counts."""
    return profiling.report_per_table(
        read_tables(spark, folder), profiling.approx_profile_columns
    )


def exact_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentile cut points for amounts, distances and balances."""
    sources = [
        (read_table(spark, folder, table_name), columns)
        for table_name, columns in CUT_POINT_COLUMNS.items()
    ]
    column_refs = [
        (table_name, column)
        for table_name, columns in CUT_POINT_COLUMNS.items()
        for column in columns
    ]
    rows = [
        (*column_ref, pct, stats.n_values, stats.percentile(pct))
        for column_ref, stats in zip(
            column_refs,
            quantiles.exact_percentiles(sources, CUT_POINT_PCTS),
            strict=True,
        )
        for pct in CUT_POINT_PCTS
    ]
    return create_local_df(
        spark,
        rows,
        "table_name STRING, column_name STRING, pct INT, n_values BIGINT, value DOUBLE",
    )


def approx_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the percentile cut points in a single scan, with a rank error of at most 0.1%."""
    return profiling.union_reports(
        {
            table_name: quantiles.approx_percentiles(
                read_table(spark, folder, table_name), columns, CUT_POINT_PCTS
            )
            for table_name, columns in CUT_POINT_COLUMNS.items()
        }
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class counts, proportions and balanced class weights for each task's training data."""
    outcome_labels = (
        read_table(spark, folder, "outcomes")
        .where(col("split") == TRAIN)
        .select("task", "flag")
    )
    fraud_labels = (
        read_table(spark, folder, "card_transactions")
        .select(lit(FRAUD.name), "is_fraud")
        .dropna()
    )
    return class_weights(
        outcome_labels.union(fraud_labels).toDF("task", "label"), "label", ["task"]
    )


def outliers_by_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and clip amounts and distances more than three standard deviations from the column mean."""
    transactions = read_table(spark, folder, "card_transactions")
    prefixes = {"transaction_amount": "amount", "distance_from_home_miles": "distance"}
    outlier_columns = {}
    for column, bounds in deviation_bounds(
        transactions, list(prefixes), deviations=3
    ).items():
        outlier_columns[f"{prefixes[column]}_outlier"] = bounds.is_outside(
            finite_or_null(column)
        )
        outlier_columns[f"{prefixes[column]}_clipped"] = bounds.clip(
            finite_or_null(column)
        )
    return transactions.select("row_no", *alias_columns(outlier_columns))


def outliers_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Set customer scores and account ages outside their documented ranges to null, and count them per row."""
    return nullify_out_of_range(
        read_entities(spark, folder, "bank_customers", *DOCUMENTED_RANGES),
        DOCUMENTED_RANGES,
    )


def report_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicates in the given tables, using the keys declared in the catalog."""
    return profiling.union_reports(
        {
            name: profiling.duplicate_report(
                df, TABLES[name].key, [ARRIVAL_ORDER_COLUMN]
            )
            for name, df in tables.items()
        }
    )


def report_foreign_key_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report referential integrity for each foreign key the catalog declares between the given tables."""
    return union_all(
        profiling.key_integrity(
            child_df, foreign_key, tables[parent_name], *TABLES[parent_name].key
        ).select(
            lit(child_name).alias("child_table"),
            lit(foreign_key).alias("child_column"),
            "*",
        )
        for child_name, child_df in tables.items()
        for foreign_key, parent_name in TABLES[child_name].parents.items()
        if parent_name in tables
    )
