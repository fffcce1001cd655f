"""Queries that each inject one type of data quality fault into one of the bank's tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.plans.entities import read_entities
from tallyhouse.sources.catalog import TABLES
from tallyhouse.sources.tables import read_table
from tallyhouse.synthetic import faults

_TRANSACTION_IDS = ["transaction_id", "customer_id", "merchant_id"]


def scatter_nulls(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject 8 nulls per 100 transaction rows, excluding the ID and label columns."""
    transactions = read_table(spark, folder, "card_transactions")
    return faults.inject_nulls(
        transactions, Draws("row_no", seed), 0.08, [*_TRANSACTION_IDS, "is_fraud"]
    )


def null_one_per_row(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set one loan attribute to null in each of exactly 10% of the loan rows."""
    columns = [
        "principal",
        "interest_rate",
        "term_months",
        "loan_type",
        "monthly_payment",
        "origination_date",
    ]
    dirty_df = faults.inject_one_null_per_row(
        read_table(spark, folder, "loans"), Draws("row_no", seed), 0.10, columns
    )
    return dirty_df.select("row_no", "loan_id", "blanked", *columns)


def vary_case_and_padding(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return businesses with inconsistent casing in categories and whitespace padding in names."""
    categories = ["industry", "state"]
    names = ["business_name", "owner_name", "city"]
    businesses = read_entities(spark, folder, "businesses", *categories, *names)
    draws = Draws("business_id", seed)
    return faults.pad_whitespace(
        faults.vary_case(businesses, draws, categories), draws, names
    )


def plant_outliers(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replace 0.5% of transaction amounts and distances with outliers 10 standard deviations from the mean."""
    amount = "transaction_amount"
    distance = "distance_from_home_miles"
    transactions = read_table(spark, folder, "card_transactions")
    dirty_df = faults.inject_outliers(
        transactions, Draws("row_no", seed), [amount, distance]
    )
    renamed_df = dirty_df.withColumnsRenamed(
        {f"{amount}_sign": "amount_sign", f"{distance}_sign": "distance_sign"}
    )
    return renamed_df.select("row_no", amount, "amount_sign", distance, "distance_sign")


def plant_duplicates(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all transaction rows plus one injected duplicate per 100 rows."""
    dirty_df = faults.inject_duplicates(
        read_table(spark, folder, "card_transactions"), Draws("row_no", seed)
    )
    return dirty_df.select("row_no", "copy_no", *_TRANSACTION_IDS, "transaction_amount")


def plant_orphans(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject orphan customer and merchant foreign keys, each into 0.3% of transactions."""
    transactions = read_table(spark, folder, "card_transactions").select(
        "row_no", *_TRANSACTION_IDS
    )
    parent_ids = read_parent_ids(spark, folder, "card_transactions")
    return faults.inject_orphan_keys(
        transactions, Draws("row_no", seed), parent_ids, 0.003
    )


def read_parent_ids(
    spark: SparkSession, folder: str, name: str
) -> dict[str, DataFrame]:
    """Map each foreign key of a table to the IDs in its parent table."""
    return {
        foreign_key: read_table(spark, folder, parent_table).select(
            *TABLES[parent_table].key
        )
        for foreign_key, parent_table in TABLES[name].parents.items()
    }
