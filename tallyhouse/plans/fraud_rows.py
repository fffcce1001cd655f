"""Card transaction preprocessing for the fraud models, shared by batch and streaming jobs."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, first, lit

from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.cleaning import (
    first_per_key,
    normalize_strings,
    sanitize_features,
)
from tallyhouse.operators.encoding import Codebook
from tallyhouse.operators.joins import enrich
from tallyhouse.plans.entities import read_entities
from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN, TRANSACTION_MEASURES
from tallyhouse.sources.tables import read_table

PAYMENT_CATEGORIES = ["is_online", "card_present"]
MERCHANT_CATEGORIES = ["merchant_category", "is_international"]
FRAUD_CATEGORIES = [*PAYMENT_CATEGORIES, *MERCHANT_CATEGORIES]
FRAUD_FEATURES = [
    *TRANSACTION_MEASURES,
    "account_age_days",
    *[f"{name}_enc" for name in FRAUD_CATEGORIES],
]
_FOREIGN_KEYS = ("customer_id", "merchant_id")


def read_fraud_transactions(
    spark: SparkSession,
    folder: str,
    join_keys: Sequence[str] = _FOREIGN_KEYS,
    labelled_ids: bool = True,
) -> DataFrame:
    """Read all labelled rows and the earliest unlabelled row per ID, joined to the dimensions in ``join_keys``.

    If ``labelled_ids`` is false, labelled rows are identified only by ``row_no``, and their
    ``transaction_id``, the largest column, is set to null.
    """
    raw_df = read_table(spark, folder, "card_transactions").drop("transaction_datetime")
    is_labelled = col("is_fraud").isNotNull()
    unlabelled_df = first_per_key(
        raw_df.where(~is_labelled), "transaction_id", ARRIVAL_ORDER_COLUMN
    )
    labelled_df = raw_df.where(is_labelled)
    if not labelled_ids:
        labelled_df = labelled_df.withColumn("transaction_id", lit(None).cast("string"))
    transactions = labelled_df.unionByName(unlabelled_df)
    dimensions = {
        key: table
        for key, table in read_transaction_dimensions(spark, folder).items()
        if key in join_keys
    }
    return enrich_transactions(transactions, dimensions, keys_like=raw_df).drop(
        *_FOREIGN_KEYS
    )


def read_transaction_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the label and measures of the earliest row per ID, labelled or not, imputing invalid measures with 0."""
    deduplicated_df = read_entities(
        spark, folder, "card_transactions", *TRANSACTION_MEASURES, "is_fraud"
    )
    return sanitize_features(deduplicated_df, TRANSACTION_MEASURES)


def read_transaction_dimensions(
    spark: SparkSession, folder: str
) -> dict[str, DataFrame]:
    """Map each foreign key to its deduplicated customer or merchant dimension, with the raw row count per key."""
    customers = read_table(spark, folder, "bank_customers").groupBy("customer_id")
    merchants = normalize_strings(
        read_table(spark, folder, "merchants"), MERCHANT_CATEGORIES
    ).groupBy("merchant_id")
    return {
        "customer_id": customers.agg(
            first("account_age_days").alias("account_age_days"),
            count("*").alias("_customer_id_rows"),
        ),
        "merchant_id": merchants.agg(
            *[first(name).alias(name) for name in MERCHANT_CATEGORIES],
            count("*").alias("_merchant_id_rows"),
        ),
    }


def enrich_transactions(
    transactions: DataFrame,
    dimensions: Mapping[str, DataFrame],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Normalize categorical columns and join customer and merchant attributes, preserving the row count.

    ``copies`` is the number of rows that a join to the raw tables would have produced.
    """
    count_columns = [f"_{key}_rows" for key in dimensions]
    joined_df = enrich(
        normalize_strings(transactions, PAYMENT_CATEGORIES), dimensions, keys_like
    )
    filled_df = joined_df.fillna(
        dict.fromkeys(FRAUD_CATEGORIES, UNKNOWN) | dict.fromkeys(count_columns, 1)
    )
    return filled_df.withColumn("copies", math.prod(map(col, count_columns))).drop(
        *count_columns
    )


def encode_transactions(enriched_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Label-encode and sanitize enriched transactions to produce all ``FRAUD_FEATURES`` columns."""
    encoded_df = codebook.encode(
        enriched_df, {name: f"{name}_enc" for name in FRAUD_CATEGORIES}
    )
    return sanitize_features(encoded_df, FRAUD_FEATURES)
