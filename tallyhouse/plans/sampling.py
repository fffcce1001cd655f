"""Reproducible random splits and shuffles of the transaction table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.operators import splits
from tallyhouse.operators.random_order import assign_random_row_numbers
from tallyhouse.sources.tables import read_table


def split_three_way(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the rows to ``train``, ``eval`` and ``test`` sets of exactly 80, 10 and 10 percent."""
    return splits.split_three_way(
        _read_transaction_keys(spark, folder), Draws("row_no", seed)["split"]
    )


def shuffle_rows(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a position in a uniformly random permutation."""
    df, _ = assign_random_row_numbers(
        _read_transaction_keys(spark, folder),
        Draws("row_no", seed)["order"],
        "new_position",
    )
    return df


def _read_transaction_keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions").select(
        "row_no", "transaction_id"
    )
