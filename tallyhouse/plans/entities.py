"""Catalog tables deduplicated by key, as most queries require."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import first_per_key
from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN, TABLES
from tallyhouse.sources.tables import read_table


def read_entities(
    spark: SparkSession, folder: str, table_name: str, *columns: str
) -> DataFrame:
    """Read a table's key and the given columns, deduplicated by key."""
    return deduplicate_entities(
        read_table(spark, folder, table_name), table_name, *columns
    )


def deduplicate_entities(df: DataFrame, table_name: str, *columns: str) -> DataFrame:
    """Deduplicate on the catalog key of ``table_name``, returning the key and the given columns.

    In tables with an arrival order column, duplicates may differ, so the earliest record is kept. In
    other tables duplicates are identical, so an arbitrary one is kept.
    """
    key_columns = list(TABLES[table_name].key)
    if ARRIVAL_ORDER_COLUMN in df.columns:
        return first_per_key(df, key_columns, ARRIVAL_ORDER_COLUMN, columns)
    return df.select(*key_columns, *columns).dropDuplicates(key_columns)
