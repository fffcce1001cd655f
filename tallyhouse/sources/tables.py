"""Read catalog tables from Parquet or CSV, enforcing their declared schemas."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN, FEATURE_TABLES, TABLES
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.exercises import read_exercise
from tallyhouse.sources.filesystem import (
    find_first_data_file,
    literal_path,
    read_parquet_column_names,
)
from tallyhouse.sources.outputs import find_table
from tallyhouse.sources.scratch import memoize_per_call


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``<name>.parquet``, ``<name>.csv`` or a ``<name>`` directory in either format.

    Both formats may be partitioned. A missing declared column is an error, except that a missing CSV
    arrival order column is derived from file name and row position. ``folder`` may also be a job's
    output directory, which resolves to its latest committed run, or a packaged exercise
    (see ``sources.exercises``). Each CSV table is parsed and numbered only once per job.
    """
    path = find_table(spark, folder, name)
    schema = TABLES[name].schema
    sample_file = path and find_first_data_file(spark, path)
    if path and (
        path.endswith(".parquet") or sample_file and sample_file.endswith(".parquet")
    ):
        return _read_parquet(spark, path, sample_file, schema)
    return memoize_per_call(
        (spark, folder, name, path), partial(_read_csv_table, spark, folder, name, path)
    )


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = FEATURE_TABLES
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by name. Defaults to the ten feature tables."""
    return {name: read_table(spark, folder, name) for name in names}


def _read_csv_table(
    spark: SparkSession, folder: str, name: str, path: str | None
) -> DataFrame:
    schema = TABLES[name].schema
    df = (
        read_csv(spark, path, schema, order_column=ARRIVAL_ORDER_COLUMN)
        if path
        else read_exercise(spark, folder, name)
    )
    if df is None:
        raise FileNotFoundError(
            f"{folder} holds no table {name}, neither as Parquet nor as CSV"
        )
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns).select(*schema.names)


def _read_parquet(
    spark: SparkSession, path: str, sample_file: str | None, schema: StructType
) -> DataFrame:
    """Read Parquet after validating one file's data and partition columns, since Spark null-fills missing ones."""
    if sample_file:
        partition_columns = [
            segment.partition("=")[0]
            for segment in sample_file.split("/")
            if "=" in segment
        ]
        actual_columns = {
            column.lower()
            for column in (
                *read_parquet_column_names(spark, sample_file),
                *partition_columns,
            )
        }
        if missing_columns := [
            column for column in schema.names if column.lower() not in actual_columns
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return spark.read.schema(schema).parquet(literal_path(path)).select(*schema.names)
