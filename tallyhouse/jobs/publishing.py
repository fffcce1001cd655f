"""Export the feature tables as CSV to two destinations and read them back for verification."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length, lit

from tallyhouse.frames import create_local_df
from tallyhouse.functions.numbers import total
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv, write_csv_and_cache_metadata
from tallyhouse.sources.outputs import new_run
from tallyhouse.sources.scratch import releases_scratch
from tallyhouse.sources.tables import read_tables

_RECEIPT_SCHEMA = "table_name STRING, target STRING, n_rows BIGINT, n_empty_cells BIGINT, n_text_chars BIGINT"


@releases_scratch
def csv_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    publish_to: str | None = None,
) -> DataFrame:
    """Write each feature table as a CSV directory under both ``output_dir`` and ``publish_to``.

    ``publish_to`` can be any filesystem URI. Returns the row, empty cell and text character counts
    read back for each table and target. Neither run is complete unless both writes succeed.
    """
    tables = read_tables(spark, input_dir)
    with new_run(spark, output_dir) as output_run_dir, new_run(
        spark, publish_to
    ) as publish_run_dir:
        writers = {
            (name, target): partial(_publish_table, df, f"{run_dir}/{name}")
            for name, df in tables.items()
            for target, run_dir in {
                "output": output_run_dir,
                "published": publish_run_dir,
            }.items()
        }
        write_stats = run_concurrently(spark, writers)
    return create_local_df(
        spark, [(*key, *counts) for key, counts in write_stats.items()], _RECEIPT_SCHEMA
    )


def _publish_table(df: DataFrame, path: str) -> tuple[int, int, int]:
    write_csv_and_cache_metadata(df, path)
    written_df = read_csv(df.sparkSession, path, markers_as_null=False)
    n_rows, n_non_null, n_chars = written_df.agg(
        count("*"),
        sum(count(name) for name in written_df.columns),
        sum(
            (total(length(name)) for name, dtype in df.dtypes if dtype == "string"),
            lit(0),
        ),
    ).first()
    return n_rows, n_rows * len(written_df.columns) - n_non_null, n_chars
