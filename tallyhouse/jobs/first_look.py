"""Profile an input table that is not in the catalog. Each run writes the ``profile`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.profiling import profile_columns
from tallyhouse.sources.csv_files import infer_schema, read_csv
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import materialize, releases_scratch


@releases_scratch
def csv_inferred_profile(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the schema of a CSV file or directory from a full scan, and profile the typed columns.

    Column names are reported exactly as they appear in the header.
    """
    profile_df = materialize(
        profile_columns(read_csv(spark, csv_path, infer_schema(spark, csv_path)))
    )
    publish_tables(spark, {"profile": profile_df}, output_dir)
    return profile_df
