"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.session import HOT_GROUP_ROWS
from tallyhouse.sources.catalog import TABLES

# Disable automatic broadcast joins and lower the hot-key threshold so a few rows trigger skew handling.
LARGE_DATA_SETTINGS = {
    HOT_GROUP_ROWS: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_rows(path, table_name, rows):
    """Write dicts to a single Parquet file using a catalog table's schema. Missing columns are null."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name].schema)),
        path,
    )


def write_bank(folder, **tables):
    """Write every catalog table, empty unless rows are provided, and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        write_rows(
            Path(folder) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def read_parquet_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def read_parquet_as_pandas(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pandas()


def to_spark_df(spark, pandas_df):
    return spark.createDataFrame(pa.Table.from_pandas(pandas_df, preserve_index=False))


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sorted_rows(df.toArrow())


def read_csv_as_pandas(folder, **options):
    """Read a directory of CSV part files into one pandas DataFrame, in filename order."""
    return pd.concat(
        [pd.read_csv(part, **options) for part in sorted(Path(folder).glob("part-*"))],
        ignore_index=True,
    )


def get_single_run(output_dir):
    """Return the path of the only completed run in an output directory."""
    [marker] = Path(output_dir).glob("run-*/_COMPLETE")
    return marker.parent


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, action):
    """Run an action and return its result and the number of Spark jobs it triggered."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, folder, statement):
    actual = df.toArrow()
    expected = run_sql(folder, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert all(map(_same_value, got, wanted)), f"{got} != {wanted}"


def assert_proportion(indicators, probability):
    """Assert that the proportion of true values is within five standard errors of the probability."""
    assert_mean(indicators, probability, math.sqrt(probability * (1 - probability)))


def assert_mean(values, expected_mean, stddev):
    assert abs(values.mean() - expected_mean) <= 5 * stddev / math.sqrt(len(values))


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sorted_rows(table):
    def sort_key(row):
        exact_key = [
            (value is None, value)
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        rounded_key = [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]
        return exact_key, rounded_key

    float_mask = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    return sorted(zip(*table.to_pydict().values(), strict=True), key=sort_key)
