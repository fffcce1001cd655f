"""Data-quality reports on raw tables: sizes, nulls, value counts, distributions, duplicates and keys.

Reports with several expressions per column build them as SQL strings, which takes one JVM call
instead of dozens per column.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    when,
)

from tallyhouse.frames import quote_identifier, rows_from, create_local_df, union_all
from tallyhouse.functions.draws import row_fingerprint
from tallyhouse.functions.numbers import ratio_or_zero, safe_ratio, total
from tallyhouse.operators.cleaning import floating_columns, nullify_non_finite
from tallyhouse.operators.joins import distinct_parent_keys
from tallyhouse.operators.ordering import ordinal_rank, top_k
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.sources.scratch import materialize

_QUARTILES = (25, 50, 75)
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def report_per_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a report on each table and union the results, adding a ``table_name`` column."""
    return union_reports({name: report_fn(df) for name, df in tables.items()})


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding a ``table_name`` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()
    )


def table_sizes(null_report: DataFrame) -> DataFrame:
    """Derive each table's ``n_rows`` and ``n_columns`` from the unioned ``null_counts``, without a rescan."""
    return null_report.groupBy("table_name").agg(
        F.max("n_rows").alias("n_rows"), count("*").alias("n_columns")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` (null or NaN values) for each ``column_name``."""
    return _aggregate_per_column(
        df, "count(*) AS n_rows, count(*) - count({value}) AS n_missing"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], top: int | None = None
) -> DataFrame:
    """Count each exact value in string columns, returning ``column_name``, ``place``, ``value``, ``n_rows``.

    If ``top`` is set, return each column's most frequent values. Otherwise rank all its values in
    code-point order.
    """
    values = df.select(
        rows_from({"column_name": name, "value": col(name)} for name in columns)
    )
    counts = (
        values.dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )
    if top is None:
        ranked_df = ordinal_rank(
            materialize(counts), ["column_name"], ["value"], "place"
        )
    else:
        ranked_df = top_k(
            counts, ["column_name"], [desc("n_rows"), "value"], top, "place"
        )
    return ranked_df.select("column_name", col("place").cast("int"), "value", "n_rows")


def describe_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per floating-point column."""
    columns = {name: floating_columns(df) for name, df in tables.items()}
    names = [(table, column) for table in tables for column in columns[table]]
    order_stats = exact_percentiles(
        [(tables[table], columns[table]) for table in tables], _QUARTILES
    )
    summary_df = report_per_table(tables, _summary_stats)
    quartiles_df = create_local_df(
        summary_df.sparkSession,
        [
            (*name, *map(stats.percentile, _QUARTILES))
            for name, stats in zip(names, order_stats, strict=True)
        ],
        "table_name STRING, column_name STRING, p25 DOUBLE, p50 DOUBLE, p75 DOUBLE",
    )
    return summary_df.join(quartiles_df, ["table_name", "column_name"]).select(
        "table_name",
        "column_name",
        "n_values",
        "mean",
        "std",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def duplicate_report(
    df: DataFrame, key_columns: Sequence[str], ignore_columns: Sequence[str] = ()
) -> DataFrame:
    """Count a table's rows, columns, distinct keys, exact duplicates and keys with conflicting rows.

    Rows sharing a key are compared by a 64-bit fingerprint, so only keys and fingerprints are shuffled.
    """
    compared_columns = [name for name in df.columns if name not in ignore_columns]
    version_counts = df.groupBy(
        *key_columns, row_fingerprint(compared_columns).alias("_version")
    ).count()
    key_stats = version_counts.groupBy(*key_columns).agg(
        F.sum("count").alias("_rows"), count("*").alias("_versions")
    )
    return key_stats.agg(
        total("_rows").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        count("*").alias("n_keys"),
        total(col("_rows") - col("_versions")).alias("n_repeated_rows"),
        count_if(col("_versions") > 1).alias("n_conflicting_keys"),
    )


def key_integrity(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Report referential integrity: orphan rows and the ratio of distinct child keys to parent keys.

    The child is aggregated by key before the join, so a hot key contributes only one row.
    """
    child_counts = child.groupBy(foreign_key).count()
    parent_keys = distinct_parent_keys(parent, parent_key, foreign_key).withColumn(
        "_known", lit(True)
    )
    n_rows = total("count")
    n_orphans = total(when(col("_known").isNull(), col("count")))
    n_child_keys = count("count")
    n_parent_keys = count("_known")
    return child_counts.join(parent_keys, foreign_key, "full").agg(
        n_rows.alias("n_rows"),
        n_orphans.alias("n_orphans"),
        safe_ratio(n_orphans, n_rows).alias("orphan_share"),
        n_child_keys.alias("n_child_keys"),
        n_parent_keys.alias("n_parent_keys"),
        safe_ratio(n_child_keys, n_parent_keys).alias("coverage"),
    )


def profile_columns(df: DataFrame, limit: float = 0.5) -> DataFrame:
    """Report each column's type and exact null and distinct counts, checking their shares against ``limit``."""
    # A source header may contain duplicate names, so rename the columns by position.
    original_names, df = df.columns, df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    # Unpivoting to one value column per data type keeps rows narrow; a distinct count per column
    # would pad each of them to the table's full width.
    value_types = list(dict.fromkeys(dtype for _, dtype in df.dtypes))
    stack_args = [
        ", ".join(
            [
                str(i),
                *(
                    _nan_to_null_sql(name, dtype) if value_type == dtype else "NULL"
                    for value_type in value_types
                ),
            ]
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    unpivoted = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)})"
    ).withColumnRenamed("col0", "_column")
    has_value = greatest(
        lit(False), *[col(value_col).isNotNull() for value_col in unpivoted.columns[1:]]
    )
    counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("_column")
        .agg(
            total(when(~has_value, col("count"))).alias("n_null"),
            total(when(has_value, col("count"))).alias("n_not_null"),
            count_if(has_value).alias("n_distinct"),
        )
    )
    schema_df = create_local_df(
        df.sparkSession,
        [
            (i, original_names[i], dtype.upper())
            for i, (_, dtype) in enumerate(df.dtypes)
        ],
        "_column INT, column_name STRING, data_type STRING",
    )
    n_rows = col("n_null") + col("n_not_null")
    shares = {
        f"{metric}_share": bround(ratio_or_zero(f"n_{metric}", n_rows), 4)
        for metric in ("null", "distinct")
    }
    checks = {
        f"{metric}_ok": col(f"{metric}_share") <= limit
        for metric in ("null", "distinct")
    }
    return (
        schema_df.join(counts, "_column", "left")
        .drop("_column")
        .fillna(0)
        .withColumns(shares)
        .withColumns(checks)
    )


def approx_profile_columns(df: DataFrame, limit: float = 0.5) -> DataFrame:
    """Report exact row and non-null counts and an approximate distinct count per column, in one scan."""
    hash_sql = "CASE WHEN {value} IS NOT NULL THEN xxhash64({value}) END"
    estimate = f"least(hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_SKETCH_PRECISION})), count({{value}}))"
    profile = _aggregate_per_column(
        df,
        f"count(*) AS n_rows, count({{value}}) AS n_not_null, {estimate} AS n_distinct",
    )
    return profile.withColumn("distinct_ok", col("n_distinct") <= col("n_rows") * limit)


def _nan_to_null_sql(name: str, dtype: str) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    return (
        f"nanvl({quote_identifier(name)}, CAST(NULL AS {dtype}))"
        if dtype in ("float", "double")
        else quote_identifier(name)
    )


def _aggregate_per_column(df: DataFrame, agg_template: str) -> DataFrame:
    """Apply SQL aggregates to each column as ``{value}`` in one scan, returning one row per ``column_name``."""
    agg_exprs = [
        f"struct({agg_template.format(value=_nan_to_null_sql(*column))}) AS {quote_identifier(column[0])}"
        for column in df.dtypes
    ]
    return (
        df.selectExpr(*agg_exprs)
        .unpivot([], None, "column_name", "figures")
        .select("column_name", "figures.*")
    )


def _summary_stats(df: DataFrame) -> DataFrame:
    return _aggregate_per_column(
        nullify_non_finite(df.select(*floating_columns(df))),
        "count({value}) AS n_values, avg({value}) AS mean, stddev_samp({value}) AS std, "
        "min({value}) AS min_value, max({value}) AS max_value",
    )
