"""Ingest a directory tree of CSV files into one typed table and report data quality problems.

Each run writes ``rows.parquet`` and the ``problems`` table. In addition to the data columns, each row records
its source file in ``_file`` and the raw text of any values that failed to parse in ``_unread``.
"""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    nullif,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from tallyhouse.frames import create_local_df
from tallyhouse.sources.csv_files import infer_schema, try_cast_cell, write_csv
from tallyhouse.sources.csv_trees import CsvTree, open_csv_tree
from tallyhouse.sources.filesystem import literal_path
from tallyhouse.sources.outputs import new_run
from tallyhouse.sources.scratch import materialize, releases_scratch

_LOG = logging.getLogger(__name__)

FILE = "_file"
UNREAD = "_unread"
SURPLUS = "_surplus"

_PROBLEM_SCHEMA = "file STRING, problem STRING, column_name STRING, n_rows BIGINT"


@releases_scratch
def csv_partitioned_ingest(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Load nested CSV directories with differing headers, reading partition columns from ``column=value`` paths.

    Returns one row per record: the declared columns (null if missing from a file), followed by undeclared
    columns as strings. The schema is inferred if not provided. ``problems`` lists each ``missing_column``,
    ``undeclared_column``, ``bad_values``, ``surplus_cells``, ``empty_file`` and ``hidden_entry`` by file.
    A non-CSV data file fails the job with an error that names the file.
    """
    tree = open_csv_tree(spark, csv_path)
    schema = schema or infer_schema(spark, csv_path)
    typed_df = _cast_to_schema(tree, schema)
    with new_run(spark, output_dir) as run_dir:
        typed_df.write.parquet(f"{run_dir}/rows.parquet")
        written_df = spark.read.schema(typed_df.schema).parquet(
            literal_path(f"{run_dir}/rows.parquet")
        )
        file_problems_df = create_local_df(
            spark, _find_file_problems(tree, schema), _PROBLEM_SCHEMA
        )
        problems_df = materialize(
            file_problems_df.unionByName(_find_cell_problems(written_df))
        )
        write_csv(
            problems_df.orderBy("file", "problem", "column_name"), f"{run_dir}/problems"
        )
    for problem, count in problems_df.groupBy("problem").count().collect():
        _LOG.warning(
            "%s: %d cases of %s, listed in %s/problems",
            csv_path,
            count,
            problem,
            run_dir,
        )
    return written_df.drop(FILE, UNREAD)


def _cast_to_schema(tree: CsvTree, schema: StructType) -> DataFrame:
    names, dtypes = zip(*_resolve_columns(tree, schema), strict=True)
    aliases = _deduplicate_column_names(names)
    raw_cols = [col(f"value{i}") for i in range(len(names))]
    casts = {
        f"typed{i}": try_cast_cell(raw, dtype)
        for i, (raw, dtype) in enumerate(zip(raw_cols, dtypes, strict=True))
    }
    failures = {SURPLUS: col("surplus")} | {
        alias: when(col(typed_name).isNull(), raw)
        for alias, typed_name, raw, dtype in zip(
            aliases, casts, raw_cols, dtypes, strict=True
        )
        if dtype != StringType()
    }
    failure_map = map_from_arrays(lit(list(failures)), array(*failures.values()))
    unparsed = when(
        coalesce(*failures.values()).isNotNull(),
        map_filter(failure_map, lambda _, v: v.isNotNull()),
    )
    return (
        tree.cells(names)
        .withColumns(casts)
        .select(*casts, "file", unparsed)
        .toDF(*aliases, FILE, UNREAD)
    )


def _resolve_columns(
    tree: CsvTree, schema: StructType
) -> Iterator[tuple[str, DataType]]:
    undeclared = list(tree.names)
    for field in schema:
        yield field.name, field.dataType
        if field.name in undeclared:
            undeclared.remove(field.name)
    yield from ((name, StringType()) for name in undeclared)


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to duplicate or reserved names, since output column names must be unique ignoring case."""
    used_names = {FILE, UNREAD, SURPLUS, ""}
    unique_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def _find_file_problems(tree: CsvTree, schema: StructType) -> Iterator[tuple]:
    for name in dict.fromkeys([*schema.names, *tree.header_names]):
        yield from (
            (file.uri, "missing_column", name, None) for file in tree.lacking(name)
        )
    for file in tree.files:
        yield from (
            (file.uri, "undeclared_column", name, None)
            for name in file.header
            if name not in schema.names
        )
    for entry in tree.skipped:
        is_marker_file = entry.is_hidden and not entry.size and not entry.is_folder
        if not is_marker_file:
            yield entry.path, (
                "hidden_entry" if entry.is_hidden else "empty_file"
            ), None, None


def _find_cell_problems(df: DataFrame) -> DataFrame:
    failures_df = df.select(FILE, explode(map_keys(UNREAD)).alias("label"))
    column_name = col("label")
    return failures_df.groupBy(
        col(FILE).alias("file"),
        when(column_name == SURPLUS, "surplus_cells")
        .otherwise("bad_values")
        .alias("problem"),
        nullif(column_name, lit(SURPLUS)).alias("column_name"),
    ).agg(F.count("*").alias("n_rows"))
