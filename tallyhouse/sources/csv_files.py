"""Read and write standard CSV with a header: UTF-8, embedded quotes doubled, whitespace preserved."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count_if,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.frames import quote_identifier
from tallyhouse.functions.numbers import DECIMAL_NUMBER
from tallyhouse.sources.csv_records import (
    DIALECT,
    inspect_files_with_flags,
    register_plain_files,
    number_records,
)
from tallyhouse.sources.csv_trees import open_csv_tree
from tallyhouse.sources.filesystem import list_data_files, literal_path

_LOG = logging.getLogger(__name__)

_MAX_ROWS_PER_FILE = 1_000_000
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_INFINITY_PATTERN = r"(?i)\A *+[+-]?+inf(inity)?+ *+\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
# Bit flags for the types a cell can be parsed as, in order of preference.
_WHOLE, _REAL, _BOOLEAN = 1, 2, 4
_TYPES = {_WHOLE: LongType(), _REAL: DoubleType(), _BOOLEAN: BooleanType()}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header. Nulls are written as empty cells."""
    # Cast timestamps to strings, as the writer's default format truncates them to milliseconds.
    timestamp_cols = {
        name: col(quote_identifier(name)).cast("string")
        for name, data_type in df.dtypes
        if data_type == "timestamp_ntz"
    }
    df.withColumns(timestamp_cols).write.options(
        **DIALECT, maxRecordsPerFile=_MAX_ROWS_PER_FILE, lineSep="\n"
    ).csv(path)


def write_csv_and_cache_metadata(df: DataFrame, path: str) -> None:
    """Like ``write_csv``, but let ``read_csv`` skip its inspection pass if there are no multiline records.

    The writer quotes all other special characters, so only line breaks are checked during the write.
    """
    string_cols = [
        col(quote_identifier(field.name))
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    row_text = concat_ws("", *string_cols)
    multiline_observation = Observation()
    write_csv(
        df.observe(
            multiline_observation,
            count_if(row_text.contains("\n") | row_text.contains("\r")).alias("n_rows"),
        ),
        path,
    )
    # Single-column output may contain blank lines, which are not valid records in a plain file.
    if (
        not multiline_observation.get["n_rows"]
        and len(df.columns) > 1
        and all(name.isprintable() for name in df.columns)
    ):
        register_plain_files(
            df.sparkSession, list_data_files(df.sparkSession, path), df.columns
        )


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory written by ``write_csv``, with all columns as strings.

    The files have a known dialect and bounded size, so each is read by a single task with no inspection pass.
    """
    return spark.read.options(**DIALECT, multiLine=True, lineSep="\n").csv(
        literal_path(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    markers_as_null: bool = True,
    optional: Collection[str] = (),
    order_column: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory tree, resolving schema columns by name from headers or partition directories.

    Strings keep their whitespace and line breaks. A cell is null if it is empty, can't be cast to its
    declared type or, with ``markers_as_null``, exactly matches a null marker such as ``NA``. A column
    missing from some files is null for those files, and a warning is logged. A column missing from all
    files raises an error, or is omitted if it is ``optional``. If the files lack the declared
    ``order_column``, it is generated by numbering rows by file name and position in the file. Without
    a schema, all file and partition columns are returned as strings; see also ``infer_schema``.
    """
    tree = open_csv_tree(spark, path)
    schema = schema or _text_schema(tree.names)
    if missing_cols := [
        name
        for name in schema.names
        if name not in (*tree.names, *optional, order_column)
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    fields = [field for field in schema if field.name in tree.names]
    names = [field.name for field in fields]
    for name, files in zip(names, map(tree.lacking, names), strict=True):
        if files and name == order_column:
            raise ValueError(
                f"{files[0].path} lacks the column {name}, which numbers the other files' rows"
            )
        if files:
            _LOG.warning(
                "%s is null in %d files that lack it, such as %s",
                name,
                len(files),
                files[0].path,
            )

    cast_exprs = {
        f"value{i}": try_cast_cell(col(f"value{i}"), field.dataType)
        for i, field in enumerate(fields)
    }
    df = tree.cells(names, markers_as_null).withColumns(cast_exprs).drop("surplus")
    if order_column in schema.names and order_column not in names:
        df, names = number_records(df, f"value{len(names)}"), [*names, order_column]
    return df.select(*[f"value{i}" for i in range(len(names))]).toDF(*names)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory tree."""
    return open_csv_tree(spark, path).names


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema of a CSV table from one full scan.

    As in pandas, a column is ``BIGINT`` if every cell is a 64-bit integer, else ``DOUBLE`` if every
    cell is numeric or missing, else ``BOOLEAN`` if every cell is true or false. Any other column is
    ``STRING``, as are all columns of an empty table. For plain files with the same header, inference
    runs as part of the inspection pass.
    """

    def get_type_mask(cell: Column) -> Column:
        is_long = cell.rlike(_INTEGER_PATTERN) & cell.try_cast("long").isNotNull()
        is_double = (
            cell.isNull() | cell.rlike(DECIMAL_NUMBER) | cell.rlike(_INFINITY_PATTERN)
        )
        return (
            when(is_long, _WHOLE | _REAL)
            .when(is_double, _REAL)
            .when(cell.rlike(_BOOLEAN_PATTERN), _BOOLEAN)
            .otherwise(0)
        )

    def resolve_type(type_mask: int | None) -> DataType:
        return next(
            (data_type for bit, data_type in _TYPES.items() if bit & (type_mask or 0)),
            StringType(),
        )

    type_masks = inspect_files_with_flags(
        spark,
        [file for file in list_data_files(spark, path) if file.size],
        get_type_mask,
    )
    raw_df = read_csv(spark, path)
    # Partition directories may add columns that are not stored in the files.
    if type_masks is None or len(type_masks) < len(raw_df.columns):
        positional_df = raw_df.toDF(*[f"cell{i}" for i in range(len(raw_df.columns))])
        masks_df = positional_df.select(
            array(*[get_type_mask(col(name)) for name in positional_df.columns]).alias(
                "flags"
            )
        )
        type_masks = masks_df.agg(
            *[bit_and(col("flags")[i]) for i in range(len(raw_df.columns))]
        ).first()
    column_masks = zip(raw_df.columns, type_masks, strict=True)
    return StructType(
        [StructField(name, resolve_type(type_mask)) for name, type_mask in column_masks]
    )


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a string cell to ``data_type``, returning null if the cast fails."""
    if isinstance(data_type, IntegralType):
        # Tools that represent missing values as NaN write integers as floats, such as 712.0.
        integer_text = regexp_replace(cell, r"\.0*\s*$", "")
        return coalesce(cell.try_cast(data_type), integer_text.try_cast(data_type))
    return cell.try_cast(data_type)


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
