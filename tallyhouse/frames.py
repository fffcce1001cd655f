"""Helpers for aliasing columns and for creating, unioning and sizing DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_names(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. ``allow_missing`` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def rows_from(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that explodes each row into one row per record of columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def repartition_for_parallelism(df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition a DataFrame whose scan would leave cores idle, ahead of expensive per-row work.

    Spark sizes input splits by bytes alone. The shuffle is skipped if the DataFrame is streaming,
    already has a split for every core, or is too small for two tasks.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    n_partitions = min(n_cores, size_bytes // bytes_per_task)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * min_split_bytes
        else df
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
