"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor. Unlike a checkpointed DataFrame it is columnar and has a
known size, so later passes read only the columns they need and joins are planned on real sizes.
"""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import literal_path, get_filesystem_and_path

Arguments = ParamSpec("Arguments")

_PROCESS_FOLDER = f"tallyhouse-{uuid4().hex}"
_SETUP_LOCK = threading.Lock()
# Paths of the tables this process has written and not yet deleted, keyed by unique table name.
_TABLE_PATHS: dict[str, str] = {}
_CALL_SCRATCH_TABLES: ContextVar[dict[str, SparkSession]] = ContextVar("made_in_call")
_CALL_CACHE: ContextVar[dict[Hashable, DataFrame]] = ContextVar("built_in_call")
_CODEC: ContextVar[str | None] = ContextVar("codec", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch directory, which all executors can access."""
    return f"{_get_shared_folder(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, replaces: Iterable[DataFrame] = ()) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    ``replaces`` lists previously materialized DataFrames that are no longer needed. Their files are
    deleted after the new table is written.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    name = path.rpartition("/")[2]
    _TABLE_PATHS[name] = path
    _CALL_SCRATCH_TABLES.get({})[name] = spark
    df.write.parquet(path, compression=_CODEC.get())
    for stale_df in replaces:
        [stale_name] = _get_scanned_folder_names(stale_df)
        _remove_table(spark, stale_name)
    return spark.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete its scratch table when the context exits."""
    materialized_df = materialize(df)
    try:
        yield materialized_df
    finally:
        [name] = _get_scanned_folder_names(materialized_df)
        _remove_table(df.sparkSession, name)


@contextmanager
def compact_scratch() -> Iterator[None]:
    """Materialize with Zstandard within this context. It compresses text far better than Spark's default codec."""
    token = _CODEC.set("zstd")
    try:
        yield
    finally:
        _CODEC.reset(token)


def releases_scratch(
    function: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to delete its scratch tables on exit, except those its result depends on."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_tables = _CALL_SCRATCH_TABLES.get({})
        owned_tables = {}
        tables_token = _CALL_SCRATCH_TABLES.set(owned_tables)
        cache_token = _CALL_CACHE.set(dict(_CALL_CACHE.get({})))
        try:
            result = function(*args, **kwargs)
            if owned_tables:
                caller_tables.update(
                    {
                        name: owned_tables.pop(name)
                        for name in _get_scanned_folder_names(result)
                        & owned_tables.keys()
                    }
                )
            return result
        finally:
            _CALL_SCRATCH_TABLES.reset(tables_token)
            _CALL_CACHE.reset(cache_token)
            for name, spark in owned_tables.items():
                _remove_table(spark, name)

    return wrapper


def memoize_per_call(key: Hashable, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Memoize a DataFrame for the enclosing ``releases_scratch`` call, matching the lifetime of its scratch tables."""
    call_cache = _CALL_CACHE.get({})
    if key not in call_cache:
        call_cache[key] = build_df()
    return call_cache[key]


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. DataFrames that read from it become invalid."""
    fs, hadoop_path = get_filesystem_and_path(
        spark, f"{_get_shared_folder(spark)}/{_PROCESS_FOLDER}"
    )
    fs.delete(hadoop_path, True)


def _remove_table(spark: SparkSession, name: str) -> None:
    if path := _TABLE_PATHS.pop(name, None):
        fs, hadoop_path = get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _get_scanned_folder_names(df: DataFrame) -> set[str]:
    """Return the names of the directories scanned by the query plan, without listing their files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    names = set()
    while leaves.hasNext():
        leaf = leaves.next()
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            names.add(leaf.relation().location().rootPaths().head().getName())
    return names


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    with _SETUP_LOCK:
        return _get_local_folder()


@cache
def _get_local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
