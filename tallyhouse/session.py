"""SparkSession setup, operator configuration and concurrent execution of independent steps."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

HOT_GROUP_ROWS = "spark.tallyhouse.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 50_000
LARGE_FOREST_ROWS = "spark.tallyhouse.largeForestRows"
_DEFAULT_LARGE_FOREST_ROWS = 100_000
LARGE_BOOSTING_ROWS = "spark.tallyhouse.largeBoostingRows"
_DEFAULT_LARGE_BOOSTING_ROWS = 2_000_000
_SLICES_PER_PARTITION = 4
_MIN_ROWS_PER_PARTITION = 10_000
_MAX_CONCURRENT_STEPS = 10

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE use a shuffled hash join, avoiding both sorts, when one side's partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone a session and its configuration, isolating session state changes from the original."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, reduced for small tables to avoid nearly empty partitions."""
    return min(n_rows // _MIN_ROWS_PER_PARTITION + 1, get_shuffle_partitions(spark))


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices for an ordered table: several per partition, to balance load."""
    return _SLICES_PER_PARTITION * get_shuffle_partitions(spark)


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is not considered skewed enough to split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))


def get_large_forest_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which forests are trained with ``models.forests`` instead of MLlib."""
    return int(spark.conf.get(LARGE_FOREST_ROWS, str(_DEFAULT_LARGE_FOREST_ROWS)))


def get_large_boosting_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which boosted trees are trained with ``models.boosting`` instead of MLlib."""
    return int(spark.conf.get(LARGE_BOOSTING_ROWS, str(_DEFAULT_LARGE_BOOSTING_ROWS)))


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run the steps' Spark jobs concurrently, so that small stages don't leave the cluster idle.

    The steps inherit the caller's job group, tags and context variables. The first failure is raised
    only after all steps have finished, so that none is still writing while the caller cleans up.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
