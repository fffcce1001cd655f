"""Detection of hot keys, which have too many rows for a single task.

Hot keys are detected from a sample and identified by hash. Both approximations only affect how work
is distributed: a false negative or false positive does not change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, xxhash64

from tallyhouse.frames import ColumnOrName
from tallyhouse.session import (
    get_skew_threshold,
    get_max_slices,
    get_shuffle_partitions,
)

SAMPLES_PER_SLICE = 32


def group_hash(columns: Sequence[ColumnOrName]) -> Column:
    """Hash the grouping columns. With no columns, return a constant so the whole table is one group."""
    return xxhash64(*columns) if columns else lit(0).cast("long")


def sample_for_slices(df: DataFrame, rows_per_slice: float) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows for every ``rows_per_slice`` input rows."""
    return df.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)


def repartition_round_robin(
    df: DataFrame, id_column: str, num_partitions: int | None = None
) -> DataFrame:
    """Assign consecutive values of an integer column to consecutive partitions.

    With only a few equal-sized slices per partition, hash partitioning would give some partitions twice
    the average load. A window whose partition keys include the column needs no further shuffle.
    """
    return df.repartitionById(
        num_partitions or get_shuffle_partitions(df.sparkSession), id_column
    )


def hot_shares(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each hot key to its estimated fraction of the rows.

    A key is hot if it reaches the skew threshold and has at least ``1 / get_max_slices(spark)`` of the
    rows, so there are at most ``get_max_slices(spark)`` hot keys.
    """
    spark = df.sparkSession
    sample_df = sample_for_slices(df.select(*keys), get_skew_threshold(spark))
    key_counts_df = (
        sample_df.select(group_hash(keys).alias("hash")).rollup("hash").count()
    )
    candidates_df = key_counts_df.where(col("count") >= SAMPLES_PER_SLICE).orderBy(
        desc("count")
    )
    counts = dict(candidates_df.take(get_max_slices(spark) + 1))
    n_sampled = counts.pop(None, 0)
    slice_size = n_sampled / get_max_slices(spark)
    return {
        key_hash: count / n_sampled
        for key_hash, count in counts.items()
        if count >= slice_size
    }
