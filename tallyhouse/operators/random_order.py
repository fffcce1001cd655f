"""Seeded random ordering of rows: sorted by random draw, with ties broken by key.

Draws are uniform, so equal-width slices of the unit interval hold similar numbers of rows and no
sampling is needed to balance partitions. All operators require the key of ``draws`` to be unique.
"""

from collections.abc import Callable, Sequence
from functools import cache
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyhouse.functions.draws import Draws
from tallyhouse.operators.quantiles import OrderStatistics, order_statistics
from tallyhouse.operators.skew import repartition_round_robin
from tallyhouse.session import choose_num_partitions, get_shuffle_partitions


def shuffle_rows(df: DataFrame, draws: Draws, estimated_rows: int) -> DataFrame:
    """Randomize the physical row order across and within partitions, ready for writing.

    ``estimated_rows`` only determines the number of partitions, and therefore of output files.
    """
    n_partitions = choose_num_partitions(df.sparkSession, estimated_rows)
    partitioned_df = repartition_round_robin(
        _with_random_slice(df, draws, n_partitions), "_slice", n_partitions
    )
    return partitioned_df.sortWithinPartitions("_draw", *draws.key_columns).drop(
        "_draw", "_slice"
    )


def random_running_total(
    df: DataFrame, draws: Draws, weight: Column, name: str
) -> tuple[DataFrame, int]:
    """Add the running total of an integer weight in random order. Also returns the grand total."""
    n_slices = get_shuffle_partitions(df.sparkSession)
    sliced_df = _with_random_slice(df, draws, n_slices)
    slice_stats = (
        sliced_df.groupBy("_slice")
        .agg(F.sum(weight).alias("total"), count("*").alias("n_rows"))
        .collect()
    )
    slice_totals = {row["_slice"]: row.total for row in slice_stats}
    offsets = list(
        accumulate(
            (slice_totals.get(slice_id, 0) for slice_id in range(n_slices)), initial=0
        )
    )

    slice_window = Window.partitionBy("_slice").orderBy("_draw", *draws.key_columns)
    running_sum = F.sum(weight).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_offset = lit(np.array(offsets, dtype=np.int64))[col("_slice")]
    partitioned_df = repartition_round_robin(
        sliced_df,
        "_slice",
        choose_num_partitions(df.sparkSession, sum(row.n_rows for row in slice_stats)),
    )
    return (
        partitioned_df.withColumn(name, slice_offset + running_sum).drop(
            "_draw", "_slice"
        ),
        offsets[-1],
    )


def assign_random_row_numbers(
    df: DataFrame, draws: Draws, name: str
) -> tuple[DataFrame, int]:
    """Add 1-based row numbers in random order. Also returns the row count."""
    return random_running_total(df, draws, lit(1), name)


def exact_sample_predicates(
    df: DataFrame, draws: Draws, sizes_fn: Callable[[int], Sequence[int]]
) -> list[Column]:
    """Return one predicate per sample size, matching exactly that many leading rows in random order.

    ``sizes_fn`` maps the table's row count to the sample sizes. Only the draws at the cutoffs are
    looked up, so each predicate is a simple comparison and the table is never shuffled.
    """
    sizes_fn = cache(sizes_fn)

    def get_cutoff_ranks(n_rows: int) -> list[int]:
        return [
            rank
            for size in sizes_fn(n_rows)
            if 0 < size < n_rows
            for rank in (size - 1, size)
        ]

    [draw_stats] = order_statistics([(df, [draws.unit()])], get_cutoff_ranks)
    return [
        _sample_predicate(df, draws, draw_stats, size)
        for size in sizes_fn(draw_stats.n_values)
    ]


def _with_random_slice(df: DataFrame, draws: Draws, n_slices: int) -> DataFrame:
    """Add each row's random ``_draw``, and its equal-width bucket of the unit interval as ``_slice``."""
    draws_df = df.withColumn("_draw", draws.unit())
    return draws_df.withColumn("_slice", (col("_draw") * n_slices).cast("int"))


def _sample_predicate(
    df: DataFrame, draws: Draws, draw_stats: OrderStatistics, sample_size: int
) -> Column:
    if not 0 < sample_size < draw_stats.n_values:
        return lit(sample_size > 0)
    draw = draws.unit()
    cutoff = draw_stats.at_rank[sample_size - 1]
    if cutoff < draw_stats.at_rank[sample_size]:
        return draw <= cutoff

    # The cutoff falls within a very small set of rows with the same draw, so break the tie by key.
    keys = draws.key_columns
    n_ties_included = sample_size - df.where(draw < cutoff).count()
    last_key = (
        df.where(draw == cutoff).select(*keys).orderBy(*keys).take(n_ties_included)[-1]
    )
    cutoff_key = struct(
        *[lit(last_key[k]).cast(df.schema[k].dataType).alias(k) for k in keys]
    )
    return (draw < cutoff) | ((draw == cutoff) & (struct(*keys) <= cutoff_key))
