"""Skew-resistant window operations (running totals, ranks, lag/lead, top-k) on groups of any size.

A standard window sends a whole group to one task. Here a large group is range-partitioned into
slices, the window runs within each slice, and the state carried between slices comes from a summary
table with one row per slice. Slice assignment depends only on a row's values, so it is stable when
a lost partition is recomputed.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.frames import ColumnOrName, alias_columns, as_column
from tallyhouse.operators.skew import (
    SAMPLES_PER_SLICE,
    repartition_round_robin,
    group_hash,
    sample_for_slices,
)
from tallyhouse.session import get_skew_threshold, get_max_slices, choose_num_partitions

_SLICE = "_slice"
_COMPUTED_KEY = "_sort_key"
_TOP_K_FAN_IN = 256


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows prepared for window operations in ascending order. See ``order_groups``.

    Chained operations share one shuffle and one sort. They can reference columns of the original
    table, but not each other's results.
    """

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]
    _rows_of_cut_groups: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all result columns added so far."""
        return self._rows.drop(
            _SLICE, *[name for name in self._order if name.startswith(_COMPUTED_KEY)]
        )

    def running_totals(self, sums: Mapping[str, Column]) -> "OrderedGroups":
        """Add each running sum of non-null values as ``<name>``, and its group total as ``<name>_total``."""
        running_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_sums = {
            name: F.sum(value).over(running_window) for name, value in sums.items()
        }
        totals = {
            f"{name}_total": F.sum(value).over(full_window)
            for name, value in sums.items()
        }
        rows = self._rows.withColumns(running_sums | totals)
        if self._rows_of_cut_groups is None:
            return replace(self, _rows=rows)

        preceding_slices = self._over_slices.rowsBetween(Window.unboundedPreceding, -1)
        all_slices = self._over_slices.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets = {}
        for name in sums:
            offsets[name] = F.sum(name).over(preceding_slices)
            offsets[f"{name}_total"] = F.sum(name).over(all_slices) - col(name)
        slice_totals = self._per_slice(
            {name: F.sum(value) for name, value in sums.items()}
        )
        rows = self._with_carry(rows, slice_totals, struct(*alias_columns(offsets)))
        adjusted_sums = {
            name: col(name) + coalesce(col("_carry")[name], lit(0)) for name in offsets
        }
        return replace(self, _rows=rows.withColumns(adjusted_sums).drop("_carry"))

    def with_previous(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of the previous row's ``columns``; null for the first row of a group."""
        return self._with_neighbour(name, struct(*columns), lag, max_by)

    def with_next(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of the next row's ``columns``; null for the last row of a group."""
        return self._with_neighbour(name, struct(*columns), lead, min_by)

    def _with_neighbour(
        self, name: str, values: Column, offset_fn, boundary_agg
    ) -> "OrderedGroups":
        rows = self._rows.withColumn(name, offset_fn(values).over(self._in_slice))
        if self._rows_of_cut_groups is None:
            return replace(self, _rows=rows)
        boundary_values = self._per_slice(
            {"_edge": boundary_agg(values, _sort_key(self._order))}
        )
        rows = self._with_carry(
            rows, boundary_values, offset_fn("_edge").over(self._over_slices)
        )
        return replace(
            self, _rows=rows.withColumn(name, coalesce(name, "_carry")).drop("_carry")
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self._by).orderBy(*self._order)

    @property
    def _over_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._by).orderBy(_SLICE)

    def _per_slice(self, aggregates: Mapping[str, Column]) -> DataFrame:
        return self._rows_of_cut_groups.groupBy(*self._by, _SLICE).agg(
            *alias_columns(aggregates)
        )

    def _with_carry(
        self, rows: DataFrame, slice_summary: DataFrame, carry: Column
    ) -> DataFrame:
        # The broadcast is bounded: at most get_max_slices() boundaries, each creating at most two slices.
        # A struct join key makes the join null-safe for null group keys.
        join_key = struct(*self._by, _SLICE)
        carry_df = broadcast(
            slice_summary.select(join_key.alias("_address"), carry.alias("_carry"))
        )
        return rows.join(carry_df, join_key == col("_address"), "left").drop("_address")


def order_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    hot_rows: float = math.inf,
) -> OrderedGroups:
    """Prepare window operations on the groups defined by ``by``, splitting those too large for one task.

    ``order`` is ascending with nulls first (negate a number to sort descending) and must be unique
    within a group. Slice boundaries come from a bounded sample and affect only load balance, never
    results. ``hot_rows`` lowers the session's skew threshold, so that smaller groups are split too.
    """
    # Windows share a sort only if they order by the same columns, so project expressions to columns.
    sort_cols = {
        key if isinstance(key, str) else f"{_COMPUTED_KEY}{i}": as_column(key)
        for i, key in enumerate(order)
    }
    df, order, key_hash = df.withColumns(sort_cols), list(sort_cols), group_hash(by)
    sort_key = _sort_key([key_hash, *order])
    boundaries = _find_cuts(
        df.select(key_hash.alias("hash"), sort_key.alias("place")), hot_rows
    )
    if not boundaries:
        return OrderedGroups(df.withColumn(_SLICE, lit(0)), by, order, None)

    is_split = key_hash.isin(sorted({boundary.hash for boundary in boundaries}))
    rows = _with_slice_id(
        df, when(is_split, sort_key), [boundary.place for boundary in boundaries]
    )
    # Slice IDs are consecutive across all split groups, so they map to partitions round-robin.
    rows = rows.withColumn(
        _SLICE,
        when(is_split, col(_SLICE)).otherwise(shiftrightunsigned(F.hash(key_hash), 1)),
    )
    return OrderedGroups(
        repartition_round_robin(rows, _SLICE), by, order, rows.where(is_split)
    )


def ordinal_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    hot_rows: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number within each group as ``name``, and the group size as ``<name>_total``."""
    return order_groups(df, by, order, hot_rows).running_totals({name: lit(1)}).rows


def sorted_slices(
    df: DataFrame, order: Sequence[ColumnOrName], columns: Sequence[str]
) -> DataFrame:
    """Return a slice ID and ``columns``. Slices ascend by ``order``, each sorted within a single partition."""
    ordered = order_groups(df, [], order)
    rows = (
        ordered._rows
        if ordered._rows_of_cut_groups is not None
        else repartition_round_robin(ordered._rows, _SLICE, 1)
    )
    return rows.sortWithinPartitions(_SLICE, *ordered._order).select(_SLICE, *columns)


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1. ``order`` may include descending columns.

    A partial top-k runs on each batch of input partitions before the final top-k per group, so the
    final task receives a bounded number of rows regardless of the partition count.
    """

    def filter_top_k(rows: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return rows.withColumn(name, rank).where(col(name) <= k)

    batched_df = df.withColumn("_batch", spark_partition_id() % _TOP_K_FAN_IN)
    return filter_top_k(filter_top_k(batched_df, *by, "_batch").drop("_batch"), *by)


def _sort_key(columns: Sequence[ColumnOrName]) -> Column:
    return struct(
        *[as_column(column).alias(f"k{i}") for i, column in enumerate(columns)]
    )


def _find_cuts(keys_df: DataFrame, hot_rows: float) -> list[Row]:
    """Return sorted slice boundaries, with JSON sort keys, for groups that span at least one full slice."""
    spark = keys_df.sparkSession
    n_rows = keys_df.count()
    hot_rows = min(hot_rows, get_skew_threshold(spark))
    if n_rows < 2 * hot_rows:
        return []
    slice_size = max(hot_rows, n_rows / get_max_slices(spark))
    n_partitions = choose_num_partitions(
        spark, int(n_rows / slice_size * SAMPLES_PER_SLICE)
    )
    sample = (
        sample_for_slices(keys_df, slice_size)
        .repartitionByRange(n_partitions, "place")
        .sortWithinPartitions("place")
    )
    numbered = sample.select(
        "hash",
        monotonically_increasing_id().alias("n"),
        to_json("place").alias("place"),
    )
    # Use a different offset in each partition, so small partitions get a proportional share of boundaries.
    boundaries = numbered.where(
        (col("n") + F.hash(spark_partition_id())) % SAMPLES_PER_SLICE == 0
    ).collect()
    boundary_counts = Counter(boundary.hash for boundary in boundaries)
    return sorted(
        boundary for boundary in boundaries if boundary_counts[boundary.hash] > 1
    )


def _with_slice_id(
    df: DataFrame, place: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add the slice ID: the number of boundaries below the sort key ``place``, or 0 if it is null.

    ``boundaries`` holds JSON sort keys in ascending order. The binary search uses one projection per
    level, because a loop in a higher-order function would not get code generation. Row order is
    preserved even if JSON serialization has rounded a boundary.
    """
    rows = df.withColumns({"_place": place, _SLICE: lit(0)})
    node = col(_SLICE)
    level_schema = ArrayType(rows.schema["_place"].dataType)
    for power in reversed(range(len(boundaries).bit_length())):
        level = from_json(
            lit(f"[{','.join(boundaries[2**power - 1 :: 2 ** (power + 1)])}]"),
            level_schema,
        )
        rows = rows.withColumn(
            _SLICE, node * 2 + when(get(level, node) < col("_place"), 1).otherwise(0)
        )
    # The optimizer traces join keys back through projections, which would double in cost with each
    # level. It stops at a generator, so explode acts as an optimization barrier.
    return rows.withColumn(_SLICE, explode(array(node))).drop("_place")
