"""Count inversions (discordant pairs) between two rankings without enumerating the pairs.

The plane of the two ranks is partitioned into a grid. Pairs within one grid column or row (a strip) are counted
by the task that processes that strip. The order of any other pair depends only on its two cells, so the cells
are aggregated into weighted points for the next iteration. A billion points take three iterations.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tallyhouse.frames import alias_columns, union_all
from tallyhouse.operators.sweeps import register_pickle_by_value
from tallyhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

STRIP_POINTS = 1 << 18

_WEIGHTS = ["_as_first", "_as_second"]


def count_inversions(
    points: DataFrame,
    group_cols: Sequence[str],
    rank_cols: tuple[str, str],
    weights: tuple[Column, Column],
    max_strip_points: int = STRIP_POINTS,
) -> DataFrame:
    """Compute ``n_inversions`` per group: the weighted count of pairs that the two rankings order differently.

    Both ``rank_cols`` must number each group's points from 1. A pair contributes the first weight of the point
    that comes earlier in the first ranking, times the second weight of the other point. The count is a double
    because the number of pairs in a large table overflows a long.

    A task holds at most ``max_strip_points`` points, or twice the square root of the group size if that is larger.
    """
    x, y = (col(rank) - 1 for rank in rank_cols)
    weight_cols = {
        name: weight.cast("double")
        for name, weight in zip(_WEIGHTS, weights, strict=True)
    }
    cells = points.select(
        *group_cols, *alias_columns({"_x": x, "_y": y, **weight_cols})
    )
    counts = []
    grid_size = points.agg(F.max(rank_cols[0])).first()[0] or 0
    points_per_line = 1
    while grid_size > (width := max(2, max_strip_points // points_per_line)):
        grid_col = floor(col("_x") / width)
        grid_row = floor(col("_y") / width)
        x_binned = cells.withColumn("_x", grid_col)
        counts += [
            _count_within_strips(cells, group_cols, grid_col),
            _count_within_strips(x_binned, group_cols, grid_row),
        ]
        merged = x_binned.groupBy(*group_cols, "_x", grid_row.alias("_y")).agg(
            *[F.sum(name).alias(name) for name in _WEIGHTS]
        )
        cells = materialize(merged)
        grid_size = -(-grid_size // width)
        points_per_line = min(points_per_line * width, grid_size)
    counts.append(_count_within_strips(cells, group_cols, lit(0)))
    return (
        union_all(counts)
        .groupBy(*group_cols)
        .agg(F.sum("n_inversions").alias("n_inversions"))
    )


def _count_within_strips(
    cells: DataFrame, group_cols: Sequence[str], strip_id: Column
) -> DataFrame:
    def count_strip(points: pa.Table) -> pa.Table:
        n_inversions = _count_weighted_inversions(
            *[points[name].to_numpy() for name in ["_x", "_y", *_WEIGHTS]]
        )
        return pa.table(
            {
                **{name: points[name][:1] for name in group_cols},
                "n_inversions": [n_inversions],
            }
        )

    schema = cells.select(
        *group_cols, lit(0.0).alias("n_inversions")
    ).schema.toNullable()
    return (
        cells.withColumn("_strip", strip_id)
        .groupBy(*group_cols, "_strip")
        .applyInArrow(count_strip, schema)
    )


def _count_weighted_inversions(
    x: np.ndarray, y: np.ndarray, first_weights: np.ndarray, second_weights: np.ndarray
) -> float:
    """Count weighted inversions with a radix pass over ``y``. Ties in either coordinate are not inversions.

    Each pair is counted at the most significant bit where its ``y`` values differ. A stable partition on each bit
    keeps points with the same higher bits contiguous and sorted by ``x``.
    """
    order = np.lexsort((y, x))
    y = np.unique(y, return_inverse=True)[1]
    n_inversions = 0.0
    for bit in reversed(range(int(y.max()).bit_length())):
        y = y[order]
        first_weights = first_weights[order]
        second_weights = second_weights[order]
        is_set = (y >> bit) & 1 == 1
        is_run_start = np.diff(y >> (bit + 1), prepend=-1) != 0
        prefix_sums = np.cumsum(first_weights * is_set) - first_weights * is_set
        run_prefix_sums = prefix_sums - np.maximum.accumulate(
            prefix_sums * is_run_start
        )
        n_inversions += (run_prefix_sums * second_weights)[~is_set].sum()
        order = np.argsort(is_set, kind="stable")
    return float(n_inversions)
