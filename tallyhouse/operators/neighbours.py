"""Exact k-nearest-neighbour search for tables with a few numeric features.

A k-d tree fitted on a sample partitions the space into cells. Each point first searches its own
cell. The k-th distance found there gives a search radius, and only the few other cells within that
radius are searched next. Each task applies the same method locally within its cell.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import top_k
from tallyhouse.operators.skew import SAMPLES_PER_SLICE, sample_for_slices
from tallyhouse.session import get_skew_threshold, get_max_slices
from tallyhouse.sources.scratch import materialize, releases_scratch

# Pickle this module by value so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_ROWS = 256


@releases_scratch
def with_nearest(
    df: DataFrame, key: str, coordinates: Sequence[Column], k: int, name: str
) -> DataFrame:
    """Add the keys of each row's ``k`` nearest other rows by Euclidean distance, nearest first.

    ``key`` must be a unique integer, and ties go to the lower key. Coordinates must be finite. Among
    rows with identical coordinates, only the first ``k + 1`` can be neighbours and only one is queried.
    """
    point_df = df.withColumn(
        "_point",
        array(*[coordinate.cast("double") + 0.0 for coordinate in coordinates]),
    )
    candidates = point_df.select(
        col(key).cast("long").alias("id"), col("_point").alias("point")
    )
    candidates = materialize(top_k(candidates, ["point"], ["id"], k + 1))
    neighbours = materialize(
        _nearest_by_point(candidates, len(coordinates), k + 1).toDF(
            "_point", "_nearest"
        )
    )
    neighbour_keys = F.slice(array_remove("_nearest", col(key)), 1, k)
    return lookup(point_df, neighbours, "_point").select(
        *df.columns, neighbour_keys.alias(name)
    )


def _nearest_by_point(points: DataFrame, n_dims: int, k: int) -> DataFrame:
    """Return each distinct point with the IDs of its ``k`` nearest rows, including rows at that point."""
    cell_size = max(
        get_skew_threshold(points.sparkSession),
        points.count() / get_max_slices(points.sparkSession),
    )
    tree = _Cuts.fit(
        _to_matrix(sample_for_slices(points, cell_size).toArrow()["point"], n_dims),
        SAMPLES_PER_SLICE,
    )

    def find_cells_in_radius(centres: pa.Array, squared_radii: pa.Array) -> pa.Array:
        query_idx, cells = tree.touched(
            _to_matrix(centres, n_dims), squared_radii.to_numpy()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(centres) + 1)).astype(np.int32),
            cells,
        )

    cells_in_radius = arrow_udf(find_cells_in_radius, "array<long>")
    indexed = materialize(
        points.withColumn("cell", cells_in_radius("point", lit(0.0))[0])
    )
    queries = (
        indexed.where(col("rank") == 1)
        .select("id", "point", "cell")
        .toDF("query", "point", "cell")
    )
    local_hits = materialize(_search_cells(indexed, queries, n_dims, k))

    squared_radius = when(count("*") == k, F.max("squared")).otherwise(math.inf)
    radii = queries.join(
        local_hits.groupBy("query").agg(squared_radius.alias("squared")), "query"
    )
    other_cells = explode(
        array_remove(cells_in_radius("point", "squared"), col("cell"))
    )
    hits = local_hits.union(
        _search_cells(
            indexed,
            radii.select("query", "point", other_cells.alias("cell")),
            n_dims,
            k,
        )
    )
    nearest_ids = F.slice(sort_array(collect_list(struct("squared", "id"))), 1, k)["id"]
    return queries.join(
        hits.groupBy("query").agg(nearest_ids.alias("nearest")), "query"
    ).select("point", "nearest")


def _search_cells(
    points: DataFrame, queries: DataFrame, n_dims: int, k: int
) -> DataFrame:
    def search_cell(cell_points: pa.Table, cell_queries: pa.Table) -> pa.Table:
        point_matrix = _to_matrix(cell_points["point"], n_dims)
        query_matrix = _to_matrix(cell_queries["point"], n_dims)
        ids, sq_dists = _find_k_nearest(
            cell_points["id"].to_numpy(), point_matrix, query_matrix, k
        )
        valid = np.nonzero(np.isfinite(sq_dists))
        return pa.table(
            {
                "query": cell_queries["query"].take(valid[0]),
                "id": ids[valid],
                "squared": sq_dists[valid],
            }
        )

    cells = points.groupBy("cell").cogroup(queries.groupBy("cell"))
    return cells.applyInArrow(search_cell, "query long, id long, squared double")


@dataclass(frozen=True)
class _Cuts:
    """A full k-d tree of median splits. Node ``n`` has children ``2n`` (<= its split value) and ``2n + 1``."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, cell_size: int) -> "_Cuts":
        n_cells = 1 << (len(points) // cell_size).bit_length()
        axes = np.zeros(n_cells, np.int64)
        split_values = np.zeros(n_cells)
        points_by_node = {1: points}
        for node in range(1, n_cells):
            node_points = points_by_node.pop(node)
            if len(node_points):
                medians = np.quantile(node_points, 0.5, axis=0, method="lower")
                # Split on the axis with the widest spread, ignoring outliers and penalizing ties at the median.
                spreads = np.ptp(np.quantile(node_points, [0.1, 0.9], axis=0), axis=0)
                axes[node] = (spreads * (node_points > medians).mean(axis=0)).argmax()
                split_values[node] = medians[axes[node]]
            is_above = node_points[:, axes[node]] > split_values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return cls(axes, split_values)

    def touched(
        self, centres: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired arrays of query indices and the cells within their radius, sorted by query.

        A radius of 0 matches only the cell that contains the centre.
        """
        query_idx = np.arange(len(centres))
        nodes = np.ones(len(centres), np.int64)
        radii = np.sqrt(squared_radii) * (1 + 1e-9)
        for _ in range(len(self.axes).bit_length() - 1):
            offsets = centres[query_idx, self.axes[nodes]] - self.values[nodes]
            pair_idx, sides = np.nonzero(
                np.column_stack(
                    [offsets <= radii[query_idx], offsets > -radii[query_idx]]
                )
            )
            query_idx = query_idx[pair_idx]
            nodes = 2 * nodes[pair_idx] + sides
        return query_idx, nodes


def _find_k_nearest(
    ids: np.ndarray, points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and squared distances of each query's ``k`` nearest points.

    Distances are padded with infinity if there are fewer than ``k`` points.
    """
    tree = _Cuts.fit(points, _LEAF_ROWS)
    point_idx_by_cell = _group_by_cell(*tree.touched(points, np.zeros(len(points))))
    best_ids = np.zeros((len(queries), k), np.int64)
    best_sq_dists = np.full((len(queries), k), np.inf)

    def update_nearest(query_idx: np.ndarray, cells: np.ndarray) -> None:
        for cell, cell_query_idx in _group_by_cell(query_idx, cells).items():
            point_idx = point_idx_by_cell.get(cell, cell_query_idx[:0])
            for batch in np.array_split(
                cell_query_idx, len(cell_query_idx) // _LEAF_ROWS + 1
            ):
                sq_dists = np.hstack(
                    [
                        best_sq_dists[batch],
                        ((queries[batch, None] - points[point_idx]) ** 2).sum(axis=2),
                    ]
                )
                candidate_ids = np.hstack(
                    [best_ids[batch], np.tile(ids[point_idx], (len(batch), 1))]
                )
                order = np.lexsort((candidate_ids, sq_dists))[:, :k]
                best_sq_dists[batch] = np.take_along_axis(sq_dists, order, axis=1)
                best_ids[batch] = np.take_along_axis(candidate_ids, order, axis=1)

    all_query_idx, local_cells = tree.touched(queries, np.zeros(len(queries)))
    update_nearest(all_query_idx, local_cells)
    query_idx, cells = tree.touched(queries, best_sq_dists[:, -1])
    update_nearest(
        query_idx[cells != local_cells[query_idx]],
        cells[cells != local_cells[query_idx]],
    )
    return best_ids, best_sq_dists


def _group_by_cell(indices: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(
        zip(unique_cells.tolist(), np.split(indices[order], starts)[1:], strict=True)
    )


def _to_matrix(points: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(-1, n_dims)
