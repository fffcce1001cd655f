"""Exact top-k search by integer inner product, with a KD-tree per shard.

Shards are searched in rounds of geometrically increasing size. Each query's current k-th best score
is its threshold in the next round, where it prunes from the root down and keeps worse hits out of the shuffle.
A task builds a shard's tree once and streams its queries through it in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    raise_error,
    sequence,
    transform,
    when,
)

from tallyhouse.llm.query_streams import Index, search_shards_streaming
from tallyhouse.llm.rows import materialize_with_row_ids
from tallyhouse.llm.vectors import (
    QUERY_KEY_COLUMNS,
    TileSettings,
    as_matrix,
    as_queries,
    top_k_hits,
    filter_finite_vectors,
    shard_of,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, releases_scratch

_WAVE_GROWTH = 16
_LEAF_ROWS = 256
_OVERFLOW_MESSAGE = "is too large for a long; lower the scale"


@releases_scratch
def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 1.0,
    tiles: TileSettings = TileSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, the row's id and ``score``.

    Every component ``x`` is first quantized to ``floor(scale * x)``, so scores are exact. A component
    or score that overflows a long raises an error. Ties are broken by lowest id. Rows with the query's
    own id are excluded.

    Rows with a null id, and vectors that are null or contain a null or non-finite value, are dropped.
    Shorter vectors are zero-padded. Duplicate rows count as separate hits, while duplicate queries
    are deduplicated. Other columns are ignored, and empty input gives an empty result.
    """

    def quantize(df: DataFrame) -> DataFrame:
        scaled = transform("vector", lambda x: _checked_floor(x * scale))
        return filter_finite_vectors(df, id_column, vector_column).withColumn(
            "vector", scaled
        )

    def build_index(shard: pa.Table) -> Index:
        return _index_shard(shard, k)

    vector_df, query_df = materialize_with_row_ids(
        quantize(vectors), "number"
    ), materialize(as_queries(quantize(queries)))
    n_shards = tiles.n_shards(vector_df.count())
    n_blocks = tiles.n_blocks(query_df.count())
    vector_df = vector_df.withColumn("shard", shard_of(lit(n_shards)))

    def search_shard_range(
        bounded_queries: DataFrame, start: int, end: int
    ) -> DataFrame:
        shard_queries = bounded_queries.withColumn(
            "shard", explode(sequence(lit(start), lit(end - 1)))
        )
        shards = vector_df.where(col("shard").between(start, end - 1))
        shard_parallelism = min(
            n_blocks,
            max(1, get_shuffle_partitions(vector_df.sparkSession) // (end - start)),
        )
        return search_shards_streaming(
            shards,
            shard_queries,
            build_index,
            shard_parallelism,
            tiles.queries_per_block,
        )

    top_hits = materialize(
        top_k_hits(
            search_shard_range(
                query_df.withColumn("kth", lit(None).cast("long")), 0, 1
            ),
            k,
        )
    )
    n_searched = 1
    while n_searched < n_shards:
        thresholds = top_hits.where(col("rank") == k).select(
            *QUERY_KEY_COLUMNS, col("score").alias("kth")
        )
        start, n_searched = n_searched, min(n_searched * _WAVE_GROWTH, n_shards)
        hits = search_shard_range(
            query_df.join(thresholds, QUERY_KEY_COLUMNS, "left"), start, n_searched
        )
        top_hits = materialize(
            top_k_hits(hits.unionByName(top_hits.drop("rank")), k), replaces=[top_hits]
        )
    return top_hits.select("query_id", "rank", col("id").alias(id_column), "score")


def _checked_floor(value: Column) -> Column:
    """Floor ``value`` and raise on overflow. Spark's ``floor`` silently clamps to the long range."""
    return when(F.abs(value) < 2.0**63, floor(value)).otherwise(
        raise_error(lit(f"A component {_OVERFLOW_MESSAGE}"))
    )


@dataclass(eq=False)
class _Node:
    """A KD-tree node: sorted point indices, their bounding box (maxima, then minima) and zero or two children."""

    places: np.ndarray
    box: np.ndarray
    halves: list["_Node"]

    def walk(self) -> Iterator["_Node"]:
        yield self
        for child in self.halves:
            yield from child.walk()


class _TopKResults:
    """Each query's current top-k point indices and scores, best first. Empty slots hold the score threshold."""

    def __init__(self, thresholds: np.ndarray, k: int, sentinel_index: int):
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.places = np.full((len(thresholds), k), sentinel_index)

    def would_admit(
        self, query_indices: np.ndarray, point_indices: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        thresholds = self.scores[query_indices, -1]
        return (scores > thresholds) | (scores == thresholds) & (
            point_indices < self.places[query_indices, -1]
        )

    def admit(
        self, query_indices: np.ndarray, point_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_indices)
        k = self.places.shape[1]
        query_indices = np.append(np.repeat(updated_queries, k), query_indices)
        point_indices = np.append(self.places[updated_queries], point_indices)
        scores = np.append(self.scores[updated_queries], scores)
        order = np.lexsort((point_indices, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.places[updated_queries], self.scores[updated_queries] = (
            point_indices[top_k],
            scores[top_k],
        )


class KdTree:
    """A KD-tree that splits at the median of the widest dimension and keeps a tight bounding box per node.

    Points are sorted by id and nodes by their lowest point index, so the first of several equal
    scores or bounds is always the one that wins the tie-break.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = _LEAF_ROWS
    ):
        id_order = np.argsort(ids)
        self._ids = ids[id_order]
        self._points = points[id_order]
        self._root = self._split(np.arange(len(ids)), leaf_size)
        self._nodes = sorted(self._root.walk(), key=lambda node: node.places[0])
        self._numbers = {
            node: node_index for node_index, node in enumerate(self._nodes)
        }
        self._first_places = np.array([node.places[0] for node in self._nodes])

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int, thresholds: np.ndarray
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
        """Return each query's top-k ids and scores that meet its threshold, and the total number of leaf scans.

        Uses best-first branch and bound: a query visits nodes by the upper bound of their bounding box
        (its highest-scoring corner) until no node can displace its k-th hit. All queries advance in
        lockstep, so those that visit the same node share one matrix multiplication.
        """
        box_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        frontier = np.full((len(queries), len(self._nodes)), -np.inf, queries.dtype)
        frontier[:, self._numbers[self._root]] = box_weights @ self._root.box
        top_k = _TopKResults(thresholds, k, len(self._ids))
        active = np.arange(len(queries))
        n_scans = 0
        while len(active):
            next_nodes = frontier[active].argmax(axis=1)
            bounds, frontier[active, next_nodes] = frontier[active, next_nodes], -np.inf
            can_improve = (bounds > -np.inf) & top_k.would_admit(
                active, self._first_places[next_nodes], bounds
            )
            active = active[can_improve]
            next_nodes = next_nodes[can_improve]
            candidates = []
            for node_index in np.unique(next_nodes):
                node = self._nodes[node_index]
                query_indices = active[next_nodes == node_index]
                for child in node.halves:
                    frontier[query_indices, self._numbers[child]] = (
                        box_weights[query_indices] @ child.box
                    )
                if not node.halves:
                    scores, n_scans = queries[query_indices] @ self._points[
                        node.places
                    ].T, n_scans + len(query_indices)
                    rows, columns = np.divmod(
                        np.flatnonzero(scores >= top_k.scores[query_indices, -1:]),
                        scores.shape[1],
                    )
                    candidates.append(
                        (
                            query_indices[rows],
                            node.places[columns],
                            scores[rows, columns],
                        )
                    )
            if candidates:
                query_indices, point_indices, scores = map(
                    np.concatenate, zip(*candidates, strict=True)
                )
                is_not_self = self._ids[point_indices] != query_ids[query_indices]
                top_k.admit(
                    query_indices[is_not_self],
                    point_indices[is_not_self],
                    scores[is_not_self],
                )
        hits = zip(
            top_k.places, top_k.scores, top_k.places < len(self._ids), strict=True
        )
        return [
            (self._ids[point_indices[is_hit]], scores[is_hit])
            for point_indices, scores, is_hit in hits
        ], n_scans

    def _split(self, point_indices: np.ndarray, leaf_size: int) -> _Node:
        points = self._points[point_indices]
        low = points.min(axis=0)
        high = points.max(axis=0)
        children = []
        if len(point_indices) > leaf_size:
            order = point_indices[
                np.argsort(points[:, (high - low).argmax()], kind="stable")
            ]
            children = [
                self._split(np.sort(half), leaf_size)
                for half in np.array_split(order, 2)
            ]
        return _Node(point_indices, np.concatenate([high, low]), children)


def _index_shard(shard: pa.Table, k: int) -> Index:
    row_ids = shard["id"].to_numpy()
    points = as_matrix(shard["vector"])
    trees_by_dtype = {}
    shard_max_abs = np.abs(points.astype(float)).max()

    def search(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        queries = as_matrix(block["vector"], points.shape[1])
        # Doubles are fast, and exact as long as no sum can exceed 2**53. Otherwise, fall back to Python integers.
        max_abs = max(shard_max_abs, np.abs(queries.astype(float)).max())
        dtype = float if max_abs**2 * points.shape[1] < 2**53 else object
        if dtype not in trees_by_dtype:
            trees_by_dtype[dtype] = KdTree(row_ids, points.astype(dtype))
        thresholds = np.array(
            [-np.inf if score is None else score for score in block["kth"].to_pylist()],
            dtype,
        )
        hits, _ = trees_by_dtype[dtype].search(
            queries.astype(dtype), block["query_id"].to_numpy(), k, thresholds
        )
        if any(abs(score) >= 2**63 for _, scores in hits for score in scores):
            raise OverflowError(f"A score {_OVERFLOW_MESSAGE}")
        return ((ids, scores.astype(np.int64)) for ids, scores in hits)

    return search
