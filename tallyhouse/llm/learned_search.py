"""Approximate nearest neighbour search by cosine similarity over learned partitions.

A classifier from ``llm.router`` assigns each row to one partition and routes each query to its most
probable partitions, whose rows are then reranked by exact cosine similarity. The number of probes per
query is tuned against a brute-force search of all rows, so recall holds for any data distribution.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, exists, explode, sequence

from tallyhouse.llm.arrays import constant_array
from tallyhouse.llm.router import Router, fit_router
from tallyhouse.llm.rows import bounded_sample, materialize_with_row_ids
from tallyhouse.llm.vectors import (
    TileSettings,
    as_matrix,
    as_queries,
    top_k_hits,
    filter_finite_vectors,
    search_shards,
    shard_of,
)
from tallyhouse.sources.scratch import materialize

_LOG = logging.getLogger(__name__)

_MIN_SAMPLES_PER_PARTITION = 32
_QUERIES_PER_MATMUL = 256
# Matrix multiplication may round equal similarities differently, but by far less than this tolerance.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class IndexSettings:
    """Settings for fitting the index.

    Partitions are learned from at most ``max_fit_rows`` vectors. The partition count is roughly the square
    root of the row count, capped to leave at least 32 samples per partition. Up to ``max_tuning_queries``
    vectors are searched by brute force to find the fewest probes that reach ``target_recall``.
    """

    target_recall: float = 0.97
    max_fit_rows: int = 16_384
    max_tuning_queries: int = 512
    seed: int = 0


@dataclass(frozen=True)
class LearnedIndex:
    """Rows with their assigned partitions, the probe count per query and the measured recall. See ``build_index``."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    k: int
    n_probes: int
    recall: float

    def search(
        self,
        queries: DataFrame,
        tiles: TileSettings = TileSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest rows as ``query_id``, ``rank``, the row's id and ``score``.

        The score is the cosine similarity in double precision, with ties broken by lowest id. Rows with
        the query's own id are excluded. A query probes extra partitions until it has ``k`` candidates, if
        that many exist. Queries are filtered like the rows in ``build_index`` and then deduplicated.
        Other columns are ignored.
        """
        routed = materialize(
            self._with_probes(
                as_queries(_filter_valid_vectors(queries, id_column, vector_column))
            )
        )
        routed = routed.withColumn("partition", explode("probes")).drop("probes")

        # Handle skew: large partitions get several shards, and frequently probed ones get several query blocks.
        partition, k = col("partition"), self.k
        shard_counts = [tiles.n_shards(size) for size in self.sizes.tolist()]
        n_shards = constant_array(shard_counts, "int")[partition]
        first_shard = constant_array(np.cumsum([0, *shard_counts]).tolist(), "int")[
            partition
        ]
        query_counts = _counts_by_partition(routed, len(shard_counts)).tolist()
        n_blocks = constant_array([tiles.n_blocks(n) for n in query_counts], "int")[
            partition
        ]

        def rerank(
            shard: pa.Table, block: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ids = shard["id"].to_numpy()
            return (
                (ids[row_indices], scores)
                for row_indices, scores in _find_nearest_neighbours(shard, block, k)
            )

        rows = self.rows.withColumn("shard", first_shard + shard_of(n_shards))
        shard_queries = routed.withColumn(
            "shard", explode(sequence(first_shard, first_shard + n_shards - 1))
        )
        top_hits = top_k_hits(
            search_shards(rows, shard_queries, n_blocks, rerank, "double"), k
        )
        return top_hits.select("query_id", "rank", col("id").alias(id_column), "score")

    def _with_probes(self, queries: DataFrame) -> DataFrame:
        router = self.router
        partition_sizes = self.sizes
        k = self.k
        n_probes = self.n_probes

        def route_queries(vectors: pa.Array) -> pa.Array:
            probes = []
            for unit_vector in _normalize_vectors(vectors):
                order = _probe_order(router, partition_sizes, unit_vector)
                min_probes = (
                    np.searchsorted(np.cumsum(partition_sizes[order]), k + 1) + 1
                )
                probes.append(order[: max(n_probes, min_probes)].astype(np.int32))
            return pa.array(probes, pa.list_(pa.int32()))

        return queries.withColumn(
            "probes", arrow_udf(route_queries, "array<int>")("vector")
        )


def build_index(
    vectors: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> LearnedIndex:
    """Build an index over ``vectors`` for ``k``-nearest-neighbour search.

    Rows with a null id, and vectors that are null, all zero or contain a null or non-finite value, are
    dropped. Shorter vectors are zero-padded. Duplicate rows count as separate hits. An empty index
    returns no results.
    """
    valid_df = materialize(_filter_valid_vectors(vectors, id_column, vector_column))
    sample_df = bounded_sample(
        valid_df.select("vector"), settings.max_fit_rows, settings.seed
    )
    sample = _normalize_vectors(sample_df.toArrow()["vector"])
    target_partitions = min(
        math.sqrt(2 * valid_df.count()), len(sample) / _MIN_SAMPLES_PER_PARTITION
    )
    router = fit_router(
        sample, int(math.log2(max(target_partitions, 1))), settings.seed
    )

    def assign_partitions(batch: pa.Array) -> pa.Array:
        return pa.array(
            router.log_odds(_normalize_vectors(batch)).argmax(axis=1), pa.int32()
        )

    rows = materialize_with_row_ids(
        valid_df.withColumn("partition", arrow_udf(assign_partitions, "int")("vector")),
        "number",
        [valid_df],
    )
    partition_sizes = _counts_by_partition(rows, len(router.biases))
    depths = np.sort(
        _compute_neighbour_probe_depths(rows, router, partition_sizes, k, settings)
    )
    n_probes = (
        int(depths[max(math.ceil(settings.target_recall * len(depths)), 1) - 1])
        if len(depths)
        else len(partition_sizes)
    )
    recall = float((depths <= n_probes).mean()) if len(depths) else 1.0
    _LOG.info(
        "Probing %d of %d partitions gives a recall of %.3f",
        n_probes,
        len(partition_sizes),
        recall,
    )
    return LearnedIndex(rows, router, partition_sizes, k, n_probes, recall)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return filter_finite_vectors(df, id_column, vector_column).where(
        exists("vector", lambda x: x != 0)
    )


def _counts_by_partition(df: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(n_partitions)])


def _compute_neighbour_probe_depths(
    rows: DataFrame,
    router: Router,
    partition_sizes: np.ndarray,
    k: int,
    settings: IndexSettings,
) -> list[int]:
    """Return the number of probes needed to reach each ground-truth neighbour of the tuning queries."""
    queries = bounded_sample(
        rows.select("id", "vector"), settings.max_tuning_queries, settings.seed + 1
    )
    queries = queries.withColumnRenamed("id", "query_id").toArrow()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices, scores = zip(
                *_find_nearest_neighbours(batch, queries, k), strict=True
            )
            query_indices = pa.array(
                np.repeat(np.arange(len(row_indices)), list(map(len, row_indices)))
            )
            hits = (
                batch.select(["id", "partition"])
                .take(np.concatenate(row_indices))
                .columns
            )
            yield pa.record_batch(
                [query_indices, query_indices, *hits, np.concatenate(scores)],
                list(column_types),
            )

    if not queries.num_rows:
        return []
    column_types = {
        "query_id": "long",
        "query_hash": "long",
        "id": "long",
        "partition": "int",
        "score": "double",
    }
    ground_truth = top_k_hits(
        rows.mapInArrow(
            search_brute_force, ", ".join(map(" ".join, column_types.items()))
        ),
        k,
    ).collect()
    probe_orders = [
        _probe_order(router, partition_sizes, unit_vector).tolist()
        for unit_vector in _normalize_vectors(queries["vector"])
    ]
    return [probe_orders[hit.query_id].index(hit.partition) + 1 for hit in ground_truth]


def _probe_order(
    router: Router, partition_sizes: np.ndarray, unit_vector: np.ndarray
) -> np.ndarray:
    """Return the non-empty partitions, most probable first."""
    order = np.argsort(-router.log_odds(unit_vector[None])[0], kind="stable")
    return order[partition_sizes[order] > 0]


def _find_nearest_neighbours(
    rows: pa.Table | pa.RecordBatch, queries: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and cosine similarities of each query's nearest neighbours.

    A matrix multiplication selects the candidates. They are then rescored row by row, so identical
    vectors get identical scores regardless of where they are stored.
    """
    ids = rows["id"].to_numpy()
    row_vectors = _normalize_vectors(rows["vector"])
    query_ids = queries["query_id"].to_numpy()
    query_vectors = _normalize_vectors(queries["vector"])[:, : row_vectors.shape[1]]
    row_vectors = row_vectors[:, : query_vectors.shape[1]]
    kth_index = max(len(ids) - k, 0)
    for start in range(0, len(query_vectors), _QUERIES_PER_MATMUL):
        block = slice(start, start + _QUERIES_PER_MATMUL)
        similarities = np.where(
            query_ids[block, None] == ids, -3.0, query_vectors[block] @ row_vectors.T
        )
        thresholds = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index]
            - _ROUNDING_TOLERANCE,
            -2.0,
        )
        for query, is_candidate in zip(
            query_vectors[block], similarities >= thresholds[:, None], strict=True
        ):
            candidates = np.flatnonzero(is_candidate)
            scores = (row_vectors[candidates] * query).sum(axis=1)
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            yield candidates[top_k], scores[top_k]


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize the vectors, first dividing by the largest absolute component to avoid overflow and underflow."""
    matrix = as_matrix(vectors)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
