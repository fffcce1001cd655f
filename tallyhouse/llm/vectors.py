"""Shared vector search utilities: input filtering, bounded-size tiling and top-k ranking."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.rows import named
from tallyhouse.operators.ordering import top_k

# Queries are keyed by id and vector hash, since ids may not be unique.
QUERY_KEY_COLUMNS = ["query_id", "query_hash"]

# Takes a shard's rows and a block of queries, and returns the matching ids and scores for each query.
Search = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class TileSettings:
    """The approximate number of rows and queries that one task holds in memory."""

    rows_per_shard: int = 16_384
    queries_per_block: int = 8_192

    def n_shards(self, n_rows: int) -> int:
        return max(1, -(-n_rows // self.rows_per_shard))

    def n_blocks(self, n_queries: int) -> int:
        return max(1, -(-n_queries // self.queries_per_block))


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and only finite vector values."""
    rows = df.select(
        named(id_column).cast("long"), named(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    return rows.where(
        col("id").isNotNull() & forall("vector", lambda x: F.abs(x) < float("inf"))
    )


def as_queries(vectors: DataFrame) -> DataFrame:
    """Deduplicate (id, vector) pairs and key them by ``query_id`` and ``query_hash``."""
    return vectors.distinct().select(
        col("id").alias("query_id"), xxhash64("vector").alias("query_hash"), "vector"
    )


def shard_of(n_shards: Column) -> Column:
    """Assign a stored row to a shard by hashing its ``number``, so identical vectors also spread across shards."""
    return pmod(xxhash64("number"), n_shards).cast("int")


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    n_blocks: Column,
    search: Search,
    score_type: str,
) -> DataFrame:
    """Search each ``shard`` of ``rows`` with the queries routed to it, split into ``n_blocks`` blocks."""

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = (
            list(search(shard, block)) if shard.num_rows and block.num_rows else []
        )
        keys = block.select(QUERY_KEY_COLUMNS).take(
            np.repeat(np.arange(len(results)), [len(ids) for ids, _ in results])
        )
        ids, scores = (
            np.concatenate([np.zeros(0, np.int64), *(hits[i] for hits in results)])
            for i in range(2)
        )
        return keys.append_column("id", pa.array(ids)).append_column(
            "score", pa.array(scores.astype(score_type))
        )

    shards = rows.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    blocks = queries.withColumn(
        "block", pmod(xxhash64(*QUERY_KEY_COLUMNS), n_blocks).cast("int")
    )
    tile_keys = ["shard", "block"]
    tiles = (
        shards.select(*tile_keys, "id", "vector")
        .groupBy(*tile_keys)
        .cogroup(blocks.groupBy(*tile_keys))
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, query_hash long, id long, score {score_type}"
    )


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring hits per query with their ``rank``, breaking ties by lowest id."""
    return top_k(hits, QUERY_KEY_COLUMNS, [desc("score"), "id"], k)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest, or padded or truncated to ``width`` if given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
