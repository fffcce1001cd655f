"""Sharded vector search that builds each index once and streams any number of queries through it.

A task receives a shard's rows followed by its queries, and keeps only the index and one query block in
memory. Shards are replicated only when there are too few to saturate the cluster. A shard's queries
are then hash-partitioned across its replicas, which are identified by the ``lane`` column.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from tallyhouse.llm.vectors import QUERY_KEY_COLUMNS
from tallyhouse.operators.skew import repartition_round_robin

# Maps a block of queries to each query's matching ids and integer scores within a shard.
Index = Callable[[pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def search_shards_streaming(
    corpus: DataFrame,
    queries: DataFrame,
    build_index: Callable[[pa.Table], Index],
    n_replicas: int,
    block_rows: int,
) -> DataFrame:
    """Search each query's ``shard`` and return the hits as ``QUERY_KEY_COLUMNS``, ``id`` and ``score``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, indexed_replica = None, None
        for (replica, is_query), section_batches in groupby(
            _split_batches_by_section(batches), _section_key
        ):
            if not is_query:
                index = build_index(pa.Table.from_batches(section_batches))
                indexed_replica = replica
            elif replica == indexed_replica:
                for block in _rebatch(section_batches, block_rows):
                    yield from _search_block(block, index).to_batches()

    first_replica = col("shard") * n_replicas
    replicas = corpus.select(
        "id",
        "vector",
        explode(sequence(first_replica, first_replica + n_replicas - 1)).alias("lane"),
    )
    routed_queries = queries.withColumn(
        "lane", first_replica + pmod(F.hash(*QUERY_KEY_COLUMNS), lit(n_replicas))
    ).drop("shard")
    combined = replicas.unionByName(
        routed_queries, allowMissingColumns=True
    ).withColumn("is_query", col("id").isNull())
    sorted_rows = repartition_round_robin(combined, "lane").sortWithinPartitions(
        "lane", "is_query"
    )
    return sorted_rows.mapInArrow(
        search_partition, "query_id long, query_hash long, id long, score long"
    )


def _split_batches_by_section(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the ``(lane, is_query)`` key changes."""
    for batch in batches:
        section_ids = batch["lane"].to_numpy() * np.int64(2) + batch[
            "is_query"
        ].to_numpy(zero_copy_only=False)
        boundaries = np.flatnonzero(np.diff(section_ids, prepend=-1, append=-1))
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def _section_key(run: pa.RecordBatch) -> tuple[int, bool]:
    return run["lane"][0].as_py(), run["is_query"][0].as_py()


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Yield blocks of ``n_rows`` rows, regardless of the session's Arrow batch size. The last may be smaller."""
    pending = []
    for input_batch in batches:
        buffered = pa.Table.from_batches([*pending, input_batch])
        remainder_start = len(buffered) - len(buffered) % n_rows
        yield from (
            buffered.slice(start, n_rows) for start in range(0, remainder_start, n_rows)
        )
        pending = [
            batch
            for batch in buffered.slice(remainder_start).to_batches()
            if len(batch)
        ]
    if pending:
        yield pa.Table.from_batches(pending)


def _search_block(block: pa.Table, index: Index) -> pa.Table:
    ids, scores = zip(*index(block), strict=True)
    query_keys = block.select(QUERY_KEY_COLUMNS).take(
        np.repeat(np.arange(len(block)), [len(hit_ids) for hit_ids in ids])
    )
    return query_keys.append_column("id", [np.concatenate(ids)]).append_column(
        "score", [np.concatenate(scores)]
    )
