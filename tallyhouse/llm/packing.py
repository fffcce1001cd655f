"""Bin-pack pieces into training sequences using Best-Two-Fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is planned from the corpus's length
histogram, whose size is bounded by the sequence capacity. Pieces are then ranked within each
length and joined to their placements in the plan. The result matches a single pass over the
whole corpus, regardless of partitioning.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.frames import create_local_df
from tallyhouse.llm.rows import named, materialize_with_row_ids, unwrap_rows, wrap_rows
from tallyhouse.operators.ordering import ordinal_rank
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_HOT_KEY_PIECES = 400
# Sharded pieces are sorted in partitions of about 64 MB of token ids. The cap limits the shard boundary broadcast.
_TOKENS_PER_PARTITION = 16 << 20
_MAX_SIZED_PARTITIONS = 1024
_SHARDS_PER_PARTITION = 8
_PLACEMENT_SCHEMA = """
    planned_length long, first_rank long, n_pieces long, per_sequence long, first_sequence long, first_offset long
"""


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    id_column: str = "doc_id",
    seed: int = 0,
    sharded: bool = False,
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` that start at 0 and leave no gaps.

    Pieces of equal length are assigned in the order of a seeded hash of their id. Every row is placed,
    including duplicates and rows with a null id. A null length counts as 0, and such pieces go at the
    start of sequence 0. Output columns overwrite input columns of the same name. A length that is negative
    or above ``capacity`` raises ``ValueError``; see ``llm.pieces.split_into_pieces``. Empty input produces
    empty output.

    If ``sharded`` is set, also add ``shard``, a range of consecutive sequences, and partition by it.
    Token ids then reach ``assemble_sequences`` in a single shuffle.
    """
    length = coalesce(col("length").cast("long"), lit(0))
    id_hash = xxhash64(lit(seed), named(id_column))
    rows = materialize_with_row_ids(
        wrap_rows(pieces, length=length, draw=id_hash), "number"
    )
    if not rows.where(~col("length").between(0, capacity)).isEmpty():
        raise ValueError(f"Every piece's length must be between 0 and {capacity}")
    plan = list(best_two_fit(dict(rows.groupBy("length").count().collect()), capacity))
    # Safe to broadcast: each pattern exhausts a length or leaves too few pieces of it to repeat, so
    # the number of patterns is bounded by the capacity rather than the corpus size.
    placements = broadcast(
        create_local_df(pieces.sparkSession, _iter_placements(plan), _PLACEMENT_SCHEMA)
    )

    ranked = ordinal_rank(rows, ["length"], ["draw", "number"], "rank", _HOT_KEY_PIECES)
    piece_index = col("rank") - col("first_rank")
    join_condition = (col("length") == col("planned_length")) & piece_index.between(
        0, col("n_pieces") - 1
    )
    output_cols = {
        "sequence_id": col("first_sequence")
        + call_function("div", piece_index, col("per_sequence")),
        "offset": col("first_offset")
        + piece_index % col("per_sequence") * col("length"),
    }
    output_cols = {name: _or_zero(column) for name, column in output_cols.items()}
    if sharded:
        placed = ranked.join(placements, join_condition, "left").withColumns(
            output_cols
        )
        ranked = _rank_within_shards(
            rows, placed, sum(repeats for _, repeats in plan), capacity
        )
        output_cols["shard"] = col("shard")
    return unwrap_rows(ranked.join(placements, join_condition, "left"), output_cols)


def assemble_sequences(packed: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the start ``offsets`` of its pieces.

    ``group_cols`` lists extra columns to keep, which must be constant within a sequence. No shuffle is
    needed if the input is already partitioned by them.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = (
        packed.where(col("length") > 0)
        .groupBy(*group_cols, "sequence_id")
        .agg(sorted_pieces.alias("parts"))
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.offset").alias("offsets"),
        *group_cols,
    )


def _rank_within_shards(
    rows: DataFrame, placed: DataFrame, n_sequences: int, capacity: int
) -> DataFrame:
    """Partition rows by ``shard`` and reproduce their ``rank`` in ``placed``, reading only its key columns.

    For a given length, rank increases with sequence id. Each shard therefore holds one contiguous range
    per length, and the range boundaries determine every row's shard.
    """
    n_partitions_by_size = min(
        n_sequences * capacity // _TOKENS_PER_PARTITION, _MAX_SIZED_PARTITIONS
    )
    n_partitions = max(n_partitions_by_size, get_shuffle_partitions(rows.sparkSession))
    sort_key = struct("draw", "number")
    sequences_per_shard = n_sequences // (n_partitions * _SHARDS_PER_PARTITION) + 1
    shard = call_function("div", col("sequence_id"), lit(sequences_per_shard))
    boundaries = placed.groupBy(
        col("length").alias("run_length"), shard.alias("shard")
    ).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        (F.min("rank") - 1).alias("n_before"),
    )
    join_condition = (col("length") == col("run_length")) & sort_key.between(
        col("first"), col("last")
    )
    sharded_rows = rows.join(broadcast(materialize(boundaries)), join_condition).drop(
        "run_length", "first", "last"
    )
    local_rank = row_number().over(
        Window.partitionBy("shard", "length").orderBy("draw", "number")
    )
    return sharded_rows.repartition(n_partitions, "shard").withColumn(
        "rank", col("n_before") + local_rank
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern, as piece counts by length, with the number of sequences that use it.

    A sequence is filled greedily, longest piece first. If it holds multiple pieces, the shortest is
    replaced by the two unpacked pieces that best fill the resulting gap, provided they improve the fit.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    unpacked[0] = 0
    while unpacked.any():
        remaining = unpacked.copy()
        pattern = _fill_greedily(remaining)
        shortest = min(pattern)
        gap = capacity - sum(length * n for length, n in pattern.items())
        if (
            gap
            and pattern.total() > 1
            and (pair := _best_pair(remaining, shortest, gap + shortest))
        ):
            np.subtract.at(remaining, pair, 1)
            pattern = pattern + Counter(pair) - Counter([shortest])
        # The same pattern would be chosen again as long as enough pieces of each of its lengths remain.
        repeats = 1 + min(int(remaining[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            unpacked[length] -= n * repeats
        yield pattern, repeats


def _fill_greedily(unpacked: np.ndarray) -> Counter:
    pattern, gap = Counter(), len(unpacked) - 1
    while len(candidate_lengths := np.flatnonzero(unpacked[: gap + 1])):
        length = int(candidate_lengths[-1])
        pattern[length] = min(int(unpacked[length]), gap // length)
        unpacked[length] -= pattern[length]
        gap -= length * pattern[length]
    return pattern


def _best_pair(unpacked: np.ndarray, lower_bound: int, upper_bound: int) -> list[int]:
    """Return the two lengths with the largest sum in ``(lower_bound, upper_bound]``, or an empty list.

    Ties go to the most balanced pair, which saves short pieces for later.
    """
    lengths = np.flatnonzero(unpacked[:upper_bound])
    candidates = np.repeat(lengths, np.minimum(unpacked[lengths], 2))
    partner_indices = (
        np.searchsorted(candidates, upper_bound - candidates, side="right") - 1
    )
    sums = np.where(
        partner_indices > np.arange(len(candidates)),
        candidates + candidates[partner_indices],
        0,
    )
    if sums.max(initial=0) <= lower_bound:
        return []
    shorter_index = np.flatnonzero(sums == sums.max())[-1]
    return [
        int(candidates[shorter_index]),
        int(candidates[partner_indices[shorter_index]]),
    ]


def _iter_placements(plan: Iterable[tuple[Counter, int]]) -> Iterator[tuple]:
    """Yield the assigned rank range and starting position for each length in each pattern."""
    n_placed, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, n_placed[length] + 1, n * repeats, n, sequence_id, offset
            n_placed[length] += n * repeats
            offset += n * length
        sequence_id += repeats


def _or_zero(column: Column) -> Column:
    return coalesce(column, lit(0))
