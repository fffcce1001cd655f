"""Shuffle a corpus into shards of near-equal byte size using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by text hash. Each pass computes the exact cumulative bytes below a set of candidate
split keys (probes) across all partitions, then adds finer probes wherever no candidate is close
enough to its target. The passes read only keys and sizes; the documents themselves are shuffled once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    xxhash64,
)

from tallyhouse.llm.arrays import constant_array, count_at_most
from tallyhouse.llm.rows import named, materialize_with_row_ids, unwrap_rows, wrap_rows
from tallyhouse.operators.skew import repartition_round_robin
from tallyhouse.session import get_skew_threshold, get_shuffle_partitions
from tallyhouse.sources.outputs import new_run
from tallyhouse.sources.scratch import materialize, releases_scratch

_HASH_DIGITS = 16
_FIRST_PROBES = 1024
_PROBES_PER_BIN = 16


@dataclass(frozen=True)
class Sharding:
    """Shard count and balancing options.

    Each boundary falls within ``tolerance`` (a fraction of the shard size in bytes) of its target, or as
    close as possible without splitting a document or a group of identical texts. A group therefore stays
    in one shard, even if that makes it oversized. Set ``split_groups`` to allow boundaries within a group.
    """

    n_shards: int
    tolerance: float = 0.001
    split_groups: bool = False
    seed: int = 0

    def __post_init__(self):
        if self.n_shards < 1:
            raise ValueError("There must be at least one shard")


@releases_scratch
def shard_by_bytes(
    docs: DataFrame,
    sharding: Sharding,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot`` (a contiguous zero-based index in the shard).

    The size is the text's UTF-8 byte length plus 1, so null and empty texts have size 1. Identical texts
    are adjacent and ordered by a hash of their id, which may be null. Duplicate rows each get a slot, and
    texts are never split. If there are fewer distinct texts than shards, some shards are empty. Empty
    input produces empty output. Existing columns with these names are overwritten.
    """
    text = named(text_column)
    seed = lit(sharding.seed)
    size = coalesce(octet_length(text), lit(0)).cast("long") + 1
    rows = wrap_rows(
        docs,
        size=size,
        key=concat(_hex_hash(seed, text), _hex_hash(seed, named(id_column))),
    )
    histogram = _KeyHistogram(rows, sharding)
    if histogram.has_heavy_repeats:
        rows = materialize_with_row_ids(rows, "number").withColumn(
            "key", concat("key", _hex_hash(col("number")))
        )
        histogram = _KeyHistogram(rows, sharding)
    return unwrap_rows(
        histogram.exchange(rows), {"size": "size", "shard": "shard", "slot": "slot"}
    )


def write_shards(sharded: DataFrame, output_dir: str) -> str:
    """Write a new run as Parquet partitioned by ``shard``, each file sorted by ``slot``, and return its path."""
    with new_run(sharded.sparkSession, output_dir) as run_dir:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(run_dir)
    return run_dir


class _HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probes."""

    first: str
    last: str
    size: int
    n_rows: int
    longest: int


class _KeyHistogram:
    """A histogram of sort keys, refined until it determines the shard and task boundaries.

    The bin count is a small multiple of the shard and shuffle partition counts, regardless of table size.
    """

    def __init__(self, rows: DataFrame, sharding: Sharding):
        self._keys = materialize(rows.select("key", "size"))
        self._n_tasks = get_shuffle_partitions(rows.sparkSession)
        n_probes = max(_FIRST_PROBES, _PROBES_PER_BIN * sharding.n_shards)
        self._count(_probes_between("0" * _HASH_DIGITS, "f" * _HASH_DIGITS, n_probes))

        total_bytes = self._bytes_below[-1]
        max_row_bytes = max((bin_.longest for bin_ in self._cells), default=0)
        shard_bytes = total_bytes / sharding.n_shards
        targets = [n * shard_bytes for n in range(1, sharding.n_shards) if total_bytes]
        tolerance = sharding.tolerance * shard_bytes
        self._refine(
            lambda: self._off_target(targets, tolerance, sharding.split_groups)
        )
        if not sharding.split_groups:
            targets = self._around_heavy_groups(targets)
            self._refine(
                lambda: self._off_target(targets, tolerance, sharding.split_groups)
            )
        boundaries = [0, *(self._nearest_border(target) for target in targets)]

        # A shard is too large for one task, so each bin must also fit the per-task byte budget.
        task_bytes = max(total_bytes / self._n_tasks, 2 * max_row_bytes)
        self._refine(lambda: (bin_ for bin_ in self._cells if bin_.size > task_bytes))
        self._first_cells = [
            bisect_left(self._bytes_below, boundary) for boundary in boundaries
        ]
        row_limit = get_skew_threshold(rows.sparkSession)
        byte_limit = (
            max(tolerance, max_row_bytes) if sharding.split_groups else task_bytes
        )
        self.has_heavy_repeats = any(
            bin_.first == bin_.last
            and (bin_.size > byte_limit or bin_.n_rows > row_limit)
            for bin_ in self._cells
        )

    def exchange(self, rows: DataFrame) -> DataFrame:
        """Shuffle bins to tasks in key order and assign shards and slots using exact cumulative row counts."""
        row_offsets = [0, *accumulate(bin_.n_rows for bin_ in self._cells)]
        shards = [
            bisect_right(self._first_cells, n) - 1 for n in range(len(self._cells))
        ]
        first_slots = [
            row_offsets[n] - row_offsets[self._first_cells[shard]]
            for n, shard in enumerate(shards)
        ]
        tasks = [
            byte_offset * self._n_tasks // self._bytes_below[-1]
            for byte_offset in self._bytes_below[:-1]
        ]

        bin_id = col("cell")
        binned = rows.withColumn(
            "cell", count_at_most([bin_.first for bin_ in self._cells[1:]], col("key"))
        )
        binned = repartition_round_robin(
            binned.withColumn("task", get(constant_array(tasks, "int"), bin_id)),
            "task",
            self._n_tasks,
        )
        row_number = F.row_number().over(
            Window.partitionBy("task", "cell").orderBy("key")
        )
        slot = get(constant_array(first_slots, "long"), bin_id) + row_number - 1
        return binned.withColumns(
            {"shard": get(constant_array(shards, "int"), bin_id), "slot": slot}
        )

    def _count(self, probes: Iterable[str]) -> None:
        grouped = self._keys.groupBy(
            count_at_most(sorted(probes), col("key")).alias("cell")
        )
        bin_stats = grouped.agg(
            F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size")
        ).drop("cell")
        self._cells = sorted(map(_HistogramBin._make, bin_stats.collect()))
        self._bytes_below = [0, *accumulate(bin_.size for bin_ in self._cells)]

    def _refine(self, get_bins_to_split: Callable[[], Iterable[_HistogramBin]]) -> None:
        while new_probes := {
            key
            for bin_ in get_bins_to_split()
            for key in _probes_between(bin_.first, bin_.last)
        }:
            self._count(new_probes | {bin_.first for bin_ in self._cells})

    def _off_target(
        self, targets: Iterable[float], tolerance: float, split_groups: bool
    ) -> Iterator[_HistogramBin]:
        for target in targets:
            bin_ = self._cells[bisect_right(self._bytes_below, target) - 1]
            is_unsplittable = (
                bin_.first[:_HASH_DIGITS] == bin_.last[:_HASH_DIGITS]
                and not split_groups
            )
            if (
                abs(self._nearest_border(target) - target) > tolerance
                and not is_unsplittable
            ):
                yield bin_

    def _around_heavy_groups(self, targets: list[float]) -> list[float]:
        """Recompute targets to give each oversized group its own shard and balance the remaining ranges.

        The initial targets would leave an empty shard for each additional target inside such a group.
        """
        n_shards = len(targets) + 1
        total_bytes = self._bytes_below[-1]
        oversized = {
            span
            for span in pairwise(self._bytes_below)
            if span[1] - span[0] > total_bytes / n_shards
        }
        boundaries = sorted(
            {0, total_bytes, *(boundary for span in oversized for boundary in span)}
        )
        if not oversized or len(boundaries) - 1 > n_shards:
            return targets
        quotas = dict.fromkeys(pairwise(boundaries), 1)
        while sum(quotas.values()) < n_shards and (
            splittable := [span for span in quotas if span not in oversized]
        ):
            quotas[
                max(splittable, key=lambda span: (span[1] - span[0]) / quotas[span])
            ] += 1
        return [
            start + (end - start) * n / quota
            for (start, end), quota in quotas.items()
            for n in range(quota)
        ][1:]

    def _nearest_border(self, target: float) -> int:
        index = bisect_right(self._bytes_below, target)
        return min(
            self._bytes_below[index - 1 : index + 1],
            key=lambda boundary: abs(boundary - target),
        )


def _hex_hash(*values: Column) -> Column:
    return lpad(lower(F.hex(xxhash64(*values))), _HASH_DIGITS, "0")


def _probes_between(
    min_key: str, max_key: str, count: int = _PROBES_PER_BIN
) -> set[str]:
    """Return evenly spaced keys in the range ``(min_key, max_key]``."""
    low = int(min_key, 16)
    span = int(max_key, 16) - int(min_key, 16)
    return {
        f"{low + span * n // count + 1:0{len(min_key)}x}"
        for n in range(1, count)
        if span
    }
