"""Checksums of each group's sorted members, for groups of any size."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, floor, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.ordering import ordinal_rank

_MEMBERS_PER_RUN = 256
_GROUPS_PER_BATCH = 8192


def member_digests(
    df: DataFrame, group_column: str, member_column: str, output_column: str
) -> DataFrame:
    """Return the SHA-256 hex digest of each group's distinct, non-null members, sorted ascending and comma-joined.

    Sorting and serializing a large group is distributed across tasks. Only the hash can't be parallelized,
    so the group's sorted runs are streamed into it in order.
    """
    ranked = ordinal_rank(
        df.select(group_column, member_column),
        [group_column],
        [member_column],
        "_rank",
        hot_rows=_MEMBERS_PER_RUN,
    )
    serialized = array_join(
        sort_array(collect_list(member_column)).cast("array<string>"), ","
    )
    runs = ranked.groupBy(
        group_column, floor((col("_rank") - 1) / _MEMBERS_PER_RUN).alias("_run")
    ).agg(serialized.alias(output_column))
    sorted_runs = (
        runs.repartition(group_column)
        .sortWithinPartitions(group_column, "_run")
        .drop("_run")
    )
    schema = to_arrow_schema(sorted_runs.schema)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(group_column),
        )
        digests = (
            {
                group_column: key,
                output_column: _hash_runs(row[output_column] for row in rows),
            }
            for key, rows in groups
        )
        while digest_batch := list(islice(digests, _GROUPS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, schema)

    return sorted_runs.mapInArrow(hash_groups, sorted_runs.schema)


def _hash_runs(runs: Iterator[str]) -> str:
    checksum = sha256(next(runs).encode())
    for run in runs:
        checksum.update(f",{run}".encode())
    return checksum.hexdigest()
