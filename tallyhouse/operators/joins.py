"""Fact-to-dimension joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tallyhouse.frames import Names, as_names, fits_broadcast
from tallyhouse.operators.skew import group_hash, hot_shares
from tallyhouse.session import get_max_slices

_SALT = "_salt"
_SALTS_PER_SLICE = 4
_REPEATS_PER_BLOCK = 65_536


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Names,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join facts to a dimension: ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise both sides
    are shuffled and hot keys are salted, with their dimension rows replicated for each salt.
    Adaptive query execution can't handle this skew, because it doesn't split a join whose
    dimension was just aggregated by the join key. ``keys_like`` is an optional table that has the
    same hot keys as ``facts`` and is cheaper to sample.
    """
    join_keys = as_names(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), join_keys, how)
    hot_key_shares = hot_shares(facts if keys_like is None else keys_like, join_keys)
    if not hot_key_shares:
        return facts.join(dimension, join_keys, how)

    key_hash = group_hash(
        [col(key).try_cast(facts.schema[key].dataType) for key in join_keys]
    )
    n_salts = _salt_count(key_hash, hot_key_shares, get_max_slices(facts.sparkSession))
    # Salting by partition ID also distributes identical rows, and is stable across task retries.
    salted_facts = facts.withColumn(_SALT, spark_partition_id() % n_salts)
    replicated_dimension = dimension.withColumn(
        _SALT, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*join_keys, _SALT], how).drop(_SALT)


def enrich(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join one dimension per foreign key. Unmatched facts get null dimension columns."""
    sample_source = facts if keys_like is None else keys_like
    for key, dimension in dimensions.items():
        facts = lookup(facts, dimension, key, keys_like=sample_source)
    return facts


def distinct_parent_keys(
    parent: DataFrame, key: str, alias: str | None = None
) -> DataFrame:
    """Return a parent table's distinct keys, optionally aliased to the child's foreign key name."""
    return parent.select(col(key).alias(alias or key)).distinct()


def drop_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose key exists in the parent table."""
    return lookup(child, distinct_parent_keys(parent, key), key, "left_semi")


def find_orphans(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the child rows with at least one foreign key missing from its parent table.

    ``parents`` maps each foreign key column to its parent table. An added ``unknown_<key>`` column
    flags whether that key is unmatched.
    """
    flag_columns = {key: f"unknown_{key}" for key in parents}
    parent_keys = {
        key: distinct_parent_keys(parent, key).withColumn(flag_columns[key], lit(False))
        for key, parent in parents.items()
    }
    flagged_df = enrich(child, parent_keys).fillna(True, list(flag_columns.values()))
    return flagged_df.where(array_contains(array(*flag_columns.values()), True)).select(
        *child.columns, *flag_columns.values()
    )


def repeat_rows(df: DataFrame, n_repeats: Column) -> DataFrame:
    """Emit each row ``n_repeats`` times, like the fan-out of a join to duplicate dimension rows.

    Rows are exploded in blocks, so a large count doesn't build one huge array.
    """
    block_starts = when(
        n_repeats > 0, sequence(lit(0), n_repeats - 1, lit(_REPEATS_PER_BLOCK))
    )
    block_size = least(n_repeats - col("_start"), lit(_REPEATS_PER_BLOCK)).cast("int")
    blocks = df.withColumn("_start", explode(block_starts))
    return blocks.withColumn(
        "_repeat", explode(array_repeat(lit(0), block_size))
    ).select(*df.columns)


def _salt_count(key_hash: Column, hot: Mapping[int, float], n_slices: int) -> Column:
    """Return the number of salts per key: proportional to a hot key's share of rows, otherwise 1.

    Proportional counts limit the total replication. Rounding them up to powers of two keeps the
    expression short regardless of the number of hot keys.
    """
    hashes_by_count = defaultdict(list)
    for hot_key_hash, share in hot.items():
        hashes_by_count[
            2 ** math.ceil(math.log2(share * n_slices * _SALTS_PER_SLICE))
        ].append(hot_key_hash)
    return coalesce(
        *[
            when(key_hash.isin(hashes), count)
            for count, hashes in hashes_by_count.items()
        ],
        lit(1),
    )
