"""Sampling from pools of values, and generating fake identities from the samples."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from tallyhouse.frames import ColumnOrName, alias_columns, as_column
from tallyhouse.functions.draws import Draws
from tallyhouse.functions.identifiers import (
    fake_email,
    fake_name,
    fake_phone,
    fake_street,
)
from tallyhouse.functions.text import or_unknown, strip_whitespace
from tallyhouse.operators.joins import enrich
from tallyhouse.operators.random_order import assign_random_row_numbers
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Pool:
    """A table of distinct values, with each ``value`` indexed by a ``position`` from 1 to ``size``."""

    entries: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, column: ColumnOrName) -> "Pool":
        """Build a pool from the distinct non-null values of a column of any cardinality."""
        values = materialize(
            df.select(as_column(column).alias("value")).dropna().distinct()
        )
        entries, size = assign_random_row_numbers(
            values, Draws("value")["pool"], "position"
        )
        return cls(entries, size)


def sample_from_pools(
    df: DataFrame, draws: Draws, pools: Mapping[str, Pool]
) -> DataFrame:
    """Add one column per pool, sampled uniformly with replacement; null if the pool is empty."""
    positions = {
        f"{name}_position": draws[name].index(max(pool.size, 1)) + 1
        for name, pool in pools.items()
    }
    lookup_tables = {
        join_key: pool.entries.select(
            col("position").alias(join_key), col("value").alias(name)
        )
        for join_key, (name, pool) in zip(positions, pools.items(), strict=True)
    }
    return enrich(df.withColumns(positions), lookup_tables).select(*df.columns, *pools)


def build_identity_pools(people: DataFrame) -> list[Pool]:
    """Build the pools for ``with_identities`` from trimmed ``first_name``, ``last_name`` and ``city`` values."""
    columns = ("first_name", "last_name", "city")
    builders = {
        column: partial(Pool.of, people, nullif(strip_whitespace(column), lit("")))
        for column in columns
    }
    return list(run_concurrently(people.sparkSession, builders).values())


def with_identities(
    df: DataFrame, draws: Draws, first_names: Pool, last_names: Pool, cities: Pool
) -> DataFrame:
    """Add clearly fake ``full_name``, ``city``, ``street``, ``email`` and ``phone`` columns."""
    pools = {
        "_first": first_names,
        "_last": last_names,
        "_city": cities,
        "_street": last_names,
    }
    sampled_df = sample_from_pools(df, draws, pools)
    identity_columns = {
        "full_name": fake_name(or_unknown("_first"), or_unknown("_last")),
        "city": or_unknown("_city"),
        "street": fake_street(draws["house"], or_unknown("_street")),
        "email": fake_email(draws["email"]),
        "phone": fake_phone(draws["phone"]),
    }
    return sampled_df.select(*df.columns, *alias_columns(identity_columns))
