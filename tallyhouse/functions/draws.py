"""Deterministic random draws derived from a seed and a row key.

``rand(seed)`` depends on partitioning and row order, so a retried task can produce different values.
These draws hash the key instead, so they are stable across repartitioning, retries and reruns.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    date_add,
    lit,
    log,
    make_dt_interval,
    pmod,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from tallyhouse.frames import ColumnOrName, Names, as_column, as_names
from tallyhouse.functions.times import timestamp_ntz_literal

DEFAULT_SEED = 42
_FRACTION_BITS = 52


def row_fingerprint(columns: Sequence[ColumnOrName]) -> Column:
    """Compute a 64-bit row hash. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    values = [as_column(column) for column in columns]
    return xxhash64(*values, *[value.isNull() for value in values])


@dataclass(frozen=True)
class Draws:
    """Random number generator that maps one deterministic draw per key to several distributions.

    Indexing creates a separate stream: ``draws["age"].integer(18, 90)`` is independent of
    ``draws["income"].normal(50, 10)``. Rows with the same key get the same values.
    """

    key: Names
    seed: int = DEFAULT_SEED
    stream: tuple = ()

    def __getitem__(self, name: str | int) -> "Draws":
        return replace(self, stream=(*self.stream, name))

    @property
    def key_columns(self) -> list[str]:
        return as_names(self.key)

    def per(self, *columns: str) -> "Draws":
        """Return the same stream with extra key columns, for rows exploded from a parent row."""
        return replace(self, key=(*self.key_columns, *columns))

    def stream_id(self) -> Column:
        """Return a 64-bit literal that identifies this seed and stream."""
        digest = hashlib.blake2b(
            repr((self.seed, *self.stream)).encode(), digest_size=8
        ).digest()
        return lit(int.from_bytes(digest, "big", signed=True))

    def bits(self) -> Column:
        """Return 64 random bits."""
        return xxhash64(xxhash64(*self.key_columns), self.stream_id())

    def unit(self) -> Column:
        """Sample uniformly from the open interval (0, 1), so the logarithm is always finite."""
        return (
            shiftrightunsigned(self.bits(), 64 - _FRACTION_BITS) + 0.5
        ) * 2.0**-_FRACTION_BITS

    def chance(self, probability: float) -> Column:
        """Return true with the given probability (a Bernoulli trial)."""
        return self.unit() < probability

    def index(self, size: int | Column) -> Column:
        """Sample an integer uniformly from 0 to ``size - 1``."""
        return pmod(self.bits(), lit(size))

    def integer(self, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return self.index(high - low + 1) + low

    def uniform(self, low: float, high: float) -> Column:
        return self.unit() * (high - low) + low

    def normal(self, mean: float = 0.0, deviation: float | Column = 1.0) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(self["radius"].exponential(2.0))
        return radius * cos(self["angle"].unit() * math.tau) * deviation + mean

    def exponential(self, mean: float = 1.0) -> Column:
        """Sample from an exponential distribution. Normalized samples give flat Dirichlet weights."""
        # Spark marks every logarithm as nullable; coalesce avoids null checks in downstream expressions.
        return coalesce(log(self.unit()), lit(0.0)) * -mean

    def pareto(self, shape: float) -> Column:
        """Sample from a Pareto distribution with minimum 1. Used as weights, samples produce a few hot keys."""
        return F.pow(self.unit(), -1 / shape)

    def choice(
        self, values: Sequence, weights: Sequence[float] | None = None
    ) -> Column:
        """Sample from a short list of literals or columns, uniformly or in proportion to ``weights``."""
        if weights is None or len(values) == 1:
            return lit(list(values))[self.index(len(values)).cast("int")]
        sample = self.uniform(0.0, sum(weights))
        thresholds = list(zip(accumulate(weights), values, strict=True))[:-1]
        return coalesce(
            *[when(sample < threshold, value) for threshold, value in thresholds],
            lit(values[-1])
        )

    def day(self, start: date, end: date) -> Column:
        """Sample a date uniformly from ``start`` to ``end``, inclusive."""
        return date_add(lit(start), self.integer(0, (end - start).days).cast("int"))

    def minute(self, start: datetime, end: datetime) -> Column:
        """Sample a ``timestamp_ntz`` uniformly from ``start`` to ``end``, inclusive, in one-minute steps."""
        minutes = self.integer(0, (end - start) // timedelta(minutes=1)).cast("int")
        return timestamp_ntz_literal(start) + make_dt_interval(mins=minutes)
