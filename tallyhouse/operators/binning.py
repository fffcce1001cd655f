"""Monotonic mappings from a continuous column to integers, categories, amounts, flags and durations.

Each mapping needs a few column statistics. These are computed once and inlined in the plan as
literals, so applying it is only a projection. Null, NaN and infinity map to null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, get, lit, when

from tallyhouse.frames import ColumnOrName
from tallyhouse.functions.draws import Draws
from tallyhouse.functions.numbers import (
    as_flag,
    clip,
    finite_or_null,
    round_clip,
    round_scaled,
    safe_ratio,
)
from tallyhouse.operators.quantiles import exact_percentile, exact_percentiles


@dataclass(frozen=True)
class ObservedRange:
    """A column with its finite minimum and maximum, used for equal-width binning."""

    value: Column
    low: float | None
    high: float | None

    def bin(self, n_bins: int) -> Column:
        """Return the zero-based bin index. Bins include their upper edge; a constant column maps to the middle bin."""
        if self.low == self.high:
            return when(self.value.isNotNull(), (n_bins - 1) // 2)
        scaled = (self.value - self.low) / (self.high - self.low) * n_bins
        return (clip(ceil(scaled), 1, n_bins) - 1).cast("int")

    def to_integers(self, first: int, last: int) -> Column:
        """Map values to the integers from ``first`` to ``last`` inclusive, with one bin per integer."""
        return self.bin(last - first + 1) + first

    def to_categories(self, labels: Sequence[str]) -> Column:
        """Map values to ``labels`` in ascending order, with one bin per label."""
        return get(lit(list(labels)), self.bin(len(labels)))

    def to_range(
        self, low: float, high: float, rng: Draws, n_bins: int = 1000, decimals: int = 2
    ) -> dict[str, Column]:
        """Return the columns ``bin``, its evenly spaced ``bin_value``, and the jittered ``mapped_value``.

        The jitter is at most a third of the bin width, so it masks the discretization but preserves bin order.
        """
        n_bins = min(n_bins, int((high - low) * 10**decimals) + 1)
        bin_index = self.bin(n_bins)
        bin_value = round_scaled(
            bin_index * float(high - low) / max(n_bins - 1, 1) + low, decimals
        )
        max_jitter = (high - low) / (3 * n_bins)
        mapped = round_clip(
            bin_value + rng.uniform(-max_jitter, max_jitter), decimals, low, high
        )
        return {"bin": bin_index, "bin_value": bin_value, "mapped_value": mapped}


@dataclass(frozen=True)
class PercentileRule:
    """Flag the values strictly above, or strictly below, a percentile of their column."""

    column: ColumnOrName
    pct: float
    above: bool = True


def compute_ranges(
    df: DataFrame, columns: Sequence[ColumnOrName]
) -> list[ObservedRange]:
    """Compute the finite minimum and maximum of several columns in one scan."""
    values = [finite_or_null(column) for column in columns]
    bounds = df.agg(*[array(F.min(value), F.max(value)) for value in values]).first()
    return [
        ObservedRange(value, *min_max)
        for value, min_max in zip(values, bounds, strict=True)
    ]


def add_percentile_flags(df: DataFrame, rules: dict[str, PercentileRule]) -> DataFrame:
    """Add one 0/1 column per rule. All percentiles are exact and are computed in the same scans."""
    columns = [rule.column for rule in rules.values()]
    pcts = [rule.pct for rule in rules.values()]
    flags = {}
    for (name, rule), stats in zip(
        rules.items(), exact_percentiles([(df, columns)], pcts), strict=True
    ):
        value = finite_or_null(rule.column)
        threshold = lit(stats.percentile(rule.pct))
        flags[name] = as_flag(value > threshold if rule.above else value < threshold)
    return df.withColumns(flags)


def signed_rescale(
    df: DataFrame,
    column: ColumnOrName,
    pct: float = 25,
    min_amount: float = -50_000.0,
    max_amount: float = 100_000.0,
) -> DataFrame:
    """Add ``scaled_amount``, which is 0 at percentile ``pct`` and rounded to cents, and an ``is_negative`` flag.

    Each side of the percentile is scaled separately, so the extremes map to ``min_amount`` and ``max_amount``.
    """
    [stats] = exact_percentiles([(df, [column])], [0, pct, 100])
    minimum, centre, maximum = (
        lit(stats.percentile(p)).cast("double") for p in (0, pct, 100)
    )
    value = finite_or_null(column)
    amount = (
        when(
            value > centre, safe_ratio((value - centre) * max_amount, maximum - centre)
        )
        .when(
            value < centre, safe_ratio((centre - value) * min_amount, centre - minimum)
        )
        .when(value == centre, 0.0)
    )
    scaled = df.withColumn("scaled_amount", round_scaled(amount, 2))
    return scaled.withColumn("is_negative", as_flag(col("scaled_amount") < 0))


def censored_duration(
    df: DataFrame,
    column: ColumnOrName,
    pct: float = 18,
    min_days: int = 30,
    max_days: int = 720,
    horizon: int = 1095,
) -> DataFrame:
    """Add ``is_event`` for values strictly below a percentile, and ``duration_days``.

    Events are binned over their own range into ``min_days`` to ``max_days``; non-events are censored at ``horizon``.
    """
    value = finite_or_null(column)
    is_event = value < lit(exact_percentile(df, column, pct))
    [event_range] = compute_ranges(df.where(is_event), [column])
    days = when(is_event, event_range.to_integers(min_days, max_days)).when(
        ~is_event, horizon
    )
    return df.withColumns({"is_event": as_flag(is_event), "duration_days": days})
