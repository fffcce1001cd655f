"""Exact and approximate percentiles.

Spark's ``percentile`` collects all distinct values of a column in one task. Whole-column percentiles
use histogram-based selection instead: each histogram locates the bin that holds a target rank, and
the next scan refines only that bin. No input rows are shuffled, and four scans resolve a trillion values.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    log2,
    percentile_approx,
    posexplode,
    signum,
    struct,
)

from tallyhouse.frames import (
    ColumnOrName,
    as_column,
    rows_from,
    create_local_df,
    union_all,
)
from tallyhouse.functions.numbers import finite_or_null, is_finite
from tallyhouse.operators.ordering import ordinal_rank

_BINS_PER_DOUBLING = 64
_BINS_PER_RANGE = 4096

TableColumns = Sequence[tuple[DataFrame, Sequence[ColumnOrName]]]


@dataclass(frozen=True)
class OrderStatistics:
    """A column's finite value count and its values at selected 0-based ranks."""

    n_values: int
    at_rank: Mapping[int, float]

    def percentile(self, pct: float) -> float | None:
        """Return the linearly interpolated percentile, or ``None`` if there are no values.

        The ranks on both sides of the percentile must be present in ``at_rank``.
        """
        if not self.n_values:
            return None
        position = _percentile_position(self.n_values, pct)
        lower = self.at_rank[math.floor(position)]
        upper = self.at_rank[math.ceil(position)]
        return min(lower + (upper - lower) * float(position % 1), upper)


class _Range(NamedTuple):
    """An inclusive range of a column's values, with the number of values below it."""

    series: int
    low: float
    high: float
    n_below: int


def order_statistics(
    sources: TableColumns, ranks_fn: Callable[[int], Iterable[int]]
) -> list[OrderStatistics]:
    """Select values by rank from each listed column of each table, sharing scans across columns.

    ``ranks_fn`` maps a column's finite value count to its target ranks. Only histograms are
    collected to the driver, and their size is bounded by the range of doubles.
    """
    values, n_series = _unpivot_finite_values(sources)
    log_bin = floor(log2(F.abs("value")) * _BINS_PER_DOUBLING)
    histograms = _compute_histograms(values, col("series"), [signum("value"), log_bin])
    counts = [
        int(histograms[s]["n"].sum()) if s in histograms else 0 for s in range(n_series)
    ]

    resolved: list[dict[int, float]] = [{} for _ in counts]
    ranks_by_range = {
        _Range(series, -math.inf, math.inf, 0): (
            set(ranks_fn(n_values)) if n_values else set()
        )
        for series, n_values in enumerate(counts)
    }
    while ranks_by_range := _narrow_search_ranges(ranks_by_range, histograms, resolved):
        histograms = _compute_range_histograms(values, list(ranks_by_range))
    return [
        OrderStatistics(n_values, at_rank)
        for n_values, at_rank in zip(counts, resolved, strict=True)
    ]


def exact_percentiles(
    sources: TableColumns, pcts: Sequence[float]
) -> list[OrderStatistics]:
    """Compute the order statistics that ``percentile(pct)`` needs for each listed column of each table."""

    def get_bounding_ranks(n_values: int) -> list[int]:
        return [
            round_fn(_percentile_position(n_values, pct))
            for pct in pcts
            for round_fn in (math.floor, math.ceil)
        ]

    return order_statistics(sources, get_bounding_ranks)


def exact_percentile(df: DataFrame, column: ColumnOrName, pct: float) -> float | None:
    """Return one exact percentile of a column's finite values, or ``None`` if it has none."""
    return exact_percentiles([(df, [column])], [pct])[0].percentile(pct)


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    pcts: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles in one scan, with a relative rank error of at most ``rank_error``.

    Returns ``column_name``, ``pct``, ``n_values`` and ``value``.
    """
    # The sketch uses half of the error budget, which leaves room for rank rounding.
    accuracy = math.ceil(2 / rank_error)
    quantiles = [pct / 100 for pct in pcts]
    sketches = df.agg(
        *[
            struct(
                count(finite_or_null(name)).alias("n"),
                percentile_approx(finite_or_null(name), quantiles, accuracy).alias(
                    "values"
                ),
            ).alias(name)
            for name in columns
        ]
    )
    return sketches.select(
        rows_from(
            {
                "column_name": name,
                "pct": pct,
                "n_values": col(name)["n"],
                "value": col(name)["values"][i],
            }
            for name in columns
            for i, pct in enumerate(pcts)
        )
    )


def group_medians(
    df: DataFrame, by: Sequence[str], column: str, row_key: str
) -> DataFrame:
    """Return ``n_values`` and the exact ``median`` of each group's finite values, omitting groups with none.

    ``row_key`` is a unique tiebreaker, so even a large group of equal values can be split.
    """
    values = df.select(*by, row_key, finite_or_null(column).alias("_value")).dropna(
        subset="_value"
    )
    ranked_df = ordinal_rank(values, by, ["_value", row_key], "_rank")
    middle_rows = ranked_df.where(F.abs(2 * col("_rank") - col("_rank_total") - 1) <= 1)
    return middle_rows.groupBy(*by).agg(
        F.max("_rank_total").alias("n_values"),
        (F.min("_value") / 2 + F.max("_value") / 2).alias("median"),
    )


def _percentile_position(n_values: int, pct: float) -> Fraction:
    return (n_values - 1) * Fraction(str(pct)) / 100


def _unpivot_finite_values(sources: TableColumns) -> tuple[DataFrame, int]:
    """Unpivot all columns' finite values to ``series`` and ``value``. Also returns the number of series."""
    dfs, n_series = [], 0
    for df, columns in sources:
        value_array = array(*[as_column(column).cast("double") for column in columns])
        unpivoted = df.select(posexplode(value_array).alias("series", "value"))
        dfs.append(unpivoted.withColumn("series", col("series") + n_series))
        n_series += len(columns)
    return union_all(dfs).where(is_finite("value")), n_series


def _compute_histograms(
    values: DataFrame, search_id: Column, bin_keys: Sequence[Column]
) -> dict[int, pd.DataFrame]:
    """Return the count, min and max of each non-empty bin, in ascending order, keyed by search ID."""
    bins = values.groupBy(search_id.alias("search"), *bin_keys).agg(
        count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    bins_pdf = bins.select("search", "n", "low", "high").toArrow().to_pandas()
    return dict(iter(bins_pdf.sort_values("low").groupby("search")))


def _compute_range_histograms(
    values: DataFrame, ranges: Sequence[_Range]
) -> dict[int, pd.DataFrame]:
    rows = [
        (search_id, interval.series, interval.low, interval.high)
        for search_id, interval in enumerate(ranges)
    ]
    bounds = create_local_df(
        values.sparkSession, rows, "search INT, series INT, low DOUBLE, high DOUBLE"
    )
    value = col("value")
    low = col("low")
    high = col("high")
    in_range_df = values.join(broadcast(bounds), "series").where(
        value.between(low, high)
    )
    return _compute_histograms(
        in_range_df,
        col("search"),
        [floor((value - low) / (high - low) * _BINS_PER_RANGE)],
    )


def _narrow_search_ranges(
    ranks_by_range: Mapping[_Range, set[int]],
    histograms: Mapping[int, pd.DataFrame],
    resolved: Sequence[dict[int, float]],
) -> dict[_Range, set[int]]:
    """Store the ranks that the histograms determine in ``resolved``, and return narrower ranges for the rest."""
    remaining: dict[_Range, set[int]] = {}
    for search_id, (search_range, ranks) in enumerate(ranks_by_range.items()):
        if not ranks:
            continue
        bins = histograms[search_id]
        cumulative_counts = search_range.n_below + bins["n"].to_numpy().cumsum()
        for rank in ranks:
            bin_idx = int(np.searchsorted(cumulative_counts, rank, side="right"))
            low = float(bins["low"].iat[bin_idx])
            high = float(bins["high"].iat[bin_idx])
            first_rank = int(cumulative_counts[bin_idx] - bins["n"].iat[bin_idx])
            if low == high or rank == first_rank:
                resolved[search_range.series][rank] = low
            elif rank == cumulative_counts[bin_idx] - 1:
                resolved[search_range.series][rank] = high
            else:
                remaining.setdefault(
                    _Range(search_range.series, low, high, first_rank), set()
                ).add(rank)
    return remaining
