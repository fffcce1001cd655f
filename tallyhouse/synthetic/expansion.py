"""Deriving child rows from parent rows: tiers, monthly panels, optional children and schedules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, posexplode, sequence, when

from tallyhouse.frames import ColumnOrName, as_column, rows_from
from tallyhouse.functions.draws import Draws
from tallyhouse.functions.numbers import (
    as_flag,
    clip,
    finite_or_null,
    finite_or_default,
    round_clip,
)
from tallyhouse.functions.times import day_in_later_month
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.quantiles import exact_percentile
from tallyhouse.synthetic.pools import Pool


@dataclass(frozen=True)
class Noise:
    """Multiplicative or additive Gaussian noise, with bounds for the result."""

    mean: float
    deviation: float | Column
    additive: bool = False
    low: float | None = 0.0
    high: float | None = None
    decimals: int = 2

    def apply(self, column: ColumnOrName, draws: Draws) -> Column:
        """Apply the noise to a column, then round and clip it. Null, NaN and infinity become null."""
        value = finite_or_null(column)
        noise = draws.normal(self.mean, self.deviation)
        return round_clip(
            value + noise if self.additive else value * noise,
            self.decimals,
            self.low,
            self.high,
        )


def expand_tiers(
    parents: DataFrame, count: ColumnOrName, tiers: Sequence[str], output_column: str
) -> DataFrame:
    """Explode each parent into one row for each of its first ``count`` tiers, numbered by ``tier_no``."""
    n_tiers = clip(finite_or_default(count, 0.0), 0, len(tiers)).cast("int")
    children = parents.select(
        "*",
        posexplode(F.slice(lit(list(tiers)), 1, n_tiers)).alias(
            "tier_no", output_column
        ),
    )
    return children.withColumn("tier_no", col("tier_no") + 1)


def expand_periods(
    snapshots: DataFrame,
    draws: Draws,
    period_column: str,
    stddevs: Mapping[str, float],
    columns: Sequence[str],
) -> DataFrame:
    """Generate one row per snapshot and period, scaling ``columns`` by noise with that period's ``noise_sd``."""
    panel = snapshots.select(
        "*",
        rows_from(
            {period_column: name, "noise_sd": sd} for name, sd in stddevs.items()
        ),
    )
    noise = Noise(1.0, col("noise_sd"))
    return panel.withColumns(
        {name: noise.apply(name, draws.per(period_column)[name]) for name in columns}
    )


def expand_optional_children(
    parents: DataFrame,
    draws: Draws,
    filter_column: str,
    pct: float,
    second_rate: float,
    second_noise: Mapping[str, Noise],
) -> DataFrame:
    """Generate one or two children for each parent strictly above the ``pct`` percentile of ``filter_column``.

    Child 1 copies its parent; child 2 is added with probability ``second_rate`` and perturbed by ``second_noise``.
    """
    eligible_df = parents.where(
        finite_or_null(filter_column)
        > lit(exact_percentile(parents, filter_column, pct))
    )
    n_children = as_flag(draws["second"].chance(second_rate)) + 1
    children = eligible_df.withColumn("child_no", explode(sequence(lit(1), n_children)))
    values = {
        name: when(col("child_no") == 1, finite_or_null(name)).otherwise(
            noise.apply(name, draws[name])
        )
        for name, noise in second_noise.items()
    }
    return children.withColumns(values)


def expand_monthly_installments(
    loans: DataFrame, months: ColumnOrName, start: str, due_day: int = 15
) -> DataFrame:
    """Generate one row per loan and ``month_number`` up to ``months``, with a ``payment_due_date`` after ``start``."""
    n_months = as_column(months)
    schedule = loans.withColumn(
        "month_number", explode(when(n_months > 0, sequence(lit(1), n_months)))
    )
    return schedule.withColumn(
        "payment_due_date", day_in_later_month(start, "month_number", due_day)
    )


def allocate_quota_slots(
    categories: DataFrame, column: str, n_rows: int, flagged_fraction: Fraction
) -> DataFrame:
    """Allocate ``n_rows`` evenly across the distinct categories, with ``slot`` numbered from 1 in each.

    ``is_flagged`` is set on the last slots of each category. Every category gets at least one slot and
    one flag. Rows come from a distributed range, so no task has to emit a whole category.
    """
    pool = Pool.of(categories, column)
    slots_per_category = max(n_rows // max(pool.size, 1), 1)
    n_flagged = max(int(slots_per_category * flagged_fraction), 1)
    row_id = col("id")
    slots = categories.sparkSession.range(slots_per_category * pool.size).select(
        (row_id % pool.size + 1).alias("position"),
        (floor(row_id / pool.size) + 1).alias("slot"),
    )
    is_flagged = (col("slot") > slots_per_category - n_flagged).alias("is_flagged")
    return lookup(slots, pool.entries, "position", "inner").select(
        col("value").alias(column), "slot", is_flagged
    )
