"""Detect outliers using fixed or computed bounds, and flag, clip or nullify them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    isnan,
    least,
    lit,
    stddev_samp,
    when,
)

from tallyhouse.functions.numbers import as_flag, clip, finite_or_null


@dataclass(frozen=True)
class Bounds:
    """An inclusive range of valid values. ``None`` leaves that side unbounded."""

    low: float | None
    high: float | None

    def is_outside(self, value: Column) -> Column:
        """Return true for out-of-range values and false otherwise, including for null and NaN."""
        is_out_of_range = (value < lit(self.low)) | (value > lit(self.high))
        return coalesce(is_out_of_range & ~isnan(value), lit(False))

    def clip(self, value: Column) -> Column:
        """Clip out-of-range values to the nearest bound."""
        return clip(value, self.low, self.high)

    def blank(self, value: Column) -> Column:
        """Replace NaN and out-of-range values with null."""
        return when(~self.is_outside(value) & ~isnan(value), value)


def deviation_bounds(
    df: DataFrame, columns: Sequence[str], deviations: float
) -> dict[str, Bounds]:
    """Return bounds at ``deviations`` sample standard deviations either side of each column's mean.

    Columns with fewer than two finite values are unbounded.
    """

    def build_bounds_expr(name: str) -> Column:
        value = finite_or_null(name)
        # Clamp the mean so floating-point error can't shift it away from a constant column's value.
        mean = least(greatest(avg(value), F.min(value)), F.max(value))
        margin = stddev_samp(value) * deviations
        return array(mean - margin, mean + margin)

    bounds_row = df.agg(*[build_bounds_expr(name) for name in columns]).first()
    return {name: Bounds(*pair) for name, pair in zip(columns, bounds_row, strict=True)}


def nullify_out_of_range(df: DataFrame, ranges: Mapping[str, Bounds]) -> DataFrame:
    """Replace out-of-range values with null, and count them per row as ``n_out_of_range``."""
    n_violations = sum(
        as_flag(bounds.is_outside(col(name))) for name, bounds in ranges.items()
    )
    nullified_columns = {
        name: bounds.blank(col(name)) for name, bounds in ranges.items()
    }
    return df.withColumn("n_out_of_range", n_violations).withColumns(nullified_columns)
