"""Numeric expressions that handle null, NaN and infinity consistently without failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, rint, try_divide, when

from tallyhouse.frames import ColumnOrName, as_column

DECIMAL_NUMBER = r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"


def is_finite(column: ColumnOrName) -> Column:
    """Check whether a value is finite. NaN returns false because Spark orders it above infinity.

    Unlike a check on the absolute value, two comparisons can be pushed down to a Parquet scan, and
    they make Spark evaluate an expensive operand only once.
    """
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(column)
    return when(is_finite(value), value)


def finite_or_default(column: ColumnOrName, default: float) -> Column:
    """Replace null, NaN and infinite values with ``default``."""
    return finite_or_null(column).otherwise(default)


def parse_decimal(column: ColumnOrName) -> Column:
    """Parse a finite decimal string as a double, allowing surrounding spaces. Return null if invalid.

    This is stricter than a cast, which also accepts ``inf``, ``0x1p3`` and ``1d``. Adding zero
    normalizes ``-0.0`` to ``0.0``.
    """
    text = as_column(column)
    value = text.try_cast("double")
    return when(is_finite(value) & text.rlike(DECIMAL_NUMBER), value + 0.0)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if it is undefined."""
    return coalesce(safe_ratio(numerator, denominator), lit(0.0))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(column), lit(0))


def clip(
    column: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clip a value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = clipped = as_column(column)
    if low is not None:
        clipped = greatest(clipped, lit(low))
    if high is not None:
        clipped = least(clipped, lit(high))
    return when(value.isNotNull(), clipped)


def round_scaled(column: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy does: scale in double precision, round half to even, then scale back."""
    scale = 10.0**decimals
    return rint(as_column(column) * scale) / scale + 0.0


def round_clip(
    column: ColumnOrName,
    decimals: int,
    low: float | None = None,
    high: float | None = None,
) -> Column:
    """Round half to even at ``decimals`` places, then clip to the bounds."""
    return clip(round_scaled(column, decimals), low, high)


def as_flag(condition: Column) -> Column:
    """Cast a boolean condition to a 0/1 flag, preserving nulls."""
    return condition.cast("int")


def threshold_flag(score: ColumnOrName, threshold: float = 0.5) -> Column:
    """Return 1 if the score is at or above the threshold, and 0 if it is below."""
    return as_flag(as_column(score) >= threshold)


def truncated_flag(column: ColumnOrName) -> Column:
    """Truncate a number toward zero, returning null unless the result is 0 or 1."""
    value = as_column(column)
    return when((value > -1) & (value < 2), as_flag(value >= 1))


def annuity_payment(
    principal: ColumnOrName, annual_rate_pct: ColumnOrName, months: ColumnOrName
) -> Column:
    """Compute a loan's fixed monthly payment, rounded to the cent. Return null for invalid loan terms."""
    amount = finite_or_null(principal)
    term = finite_or_null(months)
    rate = finite_or_null(annual_rate_pct) / 1200
    compound_factor = F.pow(1 + rate, term)
    payment = when(rate == 0, safe_ratio(amount, term)).otherwise(
        safe_ratio(amount * rate * compound_factor, compound_factor - 1)
    )
    return when(
        (amount > 0) & (term > 0) & (rate >= 0),
        finite_or_null(round_scaled(payment, 2)),
    )
