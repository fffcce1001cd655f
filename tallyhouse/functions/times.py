"""Date and time expressions. Timestamps are timezone-naive, so the session time zone never affects results."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_add, hour, lit, trunc, weekday

from tallyhouse.frames import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, assuming 24-hour days."""
    return _seconds_between(start, end).cast("double") / 3600


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch, for range frames and arithmetic."""
    return (
        _seconds_between(timestamp_ntz_literal(_EPOCH), timestamp) * 1_000_000
    ).cast("long")


def time_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract ``day_of_week`` (Monday is 0) and ``hour_of_day``."""
    return {"day_of_week": weekday(timestamp), "hour_of_day": hour(timestamp)}


def iso_date(date: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return as_column(date).cast("string")


def day_in_later_month(start: ColumnOrName, months: ColumnOrName, day: int) -> Column:
    """Add ``months`` calendar months to ``start`` and return the given day of that month."""
    return date_add(add_months(trunc(start, "month"), months), day - 1)
