"""Date and timestamp_ntz arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    floor,
    hour,
    lit,
    month,
    pmod,
    trunc,
    unix_date,
    year,
)

from tierwise.functions import ColumnOrName, as_column

# Weekday of 1970-01-01 (a Thursday), with Monday as 0.
_EPOCH_WEEKDAY = 3


def date_literal(day: date | str | None) -> Column:
    """Return a date literal, cast from a string as Spark cannot convert very early Python dates."""
    return lit(day and str(day)).cast("date")


def to_event_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp_ntz."""
    return as_column(timestamp).cast("date")


def hours_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the whole wall-clock hours from the Unix epoch to a timestamp_ntz."""
    return unix_date(to_event_date(timestamp)).cast("long") * 24 + hour(timestamp)


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def shift_date(day: ColumnOrName, days: Column | int) -> Column:
    """Add ``days`` to a date. Negative values shift it backward."""
    return date_add(day, lit(days).cast("int"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, or 0 for the same date."""
    return datediff(end, start).cast("long")


def weeks_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole weeks from ``start`` to ``end``."""
    return floor(datediff(end, start) / 7)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole wall-clock seconds between two timestamp_ntz values, ignoring DST."""
    return (as_column(end) - as_column(start)).cast("long")


def day_in_cycle(day: ColumnOrName, cycle_weeks: int) -> Column:
    """Return a date's 0-based index in a repeating cycle of whole weeks starting on a Monday."""
    return pmod(unix_date(day) + _EPOCH_WEEKDAY, lit(7 * cycle_weeks))
