"""Strict timestamp and date parsing. Values not in the documented format become null.

A plain cast also accepts ``2024-1-5``, padded strings and time zone suffixes, so the format is
validated first and the cast only checks that the value is a valid date or time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    convert_timezone,
    explode,
    instr,
    lit,
    octet_length,
    timestamp_add,
    unix_micros,
    when,
)

from tierwise.functions import ColumnOrName, as_column

_FIRST_TIME = "0001-01-01 00:00:00"
_LAST_TIME = "9999-12-31 23:59:59"


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp_ntz, returning null if invalid.

    This runs on every row of the event log, where a regex would double the cost of the scan. The
    cast only accepts a fraction directly after the seconds, so appending one verifies that the
    string ends there. Given a four-digit year, the length check ensures all fields are zero-padded.
    """
    text = as_column(text)
    has_valid_format = (
        (octet_length(text) == len(_FIRST_TIME))
        & text.between(_FIRST_TIME, _LAST_TIME)
        & (instr(text, "-") == 5)
        & text.contains(" ")
    )
    return when(has_valid_format, concat(text, lit(".0")).try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` as a date, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines the expression into each filter, which computes it again. Spark
    cannot push these filters through a generator, and this one yields exactly one row per input.
    """
    return explode(array(expr))


def to_local_time(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a time-zone-aware timestamp to the local timestamp_ntz in ``time_zone``."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_time = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)
