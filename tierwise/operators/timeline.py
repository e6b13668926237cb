"""As-of dates and calendar gap filling. Nothing here depends on the system clock."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    floor,
    lead,
    lit,
    sequence,
    when,
)

from tierwise.functions.dates import date_literal, shift_date
from tierwise.operators.activity import normalize_usage
from tierwise.session import checkpoint


def filter_as_of(usage: DataFrame, as_of: date | None) -> DataFrame:
    """Return usage on or before ``as_of``, or all usage if it is None."""
    normalized = normalize_usage(usage)
    return (
        normalized if as_of is None else normalized.filter(col("event_date") <= as_of)
    )


def get_log_date_range(usage: DataFrame) -> tuple[Column, Column]:
    """Return the first and last event dates as literals. Both are null for an empty log."""
    min_date, max_date = (
        normalize_usage(usage).agg(F.min("event_date"), F.max("event_date")).first()
    )
    return date_literal(min_date), date_literal(max_date)


def with_as_of(rollup: DataFrame, latest: str, as_of: date | None = None) -> DataFrame:
    """Add an ``as_of`` column, defaulting to the maximum date in the column named by ``latest``."""
    if as_of is not None:
        return rollup.withColumn("as_of", lit(as_of))
    rollup = checkpoint(rollup)
    return rollup.withColumn("as_of", rollup.agg(F.max(latest)).scalar())


def fill_calendar(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    step_days: int,
    until: Column | date | None,
) -> DataFrame:
    """Forward-fill missing periods in each series by repeating the preceding row.

    ``idle_periods`` is 0 on original rows and increments on filled rows. A series ends at its last
    row, or at the period containing ``until``. Each row is exploded to fill the gap after it, which
    avoids joining to a calendar table.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    gap_end = coalesce(shift_date(next_period, -1), lit(until).cast("date"), period_col)
    return (
        series.withColumn(
            "gap", floor(datediff(gap_end, period_col) / step_days).cast("int")
        )
        .withColumn("idle_periods", explode(sequence(lit(0), "gap")))
        .withColumn(period_col, shift_date(period_col, col("idle_periods") * step_days))
        .drop("gap")
    )


def zero_if_idle(column: str) -> Column:
    """Return ``column`` on original rows and 0 on rows added by `fill_calendar`."""
    return when(col("idle_periods") == 0, col(column)).otherwise(0)
