"""Window expressions over the daily or weekly time series of a user-feature pair.

Series are sparse, with rows only for active periods, and offsets are row-based. "Previous"
therefore means the previous active period unless the series has been gap-filled.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, rank, row_number, unix_date, when

from tierwise.functions import ColumnOrName, as_column

USER_FEATURE_KEY = ("user_id", "feature")


def user_feature_window() -> WindowSpec:
    """Return a window partitioned by user and feature."""
    return Window.partitionBy(*USER_FEATURE_KEY)


def daily_window() -> WindowSpec:
    """Return the user-feature window ordered by ``event_date``."""
    return user_feature_window().orderBy("event_date")


def weekly_window() -> WindowSpec:
    """Return the user-feature window ordered by ``week_start``."""
    return user_feature_window().orderBy("week_start")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def row_number_over(window: WindowSpec) -> Column:
    """Return the 1-based row number within ``window``."""
    return row_number().over(window).cast("long")


def running_total(uses: ColumnOrName, window: WindowSpec) -> Column:
    """Return the cumulative sum of ``uses`` through the current row."""
    return F.sum(uses).over(cumulative_window(window))


def lagged_uses(
    uses: ColumnOrName, window: WindowSpec, offset: int = 1, default: int | None = 0
) -> Column:
    """Return ``uses`` from ``offset`` rows earlier, or ``default`` if there is no such row."""
    return lag(uses, offset, default).over(window)


def lead_uses(uses: ColumnOrName, window: WindowSpec) -> Column:
    """Return ``uses`` from the next row, or 0 for the last row."""
    return lead(uses, 1, 0).over(window)


def trend_label(
    current: ColumnOrName, previous: ColumnOrName, first: str = "new"
) -> Column:
    """Return ``increasing``, ``decreasing`` or ``flat``, or ``first`` if ``previous`` is null."""
    current = as_column(current)
    previous = as_column(previous)
    return (
        when(previous.isNull(), first)
        .when(current > previous, "increasing")
        .when(current < previous, "decreasing")
        .otherwise("flat")
    )


def growth_streak(uses: ColumnOrName, window: WindowSpec) -> Column:
    """Return 1 after two consecutive increases, else 0. The first row is compared against 0."""
    lag_1 = lagged_uses(uses, window)
    lag_2 = lagged_uses(uses, window, 2)
    return ((as_column(uses) > lag_1) & (lag_1 > lag_2)).cast("long")


def has_consecutive_declines(
    current: ColumnOrName, lag_1: ColumnOrName, lag_2: ColumnOrName
) -> Column:
    """Return whether usage decreased from ``lag_2`` to ``lag_1`` and again to ``current``."""
    return (as_column(current) < as_column(lag_1)) & (
        as_column(lag_1) < as_column(lag_2)
    )


def rolling_row_sum(
    cumulative: ColumnOrName, window: WindowSpec, num_rows: int
) -> Column:
    """Return the sum of the last ``num_rows`` rows, computed as a difference of running totals.

    A sliding window frame would re-aggregate the entire frame for every row.
    """
    return as_column(cumulative) - lag(cumulative, num_rows, 0).over(window)


def rolling_day_sum(uses: ColumnOrName, days: int) -> Column:
    """Sum ``uses`` per user and feature over ``days`` calendar days ending on ``event_date``."""
    window = (
        user_feature_window()
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return F.sum(uses).over(window)


def rank_by_usage(uses: ColumnOrName) -> Column:
    """Rank each pair's periods by descending usage. Ties share a rank and leave a gap after it."""
    return (
        rank().over(user_feature_window().orderBy(as_column(uses).desc())).cast("long")
    )


def recency_rank() -> Column:
    """Rank each pair's active weeks by recency, starting at 1 for the latest."""
    return row_number_over(user_feature_window().orderBy(desc("week_start")))
