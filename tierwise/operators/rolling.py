"""Daily time series: rolling averages, usage spikes and rolling active user counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    get,
    inline,
    lead,
    least,
    lit,
    struct,
)

from tierwise.functions.dates import shift_date, days_between
from tierwise.functions.measures import (
    default_if_missing,
    rounded_ratio,
    safe_percent,
    sum_if,
)
from tierwise.functions.series import (
    USER_FEATURE_KEY,
    rank_by_usage,
    daily_window,
    user_feature_window,
    rolling_day_sum,
    row_number_over,
    running_total,
    rolling_row_sum,
)
from tierwise.operators.activity import active_dates, daily_counts
from tierwise.operators.timeline import (
    fill_calendar,
    filter_as_of,
    with_as_of,
    zero_if_idle,
)

USES = "daily_uses"


def daily_rolling_usage(
    usage: DataFrame, windows: Sequence[int] = (7, 3, 14), ordered: bool = False
) -> DataFrame:
    """Return daily usage per user-feature pair, with rolling averages over its active dates.

    Inactive dates are skipped; use `calendar_rolling_average` to include them.
    ``above_rolling_avg`` compares against the first window in ``windows``. ``ordered`` sorts by
    user, feature and date.
    """
    totals = (
        daily_counts(usage)
        .withColumns(
            {
                "cumulative_uses": running_total(USES, daily_window()),
                "row": row_number_over(daily_window()),
            }
        )
        .withColumns(
            {
                f"last_{n}": rolling_row_sum("cumulative_uses", daily_window(), n)
                for n in windows
            }
        )
    )
    row_counts = {n: least("row", lit(n)) for n in windows}
    at_or_above_mean = col(USES) * row_counts[windows[0]] >= col(f"last_{windows[0]}")
    daily = totals.select(
        *USER_FEATURE_KEY,
        "event_date",
        USES,
        *[
            rounded_ratio(f"last_{n}", row_counts[n], 2).alias(f"rolling_{n}day_avg")
            for n in windows
        ],
        "cumulative_uses",
        at_or_above_mean.cast("long").alias("above_rolling_avg"),
        rank_by_usage(USES).alias("daily_use_rank"),
    )
    return daily.orderBy(*USER_FEATURE_KEY, "event_date") if ordered else daily


def calendar_rolling_average(
    usage: DataFrame, days: int = 7, until: date | None = None
) -> DataFrame:
    """Return each user-feature pair's daily rolling average over ``days`` calendar days.

    Inactive dates are zero-filled. The series ends on the pair's last event date, or on ``until``.
    Partial windows at the start of the series divide by the number of days elapsed.
    """
    # Between active dates, events only drop out of the window. Precompute the totals for the
    # following inactive dates so the far more numerous gap-filled rows need no sort or window.
    totals_by_offset = array(
        [rolling_day_sum(USES, days - offset) for offset in range(days)]
    )
    daily = daily_counts(filter_as_of(usage, until)).withColumns(
        {
            "fading": totals_by_offset,
            "first_use_date": F.min("event_date").over(user_feature_window()),
        }
    )
    rolling_total = default_if_missing(get("fading", "idle_periods"))
    days_in_window = least(days_between("first_use_date", "event_date") + 1, lit(days))
    return fill_calendar(daily, USER_FEATURE_KEY, "event_date", 1, until).select(
        *USER_FEATURE_KEY,
        "event_date",
        zero_if_idle(USES).alias(USES),
        rounded_ratio(rolling_total, days_in_window, 2).alias(f"rolling_{days}day_avg"),
    )


def usage_spikes(
    usage: DataFrame, days: int = 7, min_uses: int = 10, factor: int = 3
) -> DataFrame:
    """Return dates when a pair's usage is at least ``factor`` times its calendar rolling mean."""
    uses, total = col(USES), col("total")
    return (
        daily_counts(usage)
        .withColumn("total", rolling_day_sum(USES, days))
        .filter((uses >= min_uses) & (uses * days >= total * factor))
        .select(
            *USER_FEATURE_KEY,
            "event_date",
            USES,
            rounded_ratio(total, lit(days), 2).alias("daily_rate"),
        )
    )


def rolling_active_users(
    usage: DataFrame, spans: Sequence[int] = (1, 7, 30), as_of: date | None = None
) -> DataFrame:
    """Return exact distinct users per feature and date, over rolling windows of ``spans`` days.

    Each active date counts its user until the window expires or the user is next active. Counts
    are therefore running totals of entry and exit deltas, which avoids exploding events into every
    window that contains them. ``stickiness_pct`` is the shortest window's count as a percentage of
    the longest window's.
    """
    next_date = lead("event_date").over(daily_window())
    intervals = (
        active_dates(filter_as_of(usage, as_of))
        .withColumn("stay", least(datediff(next_date, "event_date"), lit(max(spans))))
        .groupBy("feature", "event_date", "stay")
        .agg(count("*").alias("users"))
    )

    def build_delta(span: int, offset_days: Column | int, sign: int) -> Column:
        return struct(
            lit(span).alias("span"),
            shift_date("event_date", offset_days).alias("event_date"),
            (col("users") * sign).alias("change"),
        )

    entry_deltas = [build_delta(span, 0, 1) for span in spans]
    exit_deltas = [build_delta(span, least("stay", lit(span)), -1) for span in spans]
    col_names = {span: f"active_{span}d" for span in spans}
    date_window = Window.partitionBy("feature").orderBy("event_date")
    active_counts = (
        with_as_of(intervals, "event_date", as_of)
        .select("feature", "as_of", inline(array(*entry_deltas, *exit_deltas)))
        .filter(col("event_date") <= col("as_of"))
        .groupBy("feature", "as_of", "event_date")
        .agg(
            *[
                sum_if(col("span") == span, "change").alias(name)
                for span, name in col_names.items()
            ]
        )
        .withColumns(
            {name: running_total(name, date_window) for name in col_names.values()}
        )
    )
    return fill_calendar(
        active_counts, ["feature"], "event_date", 1, col("as_of")
    ).select(
        "feature",
        "event_date",
        *col_names.values(),
        safe_percent(col_names[min(spans)], col_names[max(spans)]).alias(
            "stickiness_pct"
        ),
    )
