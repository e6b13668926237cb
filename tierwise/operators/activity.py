"""Daily, weekly and lifetime rollups of the usage log, which all other operators build on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    col,
    date_sub,
    desc,
    explode,
    floor,
    lit,
    sequence,
)

from tierwise.functions.dates import (
    day_in_cycle,
    to_event_date,
    shift_date,
    days_between,
    week_start,
)
from tierwise.functions.measures import bitset_agg
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.session import estimate_partitions

# Nine weeks (63 days) is the most whole weeks that fit in a 64-bit bitmap at one bit per day.
CYCLE_WEEKS = 9


def with_calendar_columns(events: DataFrame) -> DataFrame:
    """Add ``event_date`` and ``week_start`` (the Monday of that week) to each event."""
    event_date = to_event_date("event_time")
    return events.withColumns(
        {"event_date": event_date, "week_start": week_start(event_date)}
    )


def normalize_usage(usage: DataFrame) -> DataFrame:
    """Normalize raw events or daily counts to rows with ``event_date`` and ``daily_uses``."""
    if "daily_uses" in usage.columns:
        return usage
    return usage.withColumns(
        {"event_date": to_event_date("event_time"), "daily_uses": lit(1).cast("long")}
    )


def daily_counts(usage: DataFrame) -> DataFrame:
    """Return ``daily_uses`` per user-feature pair and active date."""
    uses = F.sum("daily_uses").alias("daily_uses")
    return normalize_usage(usage).groupBy(*USER_FEATURE_KEY, "event_date").agg(uses)


def repartitioned_daily_counts(usage: DataFrame, num_partitions: int) -> DataFrame:
    """Compute `daily_counts` in ``num_partitions`` partitions, splitting skewed pairs by date.

    Map-side aggregation would hold a counter for every pair and date in an entire file split.
    """
    return daily_counts(
        normalize_usage(usage).repartition(
            num_partitions, *USER_FEATURE_KEY, "event_date"
        )
    )


def daily_series(usage: DataFrame) -> DataFrame:
    """Partition `daily_counts` for per-pair windows, scaling the partition count to input size."""
    num_partitions = estimate_partitions(usage)
    return repartitioned_daily_counts(usage, num_partitions).repartition(
        num_partitions, *USER_FEATURE_KEY
    )


def weekly_activity(usage: DataFrame) -> DataFrame:
    """Return uses, active days, and first and last use dates per pair and active week.

    Already aggregated input is returned unchanged, so weekly reports can share a stored result.
    """
    if "uses_this_week" in usage.columns:
        return usage
    return (
        normalize_usage(usage)
        .groupBy(*USER_FEATURE_KEY, week_start("event_date").alias("week_start"))
        .agg(
            F.sum("daily_uses").alias("uses_this_week"),
            bit_count(bitset_agg(day_in_cycle("event_date", 1))).alias("active_days"),
            F.min("event_date").alias("first_use_date"),
            F.max("event_date").alias("last_use_date"),
        )
    )


def weekly_counts(usage: DataFrame) -> DataFrame:
    """Return ``uses_this_week`` per user-feature pair and active week."""
    return weekly_activity(usage).select(
        *USER_FEATURE_KEY, "week_start", "uses_this_week"
    )


def repartitioned_weekly_counts(usage: DataFrame, num_partitions: int) -> DataFrame:
    """Compute `weekly_counts` in ``num_partitions`` partitions; see `repartitioned_daily_counts`."""
    if "uses_this_week" in usage.columns:
        return weekly_counts(usage)
    return (
        normalize_usage(usage)
        .withColumn("week_start", week_start("event_date"))
        .repartition(num_partitions, *USER_FEATURE_KEY, "week_start")
        .groupBy(*USER_FEATURE_KEY, "week_start")
        .agg(F.sum("daily_uses").alias("uses_this_week"))
    )


def build_activity_bitmaps(
    usage: DataFrame, extra_columns: Sequence[str] = (), by_user: bool = False
) -> DataFrame:
    """Return ``uses`` and bitmaps of active ``days`` and ``weeks`` per pair and nine-week cycle.

    A year of daily use is shuffled as seven rows instead of 365. The result is partitioned by pair,
    or by user if ``by_user`` is set, which avoids a shuffle in a downstream per-user step.
    """
    day_offset = day_in_cycle("event_date", CYCLE_WEEKS)
    return (
        normalize_usage(usage)
        .groupBy(
            *USER_FEATURE_KEY,
            *extra_columns,
            date_sub("event_date", day_offset).alias("cycle_start"),
        )
        .agg(
            F.sum("daily_uses").alias("uses"),
            bitset_agg(day_offset).alias("days"),
            bitset_agg(floor(day_offset / 7)).alias("weeks"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .repartition(*(["user_id"] if by_user else USER_FEATURE_KEY))
    )


def active_dates(usage: DataFrame) -> DataFrame:
    """Return each pair's distinct ``event_date`` values without counts, shuffled as bitmaps."""
    return _explode_bitmap(build_activity_bitmaps(usage), "days", 1, "event_date")


def active_weeks(usage: DataFrame) -> DataFrame:
    """Return each pair's distinct ``week_start`` values without counts, shuffled as bitmaps."""
    return _explode_bitmap(build_activity_bitmaps(usage), "weeks", 7, "week_start")


def _explode_bitmap(
    bitmaps: DataFrame, bitmap_column: str, days_per_bit: int, date_column: str
) -> DataFrame:
    positions = sequence(lit(0), lit(7 * CYCLE_WEEKS // days_per_bit - 1))
    return (
        bitmaps.withColumn("position", explode(positions))
        .filter(bit_get(bitmap_column, "position") == 1)
        .select(
            *USER_FEATURE_KEY,
            shift_date("cycle_start", col("position") * days_per_bit).alias(
                date_column
            ),
        )
    )


def pair_totals(
    usage: DataFrame, extra_columns: Sequence[str] = (), by_user: bool = False
) -> DataFrame:
    """Return each pair's total uses, exact active days and weeks, and first and last use dates.

    ``extra_columns`` are passed through and must be constant within a pair. ``by_user`` partitions
    the result by user for a join to the users table.
    """
    return (
        build_activity_bitmaps(usage, extra_columns, by_user)
        .groupBy(*USER_FEATURE_KEY, *extra_columns)
        .agg(
            F.sum("uses").alias("total_uses"),
            F.sum(bit_count("days")).alias("active_days"),
            F.sum(bit_count("weeks")).alias("active_weeks"),
            F.min("first_date").alias("first_use_date"),
            F.max("last_date").alias("last_use_date"),
        )
    )


def lifetime_totals(usage: DataFrame) -> DataFrame:
    """Return `pair_totals` without the active day and week counts, which saves a shuffle."""
    return (
        normalize_usage(usage)
        .groupBy(*USER_FEATURE_KEY)
        .agg(
            F.sum("daily_uses").alias("total_uses"),
            F.min("event_date").alias("first_use_date"),
            F.max("event_date").alias("last_use_date"),
        )
    )


def first_events(events: DataFrame) -> DataFrame:
    """Return each pair's first use date and timestamp, from which durations are measured."""
    return (
        events.groupBy(*USER_FEATURE_KEY)
        .agg(F.min("event_time").alias("first_use_time"))
        .select(
            *USER_FEATURE_KEY,
            to_event_date("first_use_time").alias("first_use_date"),
            "first_use_time",
        )
    )


def summarise_first_use(totals: DataFrame) -> DataFrame:
    """Build `first_use_summary` from precomputed `pair_totals`."""
    return totals.select(
        *USER_FEATURE_KEY,
        "first_use_date",
        col("total_uses").alias("total_lifetime_uses"),
        "active_days",
        "last_use_date",
        days_between("first_use_date", "last_use_date").alias("engagement_span_days"),
    )


def first_use_summary(usage: DataFrame, ordered: bool = False) -> DataFrame:
    """Return first and last use dates and lifetime usage per user-feature pair.

    ``ordered`` sorts by feature, then by total uses descending.
    """
    summary = summarise_first_use(pair_totals(usage))
    if ordered:
        return summary.orderBy("feature", desc("total_lifetime_uses"), "user_id")
    return summary
