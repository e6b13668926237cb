"""Event-level sequence analysis, with skew handling for high-volume accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, when

from tierwise.functions.dates import hours_since_epoch, days_between
from tierwise.functions.series import (
    USER_FEATURE_KEY,
    user_feature_window,
    running_total,
)
from tierwise.operators.activity import with_calendar_columns, lifetime_totals
from tierwise.operators.skew import (
    SKEW_THRESHOLD_ROWS,
    detect_skewed_keys,
    repeat_rows,
    salted_join,
)
from tierwise.session import checkpoint


def hourly_counts(events: DataFrame) -> DataFrame:
    """Return the checkpointed event count and last event time per user, feature and hour."""
    grouped = events.groupBy(
        *USER_FEATURE_KEY, hours_since_epoch("event_time").alias("hour")
    )
    return checkpoint(
        grouped.agg(count("*").alias("uses"), F.max("event_time").alias("last"))
    )


def sequence_events(
    events: DataFrame,
    hourly: DataFrame | None = None,
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return events with a 1-based ``use_number`` and ``previous_time`` per user-feature pair.

    Each hour of a pair is sorted separately, then offset by the event count of earlier hours.
    Pass ``hourly`` to reuse precomputed `hourly_counts` for the same events.
    """
    keys = [*USER_FEATURE_KEY, "hour"]
    hourly = hourly_counts(events) if hourly is None else hourly
    events = events.withColumn("hour", hours_since_epoch("event_time"))
    hourly_window = user_feature_window().orderBy("hour")
    event_window = Window.partitionBy(*keys).orderBy("event_time")
    offsets = hourly.select(
        *keys,
        (running_total("uses", hourly_window) - col("uses")).alias("carried_uses"),
        lag("last").over(hourly_window).alias("carried_time"),
    )

    def assign_sequence_numbers(event_groups: DataFrame) -> DataFrame:
        """Assign each group of simultaneous events the sequence number of its last event."""
        return event_groups.join(offsets, keys).select(
            *USER_FEATURE_KEY,
            "event_time",
            (col("carried_uses") + running_total("count", event_window)).alias(
                "use_number"
            ),
            coalesce(lag("event_time").over(event_window), "carried_time").alias(
                "previous_time"
            ),
            "count",
        )

    if hourly.filter(col("uses") > heavy_rows).isEmpty():
        return assign_sequence_numbers(events.withColumn("count", lit(1))).drop("count")
    # Even one hour can be too large for a task. Its distinct timestamps are bounded, though, so
    # aggregate by timestamp before sorting and explode back to one row per event afterwards.
    exploded = repeat_rows(
        assign_sequence_numbers(events.groupBy(*keys, "event_time").count()),
        "count",
        heavy_rows,
    )
    previous_time = when(col("copy") == 1, col("previous_time")).otherwise(
        col("event_time")
    )
    return exploded.withColumns(
        {
            "use_number": col("use_number") - col("count") + col("copy"),
            "previous_time": previous_time,
        }
    ).drop("count", "copy")


def attach_first_use(
    events: DataFrame, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Enrich each event with its date, week and days since the user first used the feature."""
    totals = checkpoint(lifetime_totals(events).drop("last_use_date"))
    is_skewed = detect_skewed_keys(totals, USER_FEATURE_KEY, "total_uses", heavy_rows)
    return with_calendar_columns(
        salted_join(events, totals, USER_FEATURE_KEY, is_skewed)
    ).select(
        *USER_FEATURE_KEY,
        "event_time",
        "event_date",
        "week_start",
        "first_use_date",
        days_between("first_use_date", "event_date").alias("days_since_first_use"),
    )
