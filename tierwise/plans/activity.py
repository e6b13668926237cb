"""Detailed activity jobs: events, sessions, gap-filled time series and active user counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import (
    activity,
    journeys,
    rolling,
    segments,
    sequence,
    tiers,
    trends,
)
from tierwise.plans.inputs import (
    as_of,
    estimate_log_partitions,
    get_tier_rules,
    read_usage_log,
    read_user_accounts,
    user_updates,
)
from tierwise.settings import Source


def first_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first event time for each user and feature."""
    return activity.first_events(read_usage_log(spark, source))


def use_number(spark: SparkSession, source: Source) -> DataFrame:
    """Number events chronologically within each user and feature."""
    return sequence.sequence_events(read_usage_log(spark, source)).drop("previous_time")


def attach_first_use(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each event with its date, week and days since the user first used the feature."""
    return sequence.attach_first_use(read_usage_log(spark, source))


def usage_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each user's events, splitting on gaps of more than 30 minutes."""
    return journeys.usage_sessions(
        read_usage_log(spark, source), tasks=estimate_log_partitions(spark, source)
    )


def session_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return feature navigation paths within sessions, including entry and exit points."""
    return journeys.session_paths(
        read_usage_log(spark, source), tasks=estimate_log_partitions(spark, source)
    )


def workflow_funnel(
    spark: SparkSession,
    source: Source,
    steps: Sequence[str] = journeys.WORKFLOW,
    limit_seconds: int = journeys.WORKFLOW_SECONDS,
) -> DataFrame:
    """Return each user's funnel progress (by default search, reporting, export within 14 days)."""
    return journeys.workflow_funnel(read_usage_log(spark, source), steps, limit_seconds)


def join_week_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Return zero-filled usage per user-feature pair for every week the user used any feature."""
    return trends.product_week_usage(read_usage_log(spark, source))


def previous_calendar_week(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each week with the previous calendar week, where both were active."""
    return trends.previous_calendar_week(read_usage_log(spark, source))


def dense_weekly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly trend with inactive weeks zero-filled."""
    return trends.dense_weekly_trend(read_usage_log(spark, source))


def current_week_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user-feature pair's trend for the as-of week (by default the log's last)."""
    events = read_usage_log(spark, source)
    return trends.current_week_trend(
        events, rules=get_tier_rules(source), as_of=as_of(source)
    )


def calendar_rolling_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return a 7-day rolling average per user and feature, with inactive days zero-filled."""
    return rolling.calendar_rolling_average(read_usage_log(spark, source))


def usage_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Return dates when a user's usage of a feature far exceeds their rolling daily average."""
    return rolling.usage_spikes(read_usage_log(spark, source))


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts and stickiness per feature."""
    return rolling.rolling_active_users(
        read_usage_log(spark, source), as_of=as_of(source)
    )


def top_users_per_feature(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feature's top 10 users and their share of its usage."""
    return tiers.top_users_per_feature(read_usage_log(spark, source))


def monthly_usage_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly usage and user counts by feature and segment, with subtotals."""
    return segments.monthly_usage_totals(
        read_usage_log(spark, source), read_user_accounts(spark, source)
    )


def usage_by_segment_at_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage per feature, attributed to each user's segment at event time."""
    return segments.usage_by_segment_at_time(
        read_usage_log(spark, source),
        read_user_accounts(spark, source),
        user_updates(spark, source),
    )
