"""Retention analysis: cohorts, usage patterns and churn signals."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import retention, trends
from tierwise.plans.inputs import as_of, get_tier_rules, read_usage_log
from tierwise.settings import Source


def weekly_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's cohort retention triangle, by week of first use."""
    return retention.weekly_retention(
        read_usage_log(spark, source), as_of=as_of(source)
    )


def weekly_trend_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, returning, increasing, flat, decreasing and lapsed users per feature and week."""
    return trends.weekly_trend_mix(read_usage_log(spark, source), as_of=as_of(source))


def weekly_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the longest active-week streak and longest inactivity gap per user and feature."""
    return trends.weekly_streaks(read_usage_log(spark, source))


def dormant_regulars(spark: SparkSession, source: Source) -> DataFrame:
    """Find regular users who have not used a feature for at least 14 days."""
    events = read_usage_log(spark, source)
    return retention.dormant_regulars(
        events, rules=get_tier_rules(source), as_of=as_of(source)
    )


def dormancy_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute organic reactivation rates after 7, 14, 21 and 30 days of inactivity."""
    return retention.dormancy_return_rates(
        read_usage_log(spark, source), as_of=as_of(source)
    )


def near_power_users(spark: SparkSession, source: Source) -> DataFrame:
    """Find active users within five uses and one active week of the power-user thresholds."""
    events = read_usage_log(spark, source)
    return retention.near_power_users(
        events, rules=get_tier_rules(source), as_of=as_of(source)
    )


def at_risk_users(spark: SparkSession, source: Source) -> DataFrame:
    """Find users whose usage of a feature declined in both of their last two active weeks."""
    events = read_usage_log(spark, source)
    return retention.at_risk_users(
        events, rules=get_tier_rules(source), as_of=as_of(source)
    )


def decline_churn_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether two consecutive weekly declines predict 30 inactive days, per feature."""
    return retention.decline_churn_signal(
        read_usage_log(spark, source), as_of=as_of(source)
    )
