"""Standalone rollups and individual metrics that make up the reports.

For a dashboard that needs one metric, these produce a cheaper query plan than a full report.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lag, weekday, when

from tierwise.functions import series
from tierwise.functions.dates import shift_date, days_between
from tierwise.functions.measures import default_if_missing, rounded_ratio
from tierwise.functions.series import USER_FEATURE_KEY, weekly_window
from tierwise.functions.tiers import EARNED_TIERS, Tier
from tierwise.operators import activity, funnel, rolling, segments, tiers, trends
from tierwise.operators.trends import PAIR_WEEK
from tierwise.plans import reports
from tierwise.plans.inputs import get_tier_rules, read_usage_log, read_user_accounts
from tierwise.settings import Source
from tierwise.sources.binding import UNKNOWN

_DAILY_COLUMNS = (*USER_FEATURE_KEY, "event_date", "daily_uses")
_WEEKLY_COLUMNS = (*PAIR_WEEK, "uses_this_week")


# Event-level and daily metrics


def event_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return each usage event with its date and week start (Monday)."""
    return activity.with_calendar_columns(read_usage_log(spark, source))


def daily_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per user, feature and active day."""
    return activity.daily_counts(read_usage_log(spark, source))


def daily_running_total(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative usage per user and feature through each active day."""
    return reports.daily_rolling_usage(spark, source).select(
        *_DAILY_COLUMNS, "cumulative_uses"
    )


def rolling_average(
    spark: SparkSession, source: Source, window_size: int = 7
) -> DataFrame:
    """Compute mean usage per user and feature over the last ``window_size`` active days."""
    daily_usage = rolling.daily_rolling_usage(
        read_usage_log(spark, source), windows=[window_size]
    )
    return daily_usage.select(*_DAILY_COLUMNS, f"rolling_{window_size}day_avg")


def above_rolling_avg(spark: SparkSession, source: Source) -> DataFrame:
    """Flag days with usage at or above the rolling average of the last seven active days."""
    return reports.daily_rolling_usage(spark, source).select(
        *_DAILY_COLUMNS, "above_rolling_avg"
    )


def daily_use_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank active days per user and feature by descending usage."""
    return reports.daily_rolling_usage(spark, source).select(
        *_DAILY_COLUMNS, "daily_use_rank"
    )


# Weekly metrics


def weekly_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per user, feature and active week."""
    return activity.weekly_counts(read_usage_log(spark, source))


def distinct_pair_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct active weeks per user and feature."""
    return weekly_counts(spark, source).select(*PAIR_WEEK)


def week_number(spark: SparkSession, source: Source) -> DataFrame:
    """Number active weeks per user and feature in chronological order."""
    return reports.weekly_usage(spark, source).select(*_WEEKLY_COLUMNS, "week_number")


def recency_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank active weeks per user and feature, most recent first."""
    return weekly_counts(spark, source).withColumn(
        "recency_rank", series.recency_rank()
    )


def nth_latest_week(spark: SparkSession, source: Source, n: int = 2) -> DataFrame:
    """Return the nth most recent active week per user and feature."""
    return trends.nth_latest_week(weekly_counts(spark, source), n)


def weekly_running_total(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative usage per user and feature through each active week."""
    return reports.weekly_trend(spark, source).select(
        *_WEEKLY_COLUMNS, "cumulative_uses"
    )


def lagged_uses(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly usage with the counts from the previous two active weeks."""
    return weekly_counts(spark, source).withColumns(
        {
            "prev_week_uses": series.lagged_uses("uses_this_week", weekly_window()),
            "earlier_week_uses": series.lagged_uses(
                "uses_this_week", weekly_window(), 2
            ),
        }
    )


def next_week_uses(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly usage with the count from the next active week."""
    return reports.weekly_trend(spark, source).select(
        *_WEEKLY_COLUMNS, "next_week_uses"
    )


def wow_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each active week's change in usage from the previous active week."""
    return reports.weekly_trend(spark, source).select(*_WEEKLY_COLUMNS, "wow_delta")


def trend_label(spark: SparkSession, source: Source) -> DataFrame:
    """Label each active week as new, increasing, decreasing or flat."""
    return reports.weekly_trend(spark, source).select(*_WEEKLY_COLUMNS, "usage_trend")


def growth_streak(spark: SparkSession, source: Source) -> DataFrame:
    """Flag active weeks that complete two consecutive increases in usage."""
    return reports.weekly_trend(spark, source).select(
        *_WEEKLY_COLUMNS, "two_week_growth_streak"
    )


# User-feature metrics


def lifetime_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total usage and the first and last use dates per user and feature."""
    return activity.lifetime_totals(read_usage_log(spark, source))


def active_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact counts of active days and weeks per user and feature."""
    totals = activity.pair_totals(read_usage_log(spark, source))
    return totals.select(*USER_FEATURE_KEY, "active_days", "active_weeks")


def engagement_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days between first and last use per user and feature."""
    span = days_between("first_use_date", "last_use_date").alias("engagement_span_days")
    return lifetime_totals(spark, source).select(*USER_FEATURE_KEY, span)


def uses_per_active_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean usage per active day for each user and feature."""
    avg_daily_uses = rounded_ratio("total_uses", "active_days", 2).alias(
        "uses_per_active_day"
    )
    return activity.pair_totals(read_usage_log(spark, source)).select(
        *USER_FEATURE_KEY, avg_daily_uses
    )


def tier_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return the adoption tier name per user and feature."""
    user_tiers = tiers.pair_tiers(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )
    return user_tiers.select(*USER_FEATURE_KEY, "adoption_tier")


def tier_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return the adoption tier rank (1 to 4) per user and feature."""
    user_tiers = tiers.pair_tiers(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )
    return user_tiers.select(*USER_FEATURE_KEY, "tier_rank")


def latest_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the delta and trend between the last two active weeks per user and feature."""
    recent_usage = trends.with_latest_trend(
        trends.recent_weeks(read_usage_log(spark, source))
    )
    return recent_usage.select(
        *USER_FEATURE_KEY,
        "this_week_uses",
        "prev_week_uses",
        "wow_delta",
        "usage_trend",
    )


def attach_recent_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Return lifetime usage per user and feature, with counts for the last two active weeks."""
    recent_usage = trends.with_latest_trend(
        trends.recent_weeks(read_usage_log(spark, source))
    )
    return recent_usage.select(
        *USER_FEATURE_KEY, "total_uses", "this_week_uses", "prev_week_uses"
    )


def usage_rank_in_feature(spark: SparkSession, source: Source) -> DataFrame:
    """Dense-rank each feature's users by descending total usage."""
    totals = lifetime_totals(spark, source).select(*USER_FEATURE_KEY, "total_uses")
    return tiers.with_usage_rank(totals).drop("usage_percentile")


def usage_percentile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's percentile rank by total usage within each feature."""
    totals = lifetime_totals(spark, source).select(*USER_FEATURE_KEY, "total_uses")
    return tiers.with_usage_rank(totals).drop("usage_rank_in_feature")


# Feature-level metrics


def feature_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count all-time distinct users per feature."""
    user_count = count("*").alias("total_ever_used")
    return lifetime_totals(spark, source).groupBy("feature").agg(user_count)


def feature_peak_uses(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the maximum per-user usage count for each feature."""
    max_uses = F.max("total_uses").alias("max_uses_any_user")
    return lifetime_totals(spark, source).groupBy("feature").agg(max_uses)


def feature_mean_uses(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unrounded mean usage per user for each feature."""
    mean_uses = avg("total_uses").alias("mean_uses")
    return lifetime_totals(spark, source).groupBy("feature").agg(mean_uses)


def tier_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count users at or above each tier, per feature."""
    user_tiers = tiers.pair_tiers(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )
    return user_tiers.groupBy("feature").agg(*funnel.tier_reach_aggregates())


def segment_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count each feature's trial users and the power users among them."""
    events = read_usage_log(spark, source)
    users = read_user_accounts(spark, source)
    user_tiers = segments.segment_tiers(events, users, rules=get_tier_rules(source))
    return user_tiers.groupBy("feature").agg(*funnel.segment_reach_aggregates())


def tier_mean_uses(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's mean usage separately for power users and regular users."""
    mean_exprs = map(funnel.tier_mean_uses, [Tier.POWER_USER, Tier.REGULAR])
    user_tiers = tiers.pair_tiers(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )
    return user_tiers.groupBy("feature").agg(*mean_exprs)


def conversion_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's conversion rates to every tier and between consecutive tiers."""
    rate_exprs = [*map(funnel.conversion_to, EARNED_TIERS), *funnel.stage_conversions()]
    return tier_reach(spark, source).select("feature", *rate_exprs)


def power_user_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank features by power-user conversion rate."""
    rates = conversion_rates(spark, source).select("feature", "pct_to_power_user")
    return funnel.with_power_user_rank(rates)


def feature_daily_uses(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per feature and day."""
    event_count = count("*").alias("daily_uses")
    return (
        event_calendar(spark, source).groupBy("feature", "event_date").agg(event_count)
    )


def feature_weekly_uses(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per feature and week."""
    event_count = count("*").alias("uses_this_week")
    return (
        event_calendar(spark, source).groupBy("feature", "week_start").agg(event_count)
    )


def same_day_last_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily usage per feature with the count from seven days earlier (0 if inactive)."""
    weekday_window = Window.partitionBy("feature", weekday("event_date")).orderBy(
        "event_date"
    )
    was_active = lag("event_date").over(weekday_window) == shift_date("event_date", -7)
    uses_week_ago = when(
        was_active, series.lagged_uses("daily_uses", weekday_window)
    ).otherwise(0)
    return feature_daily_uses(spark, source).withColumn(
        "uses_a_week_before", uses_week_ago
    )


def accounts_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Count accounts by type, grouping missing types under ``unknown``."""
    segment = default_if_missing("user_type", UNKNOWN).alias("user_type")
    return (
        read_user_accounts(spark, source)
        .groupBy(segment)
        .agg(count("*").alias("accounts"))
    )


# Sorted reports


def order_by_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first-use summary sorted by feature, then by descending usage."""
    return reports.first_use_summary(spark, source, ordered=True)


def order_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly usage sorted by user, feature and week."""
    return reports.weekly_usage(spark, source, ordered=True)


def order_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tier report sorted by feature, tier (highest first) and usage."""
    return reports.tier_classification(spark, source, ordered=True)


def order_by_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the adoption funnel sorted by descending power-user conversion rate."""
    return reports.adoption_funnel(spark, source, ordered=True)
