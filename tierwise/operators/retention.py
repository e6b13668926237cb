"""Retention, dormancy and leading indicators of churn.

``as_of`` defaults to the latest event date in the whole log. When it is given, later events are
ignored, producing a point-in-time report for that date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
)

from tierwise.functions.dates import days_between, weeks_between, week_start
from tierwise.functions.measures import safe_percent, sum_if
from tierwise.functions.series import (
    USER_FEATURE_KEY,
    daily_window,
    user_feature_window,
    weekly_window,
    has_consecutive_declines,
    lagged_uses,
)
from tierwise.functions.tiers import DEFAULT_TIER_RULES, Tier, TierRules, in_tier
from tierwise.operators.activity import (
    active_dates,
    active_weeks,
    pair_totals,
    weekly_activity,
)
from tierwise.operators.tiers import with_tier
from tierwise.operators.timeline import (
    fill_calendar,
    filter_as_of,
    with_as_of,
    zero_if_idle,
)
from tierwise.operators.trends import recent_weeks

DORMANT_DAYS = 14
CHURN_DAYS = 30


def weekly_retention(usage: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute weekly cohort retention per feature, with cohorts defined by week of first use."""
    cohort_key = ["feature", "cohort_week"]
    active_counts = (
        active_weeks(filter_as_of(usage, as_of))
        .withColumn("cohort_week", F.min("week_start").over(user_feature_window()))
        .groupBy(*cohort_key, "week_start")
        .agg(count("*").alias("active_users"))
    )
    # All members are active in the cohort's first week, so the peak weekly count is its size.
    cohort_counts = with_as_of(active_counts, "week_start", as_of).withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy(*cohort_key))
    )
    return fill_calendar(
        cohort_counts, cohort_key, "week_start", 7, col("as_of")
    ).select(
        *cohort_key,
        weeks_between("cohort_week", "week_start").alias("weeks_since"),
        "cohort_users",
        zero_if_idle("active_users").alias("active_users"),
        safe_percent(zero_if_idle("active_users"), "cohort_users").alias(
            "retention_pct"
        ),
    )


def dormant_regulars(
    usage: DataFrame,
    idle_days: int = DORMANT_DAYS,
    rules: TierRules = DEFAULT_TIER_RULES,
    as_of: date | None = None,
) -> DataFrame:
    """Return regular users who have not used the feature for at least ``idle_days``."""
    columns = [*USER_FEATURE_KEY, "total_uses", "active_weeks", "last_use_date"]
    totals = with_as_of(
        pair_totals(filter_as_of(usage, as_of)).select(columns), "last_use_date", as_of
    )
    return (
        with_tier(totals, rules)
        .filter(in_tier(Tier.REGULAR))
        .select(*columns, days_between("last_use_date", "as_of").alias("idle_days"))
        .filter(col("idle_days") >= idle_days)
    )


def dormancy_return_rates(
    usage: DataFrame,
    thresholds: Sequence[int] = (7, 14, 21, 30),
    follow_up_days: int = CHURN_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the organic reactivation rate per feature and inactivity threshold.

    A dormancy threshold after which most users return anyway raises needless alerts. A lapse is an
    event followed by ``idle_days`` inactive days. It counts as returned if the next event falls
    within the following ``follow_up_days``, and is included only if that period ends by ``as_of``.
    """
    gap_days = datediff(lead("event_date").over(daily_window()), "event_date")
    max_gap_days = max(thresholds) + follow_up_days + 1
    gap_counts = (
        active_dates(filter_as_of(usage, as_of))
        .withColumn("pause", least(gap_days, lit(max_gap_days)))
        .groupBy("feature", "event_date", "pause")
        .count()
    )
    idle_days = col("idle_days")
    cutoff_days = col("idle_days") + follow_up_days
    return (
        with_as_of(gap_counts, "event_date", as_of)
        .withColumn("idle_days", explode(lit(list(thresholds)).cast("array<bigint>")))
        .filter(
            (col("pause") > idle_days)
            & (days_between("event_date", "as_of") >= cutoff_days)
        )
        .groupBy("feature", "idle_days")
        .agg(
            F.sum("count").alias("lapses"),
            sum_if(col("pause") <= cutoff_days, "count").alias("returned"),
        )
        .withColumn("return_pct", safe_percent("returned", "lapses"))
    )


def near_power_users(
    usage: DataFrame,
    max_uses_needed: int = 5,
    max_weeks_needed: int = 1,
    rules: TierRules = DEFAULT_TIER_RULES,
    as_of: date | None = None,
) -> DataFrame:
    """Return non-dormant user-feature pairs just below the power user thresholds, for outreach."""
    columns = [*USER_FEATURE_KEY, "total_uses", "active_weeks", "last_use_date"]
    totals = with_as_of(
        pair_totals(filter_as_of(usage, as_of)).select(columns), "last_use_date", as_of
    )
    uses_needed = greatest(rules.power_uses - col("total_uses"), lit(0))
    weeks_needed = greatest(rules.power_weeks - col("active_weeks"), lit(0))
    return (
        with_tier(totals, rules)
        .filter(
            ~in_tier(Tier.POWER_USER)
            & (days_between("last_use_date", "as_of") < DORMANT_DAYS)
        )
        .filter((uses_needed <= max_uses_needed) & (weeks_needed <= max_weeks_needed))
        .select(
            *columns,
            "adoption_tier",
            uses_needed.alias("uses_needed"),
            weeks_needed.alias("weeks_needed"),
        )
    )


def at_risk_users(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES, as_of: date | None = None
) -> DataFrame:
    """Return pairs whose usage declined in both of their last two active weeks, for outreach."""
    weekly_cols = ["this_week_uses", "prev_week_uses", "earlier_week_uses"]
    recent_usage = recent_weeks(filter_as_of(usage, as_of)).select(
        *USER_FEATURE_KEY, "total_uses", "active_weeks", "last_use_date", *weekly_cols
    )
    return (
        with_tier(with_as_of(recent_usage, "last_use_date", as_of), rules)
        .filter(has_consecutive_declines(*weekly_cols))
        .select(
            *USER_FEATURE_KEY,
            "adoption_tier",
            week_start("last_use_date").alias("week_start"),
            *weekly_cols,
            days_between("last_use_date", "as_of").alias("idle_days"),
        )
    )


def decline_churn_signal(
    usage: DataFrame, churn_days: int = CHURN_DAYS, as_of: date | None = None
) -> DataFrame:
    """Compare each feature's churn rate after two consecutive weekly declines with other weeks.

    Churn is ``churn_days`` of inactivity. Weeks too recent for the outcome to be known are excluded.
    """
    uses_col = "uses_this_week"
    gap_days = days_between(
        "last_use_date", lead("first_use_date").over(weekly_window())
    )
    outcomes = (
        weekly_activity(filter_as_of(usage, as_of))
        .withColumns(
            {
                "declining": has_consecutive_declines(
                    uses_col,
                    lagged_uses(uses_col, weekly_window()),
                    lagged_uses(uses_col, weekly_window(), 2),
                ),
                "churned": gap_days.isNull() | (gap_days > churn_days),
            }
        )
        .groupBy("feature", "last_use_date", "declining")
        .agg(count("*").alias("weeks"), count_if("churned").alias("churned"))
    )

    def build_churn_aggs(prefix: str, condition: Column) -> list[Column]:
        weeks = sum_if(condition, "weeks")
        churned = sum_if(condition, "churned")
        return [
            weeks.alias(f"{prefix}_weeks"),
            churned.alias(f"{prefix}_churned"),
            safe_percent(churned, weeks).alias(f"{prefix}_churn_pct"),
        ]

    return (
        with_as_of(outcomes, "last_use_date", as_of)
        .filter(days_between("last_use_date", "as_of") >= churn_days)
        .groupBy("feature")
        .agg(
            *build_churn_aggs("declining", col("declining")),
            *build_churn_aggs("other", ~col("declining")),
        )
    )
