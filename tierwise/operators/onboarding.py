"""Onboarding metrics: feature discovery, adoption order and trial conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lead,
    lit,
    when,
)

from tierwise.functions.dates import to_event_date, days_between, week_start
from tierwise.functions.measures import (
    default_if_missing,
    histogram_median,
    safe_percent,
)
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.functions.tiers import DEFAULT_TIER_RULES, Tier, TierRules, in_tier
from tierwise.operators.activity import first_events, lifetime_totals
from tierwise.operators.catalog import cross_join_features
from tierwise.operators.funnel import uses_since_signup
from tierwise.operators.tiers import pair_tiers, with_tier
from tierwise.session import checkpoint, estimate_partitions
from tierwise.sources.binding import ENTERPRISE, PAID, TRIAL, UNKNOWN

TRIAL_DAYS = 14


def trial_accounts(users: DataFrame) -> DataFrame:
    """Return the trial accounts that have a signup date."""
    return users.filter((col("user_type") == TRIAL) & col("signup_date").isNotNull())


def is_during_trial(trial_days: int = TRIAL_DAYS) -> Column:
    """Return whether a row of `uses_since_signup` falls within the trial period."""
    return col("days_since_signup").between(0, trial_days - 1)


def trial_upgrade_by_tier(
    usage: DataFrame,
    users: DataFrame,
    updates: DataFrame,
    trial_days: int = TRIAL_DAYS,
    rules: TierRules = DEFAULT_TIER_RULES,
) -> DataFrame:
    """Count the trial users who ever upgraded, by feature and tier earned during the trial."""
    trial_usage = uses_since_signup(usage, trial_accounts(users)).filter(
        is_during_trial(trial_days)
    )
    upgrades = (
        updates.filter(col("user_type").isin(PAID, ENTERPRISE))
        .select("user_id", lit(True).alias("upgraded"))
        .distinct()
    )
    return (
        pair_tiers(trial_usage, rules, by_user=True)
        .join(upgrades, "user_id", "left")
        .groupBy("feature", "adoption_tier")
        .agg(count("*").alias("trial_users"), count("upgraded").alias("upgraded_users"))
        .withColumn("upgrade_pct", safe_percent("upgraded_users", "trial_users"))
    )


def tier_at_upgrade(
    tier_intervals: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each trial user's tier interval per feature, as of their first upgrade date.

    Features that the user had not used by the end of that date are omitted.
    """
    upgrades = (
        updates.filter(col("user_type").isin(PAID, ENTERPRISE))
        .groupBy("user_id")
        .agg(to_event_date(F.min("updated_at")).alias("upgrade_date"))
        .join(users.filter(col("user_type") == TRIAL), "user_id", "semi")
    )
    upgrade_date = col("upgrade_date")
    return (
        tier_intervals.repartition(estimate_partitions(tier_intervals), "user_id")
        .join(upgrades, "user_id")
        .filter(
            (col("valid_from") <= upgrade_date)
            & (isnull("valid_to") | (upgrade_date < col("valid_to")))
        )
        .select(*USER_FEATURE_KEY, upgrade_date, "adoption_tier", "valid_from")
        .withColumn("days_in_tier", days_between("valid_from", upgrade_date))
    )


def activation_hook(
    usage: DataFrame,
    users: DataFrame,
    catalog: DataFrame,
    trial_days: int = TRIAL_DAYS,
    rules: TierRules = DEFAULT_TIER_RULES,
) -> DataFrame:
    """Compute how often trial accounts become power users of any feature, by feature used in trial.

    For each catalog feature, accounts that used it during the trial are compared with all other
    trial accounts. The latter are counted by subtraction, which avoids joining accounts to features
    they did not use.
    """
    trial_users = trial_accounts(users)
    user_feature_totals = (
        uses_since_signup(usage, trial_users)
        .repartition("user_id")
        .groupBy(*USER_FEATURE_KEY)
        .agg(
            F.sum("daily_uses").alias("total_uses"),
            count_distinct(week_start("event_date")).alias("active_weeks"),
            bool_or(is_during_trial(trial_days)).alias("early"),
        )
    )
    # Pick one power-tier feature per user so that each power user is counted exactly once.
    power_feature = F.min(when(in_tier(Tier.POWER_USER), col("feature")))
    feature_counts = checkpoint(
        with_tier(user_feature_totals, rules)
        .withColumn("mastered", power_feature.over(Window.partitionBy("user_id")))
        .groupBy("feature")
        .agg(
            count_if("early").alias("early_users"),
            count_if(col("early") & col("mastered").isNotNull()).alias(
                "early_power_users"
            ),
            count_if(col("mastered") == col("feature")).alias("power_users"),
        )
    )
    total_users = trial_users.agg(count("*")).scalar()
    total_power_users = feature_counts.agg(
        default_if_missing(F.sum("power_users"))
    ).scalar()
    early_users = default_if_missing("early_users")
    early_power_users = default_if_missing("early_power_users")
    return (
        catalog.join(feature_counts, "feature", "left")
        .select(
            "feature",
            early_users.alias("early_users"),
            early_power_users.alias("early_power_users"),
            safe_percent(early_power_users, early_users).alias("early_power_pct"),
            (total_users - early_users).alias("other_users"),
            (total_power_users - early_power_users).alias("other_power_users"),
        )
        .withColumn("other_power_pct", safe_percent("other_power_users", "other_users"))
    )


def feature_discovery(
    usage: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the share of each segment that tries a feature, and the median days after signup."""
    accounts = users.withColumn("user_type", default_if_missing("user_type", UNKNOWN))
    days_to_first_use = days_between("signup_date", "first_use_date")
    discovery_stats = (
        lifetime_totals(usage)
        .join(accounts, "user_id")
        .groupBy(
            "feature",
            "user_type",
            when(days_to_first_use >= 0, days_to_first_use).alias("wait"),
        )
        .count()
        .groupBy("feature", "user_type")
        .agg(
            F.sum("count").alias("tried_users"),
            histogram_median("wait", "count").alias("median_days_to_first_use"),
        )
    )
    segment_sizes = accounts.groupBy("user_type").agg(count("*").alias("accounts"))
    return (
        cross_join_features(segment_sizes, catalog)
        .join(discovery_stats, ["feature", "user_type"], "left")
        .fillna(0, "tried_users")
        .select(
            "feature",
            "user_type",
            "accounts",
            "tried_users",
            safe_percent("tried_users", "accounts").alias("tried_pct"),
            "median_days_to_first_use",
        )
    )


def feature_uptake_order(events: DataFrame) -> DataFrame:
    """Report which feature users adopt next after each feature, and the median days in between."""
    first_use_window = Window.partitionBy("user_id").orderBy(
        "first_use_time", "feature"
    )
    transitions = first_events(events).select(
        col("feature").alias("from_feature"),
        lead("feature").over(first_use_window).alias("to_feature"),
        days_between(
            "first_use_date", lead("first_use_date").over(first_use_window)
        ).alias("days"),
    )
    from_feature_total = F.sum("user_count").over(Window.partitionBy("from_feature"))
    return (
        transitions.dropna()
        .groupBy("from_feature", "to_feature", "days")
        .count()
        .groupBy("from_feature", "to_feature")
        .agg(
            F.sum("count").alias("user_count"),
            histogram_median("days", "count").alias("median_days"),
        )
        .select(
            "from_feature",
            "to_feature",
            "user_count",
            safe_percent("user_count", from_feature_total).alias("share_pct"),
            "median_days",
        )
    )
