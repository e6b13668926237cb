"""Detailed adoption analysis: additional funnels, tier progression, onboarding and co-adoption."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import (
    coadoption,
    funnel,
    onboarding,
    progression,
    segments,
    tiers,
)
from tierwise.plans.inputs import (
    as_of,
    feature_catalog,
    get_tier_rules,
    read_usage_log,
    read_user_accounts,
    user_updates,
)
from tierwise.settings import Source


def attach_user_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the funnel's base table: each user's tier per feature, joined to their segment."""
    events = read_usage_log(spark, source)
    users = read_user_accounts(spark, source)
    return segments.segment_tiers(events, users, rules=get_tier_rules(source))


def user_adoption_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per user with their segment, feature count per tier and top feature."""
    events = read_usage_log(spark, source)
    users = read_user_accounts(spark, source)
    return segments.user_adoption_profile(events, users, rules=get_tier_rules(source))


def funnel_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the adoption funnel per feature and account type."""
    events = read_usage_log(spark, source)
    users = read_user_accounts(spark, source)
    return funnel.funnel_by_segment(events, users, rules=get_tier_rules(source))


def signup_cohort_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the adoption funnel per feature and monthly signup cohort."""
    events = read_usage_log(spark, source)
    users = read_user_accounts(spark, source)
    return funnel.signup_cohort_funnel(events, users, rules=get_tier_rules(source))


def conversion_within_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute power-user conversion within 30 days of first use, overall and for trial users."""
    events = read_usage_log(spark, source)
    users = read_user_accounts(spark, source)
    return funnel.conversion_within_days(events, users, rules=get_tier_rules(source))


def conversion_from_signup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the adoption funnel over each account's first 30 days after signup."""
    events = read_usage_log(spark, source)
    users = read_user_accounts(spark, source)
    return funnel.conversion_from_signup(events, users, rules=get_tier_rules(source))


def conversion_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's power-user conversion rate with a 95% confidence interval."""
    return funnel.conversion_intervals(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )


def first_use_dropoff(spark: SparkSession, source: Source) -> DataFrame:
    """Measure user drop-off after first use for each feature."""
    return funnel.first_use_dropoff(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )


def binge_users(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy users with too few active weeks to qualify as power users."""
    return tiers.binge_users(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )


def tier_depth_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise user counts and engagement depth per feature and tier."""
    return tiers.tier_depth_profile(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )


def tier_rule_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each feature's tier distribution under looser and stricter thresholds."""
    return tiers.tier_rule_sensitivity(
        read_usage_log(spark, source), baseline=get_tier_rules(source)
    )


def tier_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's tier per feature at the end of every active day."""
    return progression.tier_history(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )


def time_to_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median days from first use to each tier, per feature."""
    return progression.time_to_tier(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )


def adoption_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative share of users reaching each tier, by days since first use."""
    return progression.adoption_curve(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )


def time_to_power_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate cumulative power-user conversion by day, accounting for right-censored users."""
    events = read_usage_log(spark, source)
    return progression.time_to_power_survival(
        events, rules=get_tier_rules(source), as_of=as_of(source)
    )


def monthly_tier_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count tier transitions between consecutive month ends, including unchanged tiers."""
    events = read_usage_log(spark, source)
    return progression.monthly_tier_transitions(
        events, rules=get_tier_rules(source), as_of=as_of(source)
    )


def feature_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's discovery rate and time from signup to first use, per segment."""
    return onboarding.feature_discovery(
        read_usage_log(spark, source),
        read_user_accounts(spark, source),
        feature_catalog(spark, source),
    )


def feature_uptake_order(spark: SparkSession, source: Source) -> DataFrame:
    """Report which feature users adopt next after each feature, and the time between them."""
    return onboarding.feature_uptake_order(read_usage_log(spark, source))


def trial_upgrade_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute trial-to-paid conversion by the tier reached during the trial."""
    return onboarding.trial_upgrade_by_tier(
        read_usage_log(spark, source),
        read_user_accounts(spark, source),
        user_updates(spark, source),
        rules=get_tier_rules(source),
    )


def activation_hook(spark: SparkSession, source: Source) -> DataFrame:
    """Find features whose trial usage correlates with becoming a power user of any feature."""
    return onboarding.activation_hook(
        read_usage_log(spark, source),
        read_user_accounts(spark, source),
        feature_catalog(spark, source),
        rules=get_tier_rules(source),
    )


def feature_co_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Measure power-user overlap between pairs of features."""
    return coadoption.feature_co_adoption(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )


def feature_bundles(spark: SparkSession, source: Source) -> DataFrame:
    """Find all sets of features that are frequently adopted together."""
    return coadoption.feature_bundles(
        read_usage_log(spark, source), rules=get_tier_rules(source)
    )
