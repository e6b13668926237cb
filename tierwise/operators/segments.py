"""Usage joined with the users table: segments, per-user profiles and totals by segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    grouping,
    last,
    lit,
    row_number,
    struct,
    when,
)

from tierwise.functions.dates import to_event_date, month_start
from tierwise.functions.measures import default_if_missing
from tierwise.functions.series import USER_FEATURE_KEY, cumulative_window
from tierwise.functions.tiers import DEFAULT_TIER_RULES, Tier, TierRules, in_tier
from tierwise.operators.activity import build_activity_bitmaps, normalize_usage
from tierwise.operators.tiers import pair_tiers, with_tier
from tierwise.sources.binding import UNKNOWN

# The placeholder for rolled-up columns in subtotal rows, and the four aggregation grains.
ALL = "all"
GRAINS = ["feature_segment", "feature", "segment", "total"]


def with_segment(rollup: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_type``, defaulting to ``unknown`` for users with no account or no type.

    Apply this to aggregated data, since one account could skew a join on the raw log. The users
    table grows with the data, so there is no broadcast hint; Spark decides based on its size.
    """
    return rollup.join(
        users.select("user_id", "user_type"), "user_id", "left"
    ).withColumn("user_type", default_if_missing("user_type", UNKNOWN))


def segment_tiers(
    usage: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Return each user-feature pair with its segment and tier, as the base table for funnels."""
    return with_segment(pair_tiers(usage, rules, by_user=True), users).select(
        *USER_FEATURE_KEY,
        "user_type",
        "total_uses",
        "active_weeks",
        "adoption_tier",
        "tier_rank",
    )


def user_adoption_profile(
    usage: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Return feature counts by tier and the most-used feature for each user in either input."""
    preceding_features_window = (
        Window.partitionBy("user_id", "cycle_start")
        .orderBy("feature")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Attribute each of a user's active dates to one feature so distinct date counts are additive.
    seen_days_mask = default_if_missing(bit_or("days").over(preceding_features_window))
    pairs = (
        build_activity_bitmaps(usage, by_user=True)
        .withColumn("own_days", col("days").bitwiseAND(bitwise_not(seen_days_mask)))
        .groupBy(*USER_FEATURE_KEY)
        .agg(
            F.sum("uses").alias("total_uses"),
            F.sum(bit_count("own_days")).alias("own_days"),
            F.sum(bit_count("weeks")).alias("active_weeks"),
        )
    )
    aggregations = {
        "total_uses": F.sum("total_uses"),
        "active_days": F.sum("own_days"),
        **{f"{tier.label}_features": count_if(in_tier(tier)) for tier in Tier},
    }
    profiles = (
        with_tier(pairs, rules)
        .groupBy("user_id")
        .agg(
            *[expr.alias(name) for name, expr in aggregations.items()],
            F.min(struct(-col("total_uses"), "feature"))["feature"].alias(
                "top_feature"
            ),
        )
    )
    return profiles.join(users, "user_id", "full").select(
        "user_id",
        default_if_missing("user_type", UNKNOWN).alias("user_type"),
        *[default_if_missing(name).alias(name) for name in aggregations],
        "top_feature",
    )


def monthly_usage_totals(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Return monthly usage and exact distinct users by feature and segment, with subtotals."""
    monthly = (
        normalize_usage(usage)
        .groupBy(*USER_FEATURE_KEY, month_start("event_date").alias("month_start"))
        .agg(F.sum("daily_uses").alias("uses"))
        .repartition("user_id")
    )
    # Flag one row per user and month so distinct user subtotals can be computed as sums.
    user_month_window = Window.partitionBy("user_id", "month_start").orderBy("feature")
    base_totals = (
        with_segment(
            monthly.withColumn("marked", row_number().over(user_month_window) == 1),
            users,
        )
        .groupBy("month_start", "feature", "user_type")
        .agg(
            F.sum("uses").alias("uses"),
            count("*").alias("feature_users"),
            count_if("marked").alias("marked_users"),
        )
    )
    grain = lit(GRAINS)[2 * grouping("feature") + grouping("user_type")]
    is_all_features = grouping("feature") == 1
    active_users = when(is_all_features, F.sum("marked_users")).otherwise(
        F.sum("feature_users")
    )
    keys = ["month_start", "feature", "user_type"]
    return (
        base_totals.groupingSets(
            [keys, keys[:2], ["month_start", "user_type"], keys[:1]], *keys
        )
        .agg(
            grain.alias("grain"),
            F.sum("uses").alias("total_uses"),
            active_users.alias("active_users"),
        )
        .fillna(ALL, ["feature", "user_type"])
        .select(
            "month_start", "grain", "feature", "user_type", "total_uses", "active_users"
        )
    )


def usage_by_segment_at_time(
    events: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return usage and user counts per feature, by each user's segment at event time.

    This as-of join unions accounts, updates and events into one timeline and forward-fills the
    user type, which avoids joining events to updates directly.
    """
    user_type = default_if_missing("user_type", UNKNOWN).alias("user_type")
    event_rows = events.select(
        *USER_FEATURE_KEY, col("event_time").alias("at"), lit(1).alias("uses")
    )
    update_rows = updates.select(
        "user_id", col("updated_at").alias("at"), "update_id", user_type
    )
    # Account rows have a null timestamp, so they sort first.
    timeline = event_rows.unionByName(
        update_rows, allowMissingColumns=True
    ).unionByName(users.select("user_id", user_type), allowMissingColumns=True)
    return (
        _forward_fill_user_type(_compact_daily_timeline(timeline), "user_id")
        .filter(col("feature").isNotNull())
        .groupBy(*USER_FEATURE_KEY, user_type)
        .agg(F.sum("uses").alias("uses"))
        .groupBy("feature", "user_type")
        .agg(F.sum("uses").alias("total_uses"), count("*").alias("active_users"))
    )


def _forward_fill_user_type(timeline: DataFrame, *keys: str) -> DataFrame:
    # On timestamp ties, updates sort before events, in ascending update_id order.
    time_window = Window.partitionBy(*keys).orderBy(
        "at", col("update_id").asc_nulls_last()
    )
    latest_type = last("user_type", ignorenulls=True).over(
        cumulative_window(time_window)
    )
    return timeline.withColumn("user_type", latest_type)


def _compact_daily_timeline(timeline: DataFrame) -> DataFrame:
    """Pre-aggregate each user's timeline to a few rows per day, preserving the as-of join result.

    Each day is sorted separately. Events that follow a same-day update get their user type here;
    the rest stay null, to be forward-filled from earlier days. Rows with the same user, feature,
    day and type are then merged, keeping the latest timestamp.
    """
    by_timestamp = timeline.groupBy(*USER_FEATURE_KEY, "at").agg(
        F.sum("uses").alias("uses"),
        F.max("update_id").alias("update_id"),
        F.max(struct("update_id", "user_type"))["user_type"].alias("user_type"),
    )
    filled = _forward_fill_user_type(
        by_timestamp.withColumn("day", to_event_date("at")), "user_id", "day"
    )
    return (
        filled.groupBy(*USER_FEATURE_KEY, "day", "user_type")
        .agg(
            F.max("at").alias("at"),
            F.sum("uses").alias("uses"),
            F.max("update_id").alias("update_id"),
        )
        .drop("day")
    )
