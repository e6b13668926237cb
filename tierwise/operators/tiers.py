"""Lifetime adoption tiers and user rankings within each feature."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tierwise.functions.dates import days_between, week_start
from tierwise.functions.measures import (
    default_if_missing,
    histogram_median,
    safe_percent,
)
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.functions.tiers import (
    DEFAULT_TIER_RULES,
    Tier,
    TierRules,
    in_tier,
    tier_label,
    tier_rank,
)
from tierwise.operators.activity import daily_counts, lifetime_totals, pair_totals
from tierwise.operators.trends import recent_weeks, with_latest_trend
from tierwise.session import checkpoint, get_shuffle_partitions

# Thresholds to compare: uses for occasional, uses and weeks for regular, uses and weeks for power.
RULE_SETS = {
    "standard": DEFAULT_TIER_RULES,
    "loose": TierRules(2, 6, 2, 15, 3),
    "strict": TierRules(5, 20, 4, 50, 8),
}


def with_tier(
    pairs: DataFrame, rules: TierRules = DEFAULT_TIER_RULES, uses: str = "total_uses"
) -> DataFrame:
    """Add ``adoption_tier`` and ``tier_rank``, from the columns ``uses`` and ``active_weeks``."""
    rank = tier_rank(uses, "active_weeks", rules)
    return pairs.withColumns({"adoption_tier": tier_label(rank), "tier_rank": rank})


def pair_tiers(
    usage: DataFrame,
    rules: TierRules = DEFAULT_TIER_RULES,
    carry: Sequence[str] = (),
    by_user: bool = False,
) -> DataFrame:
    """Return `pair_totals` with each user-feature pair's adoption tier."""
    return with_tier(pair_totals(usage, carry, by_user), rules)


def with_usage_rank(pairs: DataFrame) -> DataFrame:
    """Add each pair's dense ``usage_rank_in_feature`` and its ``usage_percentile``.

    A window over the pairs would sort all of a feature's users in one task. Both metrics depend
    only on ``total_uses``, so they are computed on its histogram and joined back.
    """
    pairs = checkpoint(pairs)
    # Low usage counts are very common, which skews the join. A log of N events has at most N / t
    # pairs with t events, so partitions / t shards cap each join key at about N / partitions rows.
    num_shards = ceil(get_shuffle_partitions(pairs) / col("total_uses"))
    sharded = pairs.withColumn("shard", pmod(xxhash64("user_id"), num_shards))
    join_keys = ["feature", "total_uses", "shard"]
    rank_window = Window.partitionBy("feature").orderBy(desc("total_uses"))
    feature_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_users = F.sum("count").over(feature_window)
    users_at_or_above = F.sum("count").over(rank_window)
    percentile = default_if_missing(
        safe_percent(total_users - users_at_or_above, total_users - 1), 0.0
    )
    ranks = (
        sharded.groupBy(*join_keys)
        .count()
        .select(
            *join_keys,
            dense_rank().over(rank_window).cast("long").alias("usage_rank_in_feature"),
            percentile.alias("usage_percentile"),
        )
    )
    return sharded.join(ranks, join_keys, "left").select(
        *pairs.columns, "usage_rank_in_feature", "usage_percentile"
    )


def tier_classification(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES, ordered: bool = False
) -> DataFrame:
    """Return each user-feature pair's tier, latest trend and usage rank within the feature.

    "This week" is the pair's own latest active week, however long ago. ``ordered`` sorts by
    feature, then by tier and total usage, both descending.
    """
    recent = recent_weeks(usage).drop("prev_week_start", "earlier_week_uses")
    pairs = with_latest_trend(with_tier(with_usage_rank(recent), rules))
    if ordered:
        pairs = pairs.orderBy(
            "feature", desc("tier_rank"), desc("total_uses"), "user_id"
        )
    return pairs.select(
        *USER_FEATURE_KEY,
        "total_uses",
        "active_days",
        "active_weeks",
        "first_use_date",
        "last_use_date",
        days_between("first_use_date", "last_use_date").alias("engagement_span_days"),
        "adoption_tier",
        "this_week_uses",
        "prev_week_uses",
        "wow_delta",
        "usage_trend",
        "usage_rank_in_feature",
        "usage_percentile",
    )


def tier_rule_sensitivity(
    usage: DataFrame,
    rule_sets: Mapping[str, TierRules] = RULE_SETS,
    baseline: TierRules = DEFAULT_TIER_RULES,
) -> DataFrame:
    """Count users per tier, and those outside their baseline tier, by rule set and feature."""
    tier_assignments = [
        struct(
            lit(name).alias("rule_set"),
            tier_rank("total_uses", "active_weeks", rules).alias("tier_rank"),
        )
        for name, rules in rule_sets.items()
    ]
    return (
        pair_totals(usage)
        .select(
            "feature",
            tier_rank("total_uses", "active_weeks", baseline).alias("baseline_rank"),
            inline(array(tier_assignments)),
        )
        .groupBy("rule_set", "feature")
        .agg(
            count_if(in_tier(Tier.FIRST_USE)).alias("first_use_users"),
            count_if(in_tier(Tier.OCCASIONAL)).alias("occasional_users"),
            count_if(in_tier(Tier.REGULAR)).alias("regular_users"),
            count_if(in_tier(Tier.POWER_USER)).alias("power_users"),
            count_if(col("tier_rank") != col("baseline_rank")).alias("changed_users"),
        )
    )


def tier_depth_profile(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Return user and usage statistics per feature and tier, to find small, very engaged groups."""
    tier_stats = (
        pair_tiers(usage, rules)
        .groupBy("feature", "adoption_tier", col("total_uses").alias("uses"))
        .count()
        .groupBy("feature", "adoption_tier")
        .agg(
            F.sum("count").alias("user_count"),
            F.sum(col("uses") * col("count")).alias("total_uses"),
            histogram_median("uses", "count").alias("median_uses"),
            F.max("uses").alias("max_uses"),
        )
    )
    feature_window = Window.partitionBy("feature")
    return tier_stats.select(
        "feature",
        "adoption_tier",
        "user_count",
        "total_uses",
        safe_percent("user_count", F.sum("user_count").over(feature_window)).alias(
            "user_pct"
        ),
        safe_percent("total_uses", F.sum("total_uses").over(feature_window)).alias(
            "use_pct"
        ),
        "median_uses",
        "max_uses",
    )


def binge_users(usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """Return pairs with power-user volume but too few active weeks, with their peak usage date."""
    pairs = (
        daily_counts(usage)
        .repartition(*USER_FEATURE_KEY)
        .groupBy(*USER_FEATURE_KEY)
        .agg(
            F.sum("daily_uses").alias("total_uses"),
            count("*").alias("active_days"),
            count_distinct(week_start("event_date")).alias("active_weeks"),
            F.min(struct(-col("daily_uses"), "event_date"))["event_date"].alias(
                "peak_date"
            ),
            F.max("daily_uses").alias("peak_day_uses"),
        )
    )
    return pairs.filter(
        (col("total_uses") >= rules.power_uses)
        & (col("active_weeks") < rules.power_weeks)
    ).withColumn("peak_day_pct", safe_percent("peak_day_uses", "total_uses"))


def top_users_per_feature(usage: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each feature's ``top_n`` users and their share of usage, breaking ties by user ID."""
    pairs = lifetime_totals(usage).select(*USER_FEATURE_KEY, "total_uses")
    rank_window = Window.partitionBy("feature").orderBy(desc("total_uses"), "user_id")
    # Spark pushes limits of up to 1,000 below the shuffle, so each task only sends its top rows.
    top_users = pairs.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    feature_totals = pairs.groupBy("feature").agg(
        F.sum("total_uses").alias("feature_uses")
    )
    return top_users.join(feature_totals, "feature").select(
        "feature",
        col("place").cast("long"),
        "user_id",
        "total_uses",
        safe_percent("total_uses", "feature_uses").alias("share_pct"),
    )
