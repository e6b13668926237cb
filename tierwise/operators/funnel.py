"""Adoption funnels: the number of users at or above each tier, per feature.

"Reached" is based on the current tier. A regular user who has dropped to occasional does not count
as having reached regular; see `tierwise.operators.progression` for historical tiers.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    desc,
    sort_array,
    sqrt,
)

from tierwise.functions.dates import month_start, days_between
from tierwise.functions.measures import rounded_ratio, safe_percent, sum_if
from tierwise.functions.series import user_feature_window
from tierwise.functions.tiers import (
    EARNED_TIERS,
    DEFAULT_TIER_RULES,
    Tier,
    TierRules,
    in_tier,
    reached_tier,
)
from tierwise.operators.activity import daily_counts, lifetime_totals
from tierwise.operators.segments import segment_tiers
from tierwise.operators.tiers import pair_tiers
from tierwise.session import checkpoint
from tierwise.sources.binding import TRIAL

REACH_COLUMNS = ("total_ever_used", *(f"reached_{tier.label}" for tier in EARNED_TIERS))


def tier_reach_aggregates() -> list[Column]:
    """Return aggregates counting all user-feature pairs and those at or above each earned tier."""
    return [
        count("*").alias("total_ever_used"),
        *[
            count_if(reached_tier(tier)).alias(f"reached_{tier.label}")
            for tier in EARNED_TIERS
        ],
    ]


def segment_reach_aggregates(segment: str = TRIAL) -> list[Column]:
    """Return aggregates over pairs for a segment's users, power users and conversion percentage."""
    in_segment = col("user_type") == segment
    user_count = count_if(in_segment)
    power_user_count = count_if(in_segment & in_tier(Tier.POWER_USER))
    return [
        user_count.alias(f"{segment}_users_total"),
        power_user_count.alias(f"{segment}_power_users"),
        safe_percent(power_user_count, user_count).alias(f"{segment}_to_power_pct"),
    ]


def tier_mean_uses(tier: Tier) -> Column:
    """Return an aggregate for the mean uses of pairs in exactly this tier (null if it is empty)."""
    mean = rounded_ratio(
        sum_if(in_tier(tier), "total_uses"), count_if(in_tier(tier)), 1
    )
    return mean.alias(f"avg_uses_{tier.label}")


def conversion_to(tier: Tier) -> Column:
    """Return the percentage of a funnel row's users who reached this tier."""
    return safe_percent(f"reached_{tier.label}", "total_ever_used").alias(
        f"pct_to_{tier.label}"
    )


def stage_conversions() -> list[Column]:
    """Return the stage-to-stage conversion percentages for a funnel row."""
    return [
        safe_percent("reached_regular", "reached_occasional").alias(
            "occasional_to_regular_pct"
        ),
        safe_percent("reached_power_user", "reached_regular").alias(
            "regular_to_power_pct"
        ),
    ]


def with_power_user_rank(funnel: DataFrame) -> DataFrame:
    """Add the dense rank by ``pct_to_power_user``, highest first.

    Feature cardinality is unbounded in a dirty log, but a rounded percentage has at most 1,001
    distinct values. Ranking against those values avoids a single-partition sort of the funnel.
    """
    funnel = checkpoint(funnel)
    rate = col("pct_to_power_user")
    distinct_rates = funnel.agg(sort_array(collect_set(rate), asc=False)).scalar()
    return funnel.withColumn("power_user_rank", array_position(distinct_rates, rate))


def summarise_funnel(
    tiers: DataFrame, segment: str = TRIAL, ordered: bool = False
) -> DataFrame:
    """Build `adoption_funnel` from pairs that already have ``tier_rank`` and ``user_type``."""
    counts = tiers.groupBy("feature").agg(
        *tier_reach_aggregates(),
        *segment_reach_aggregates(segment),
        tier_mean_uses(Tier.POWER_USER),
        tier_mean_uses(Tier.REGULAR),
        F.max("total_uses").alias("max_uses_any_user"),
    )
    base_columns = ["feature", *REACH_COLUMNS]
    rates = [*map(conversion_to, EARNED_TIERS), *stage_conversions()]
    funnel = with_power_user_rank(
        counts.select(*base_columns, *rates, *counts.drop(*base_columns).columns)
    )
    return funnel.orderBy(desc("pct_to_power_user"), "feature") if ordered else funnel


def adoption_funnel(
    usage: DataFrame,
    users: DataFrame,
    rules: TierRules = DEFAULT_TIER_RULES,
    segment: str = TRIAL,
    ordered: bool = False,
) -> DataFrame:
    """Return each feature's tier reach and conversion, segment conversion, usage depth and rank.

    Users without an account are included. ``ordered`` sorts by power-user conversion, descending.
    """
    return summarise_funnel(segment_tiers(usage, users, rules), segment, ordered)


def funnel_by_segment(
    usage: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Return reach and conversion per feature and account type, including ``unknown``."""
    return (
        segment_tiers(usage, users, rules)
        .groupBy("feature", "user_type")
        .agg(*tier_reach_aggregates())
        .select("*", *map(conversion_to, EARNED_TIERS))
    )


def conversion_intervals(
    usage: DataFrame, confidence: float = 0.95, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Return each feature's power-user conversion rate with its Wilson score interval.

    A feature with three users can rank first by chance. Comparing features by the lower bound,
    ``pct_low``, accounts for sample size.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    user_count = col("total_ever_used")
    conversions = col("reached_power_user")
    midpoint = (conversions + z**2 / 2) / (user_count + z**2)
    margin = (
        z
        * sqrt(conversions / user_count * (user_count - conversions) + z**2 / 4)
        / (user_count + z**2)
    )
    return (
        pair_tiers(usage, rules)
        .groupBy("feature")
        .agg(*tier_reach_aggregates())
        .select(
            "feature",
            user_count,
            conversions,
            conversion_to(Tier.POWER_USER),
            F.round(100 * (midpoint - margin), 1).alias("pct_low"),
            F.round(100 * (midpoint + margin), 1).alias("pct_high"),
        )
    )


def uses_after_first_use(usage: DataFrame, days: int) -> DataFrame:
    """Return daily counts from each pair's first use date through ``days`` days later."""
    return (
        daily_counts(usage)
        .repartition("user_id")
        .withColumn(
            "age",
            days_between(F.min("event_date").over(user_feature_window()), "event_date"),
        )
        .filter(col("age") <= days)
        .drop("age")
    )


def uses_since_signup(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Join daily counts to users with a signup date and add ``days_since_signup``."""
    return (
        daily_counts(usage)
        .join(users.filter(col("signup_date").isNotNull()), "user_id")
        .withColumn("days_since_signup", days_between("signup_date", "event_date"))
    )


def conversion_within_days(
    usage: DataFrame,
    users: DataFrame,
    days: int = 30,
    rules: TierRules = DEFAULT_TIER_RULES,
    segment: str = TRIAL,
) -> DataFrame:
    """Compute the funnel from usage within ``days`` days of each pair's first use."""
    return _aggregate_conversion(
        segment_tiers(uses_after_first_use(usage, days), users, rules), segment
    )


def conversion_from_signup(
    usage: DataFrame,
    users: DataFrame,
    days: int = 30,
    rules: TierRules = DEFAULT_TIER_RULES,
    segment: str = TRIAL,
) -> DataFrame:
    """Compute the funnel from usage within ``days`` days after each account's signup."""
    early_usage = uses_since_signup(usage, users).filter(
        col("days_since_signup").between(0, days)
    )
    return _aggregate_conversion(
        pair_tiers(early_usage, rules, carry=["user_type"], by_user=True), segment
    )


def _aggregate_conversion(tiers: DataFrame, segment: str) -> DataFrame:
    counts = tiers.groupBy("feature").agg(
        *tier_reach_aggregates(), *segment_reach_aggregates(segment)
    )
    base_columns = ["feature", *REACH_COLUMNS]
    return counts.select(
        *base_columns,
        conversion_to(Tier.POWER_USER),
        *counts.drop(*base_columns).columns,
    )


def first_use_dropoff(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Count each feature's users who never left the first tier and those active on only one day."""
    return (
        lifetime_totals(usage)
        .groupBy("feature")
        .agg(
            count("*").alias("total_ever_used"),
            count_if(col("total_uses") < rules.occasional_uses).alias(
                "still_first_use"
            ),
            count_if(col("first_use_date") == col("last_use_date")).alias(
                "single_day_users"
            ),
        )
        .withColumns(
            {
                "still_first_use_pct": safe_percent(
                    "still_first_use", "total_ever_used"
                ),
                "single_day_pct": safe_percent("single_day_users", "total_ever_used"),
            }
        )
    )


def signup_cohort_funnel(
    usage: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Compute the funnel per feature and signup month, to compare newer and older cohorts."""
    user_cohorts = users.select(
        "user_id", month_start("signup_date").alias("signup_month")
    ).dropna()
    cohort_sizes = user_cohorts.groupBy("signup_month").agg(
        count("*").alias("cohort_users")
    )
    return (
        pair_tiers(usage, rules, by_user=True)
        .join(user_cohorts, "user_id")
        .groupBy("signup_month", "feature")
        .agg(*tier_reach_aggregates())
        .join(cohort_sizes, "signup_month")
        .select("signup_month", "feature", "cohort_users", *REACH_COLUMNS)
        .withColumn("pct_to_power_user", conversion_to(Tier.POWER_USER))
    )
