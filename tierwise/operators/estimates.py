"""Low-cost approximations with known error: mergeable sketches and deterministic user sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tierwise.functions.dates import month_start, seconds_between, week_start
from tierwise.functions.measures import safe_percent
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.functions.tiers import DEFAULT_TIER_RULES, Tier, TierRules, in_tier
from tierwise.operators.activity import normalize_usage
from tierwise.operators.catalog import cross_join_features
from tierwise.operators.sequence import hourly_counts, sequence_events
from tierwise.operators.tiers import pair_tiers
from tierwise.session import checkpoint


def daily_user_sketches(usage: DataFrame, precision: int = 13) -> DataFrame:
    """Return total uses and a HyperLogLog sketch of users per feature and date.

    A sketch takes at most 2^``precision`` bytes; 13 gives a standard error of about 1.1%.
    """
    # Hash the id first: sketches ignore empty strings, which are valid user ids.
    sketch = hll_sketch_agg(xxhash64("user_id"), precision)
    return (
        normalize_usage(usage)
        .groupBy("feature", "event_date")
        .agg(F.sum("daily_uses").alias("total_uses"), sketch.alias("user_sketch"))
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Return uses and approximate distinct users per feature by week, month and all time."""
    period_starts = array(
        week_start("event_date"), month_start("event_date"), lit(None)
    )
    periods = map_from_arrays(lit(["week", "month", "all"]), period_starts)
    return (
        sketches.select("*", explode(periods).alias("grain", "period"))
        .groupBy("feature", "grain", "period")
        .agg(
            coalesce("period", F.min("event_date")).alias("period_start"),
            F.sum("total_uses").alias("total_uses"),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("approx_users"),
        )
        .drop("period")
    )


def approx_usage_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate per-feature percentiles of users' lifetime uses and of seconds between their uses.

    Each percentile is an observed value with a relative rank error of at most about 1/``accuracy``.
    """
    hourly_usage = hourly_counts(events)
    totals = hourly_usage.groupBy(*USER_FEATURE_KEY).agg(
        F.sum("uses").alias("total_uses")
    )
    gaps = (
        sequence_events(events, hourly_usage)
        .select(
            "feature",
            seconds_between("previous_time", "event_time").alias("gap_seconds"),
        )
        .dropna()
    )

    def compute_percentiles(df: DataFrame, measure: str) -> DataFrame:
        quantiles = percentile_approx(measure, [p / 100 for p in percentiles], accuracy)
        return df.groupBy("feature").agg(
            lit(measure).alias("measure"),
            count("*").alias("value_count"),
            *[quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)],
        )

    return compute_percentiles(totals, "total_uses").unionByName(
        compute_percentiles(gaps, "gap_seconds")
    )


def approx_audience_overlap(
    usage: DataFrame, catalog: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate the union and intersection user counts for each pair of used catalog features.

    The log is reduced to one theta sketch per feature, and only the sketches are combined. Counts
    are exact up to 2^``precision`` users; above that, 13 gives an error of about 1.1% of the union.
    """
    sketches = checkpoint(
        usage.groupBy("feature")
        .agg(theta_sketch_agg(xxhash64("user_id"), precision).alias("audience"))
        .join(catalog, "feature", "semi")
    )
    sketches_a, sketches_b = (
        sketches.toDF(f"feature_{side}", f"audience_{side}") for side in "ab"
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", precision)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        cross_join_features(sketches_a, sketches, "feature_b")
        .filter("feature_a < feature_b")
        .join(sketches_b, "feature_b")
        .select(
            "feature_a",
            "feature_b",
            union_size.alias("approx_either"),
            intersection_size.alias("approx_both"),
        )
        .withColumn("approx_both", least("approx_both", "approx_either"))
    )


def sample_users(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for about ``fraction`` of users, sampled deterministically by id and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample's fraction must be from 0 to 1, not {fraction}")
    uniform_hash = shiftrightunsigned(xxhash64("user_id", lit(seed)), 11) / 2**53
    return df.filter(uniform_hash < fraction)


def sampled_funnel(
    usage: DataFrame,
    catalog: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    rules: TierRules = DEFAULT_TIER_RULES,
) -> DataFrame:
    """Estimate power-user conversion per catalog feature from a user-level sample."""
    counts = (
        pair_tiers(sample_users(usage, fraction, seed), rules)
        .groupBy("feature")
        .agg(
            count("*").alias("sampled_users"),
            count_if(in_tier(Tier.POWER_USER)).alias("sampled_power_users"),
        )
    )
    return (
        catalog.select("feature")
        .join(counts, "feature", "left")
        .fillna(0, ["sampled_users", "sampled_power_users"])
        .withColumn(
            "pct_to_power_user", safe_percent("sampled_power_users", "sampled_users")
        )
    )
