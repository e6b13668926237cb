"""Tier progression for user-feature pairs: history, transitions and time to reach each tier."""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    greatest,
    lag,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    product,
    sequence,
    transform,
    try_divide,
    when,
)

from tierwise.functions.dates import (
    month_start,
    days_between,
    calendar_months_between,
    week_start,
)
from tierwise.functions.measures import (
    default_if_missing,
    histogram_median,
    safe_percent,
    sum_if,
)
from tierwise.functions.series import (
    USER_FEATURE_KEY,
    daily_window,
    running_total,
    cumulative_window,
)
from tierwise.functions.tiers import (
    EARNED_TIERS,
    DEFAULT_TIER_RULES,
    Tier,
    TierRules,
    reached_tier,
)
from tierwise.operators.activity import daily_series
from tierwise.operators.tiers import with_tier
from tierwise.operators.timeline import filter_as_of, with_as_of

NO_TIER = "none"


def daily_tier_status(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Return daily counts per pair with end-of-day ``cumulative_uses``, ``active_weeks`` and tier.

    ``previous_tier`` is the pair's tier on its previous active date, or null on its first.
    """
    return with_tier_status(daily_series(usage), rules)


def with_tier_status(
    daily_counts: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Compute `daily_tier_status` from counts already aggregated to one row per pair and date."""
    previous_date = lag("event_date").over(daily_window())
    is_new_week = previous_date.isNull() | (previous_date < week_start("event_date"))
    cumulative_counts = (
        daily_counts.withColumn("opens_week", is_new_week.cast("long"))
        .withColumns(
            {
                "cumulative_uses": running_total("daily_uses", daily_window()),
                "active_weeks": running_total("opens_week", daily_window()),
            }
        )
        .drop("opens_week")
    )
    daily_tiers = with_tier(cumulative_counts, rules, uses="cumulative_uses")
    return daily_tiers.withColumn(
        "previous_tier", lag("adoption_tier").over(daily_window())
    )


def tier_history(usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """Return each pair's end-of-day tier for every active date and for the previous active date."""
    return daily_tier_status(usage, rules).select(
        *USER_FEATURE_KEY,
        "event_date",
        "cumulative_uses",
        "active_weeks",
        "adoption_tier",
        "previous_tier",
    )


def tier_spells(history: DataFrame) -> DataFrame:
    """Convert `tier_history` to SCD Type 2 intervals. ``valid_to`` is exclusive, or null if open."""
    changes = history.filter(~col("adoption_tier").eqNullSafe(col("previous_tier")))
    return changes.select(
        *USER_FEATURE_KEY,
        "adoption_tier",
        col("event_date").alias("valid_from"),
        lead("event_date").over(daily_window()).alias("valid_to"),
    )


def tier_milestones(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Return each pair's first and last use dates, plus a days-to-reach column per earned tier.

    A tier is reached on the first date the pair is at or above it, even if it later drops below.
    """
    event_date = col("event_date")
    reached_dates = {
        tier.label: F.min(when(reached_tier(tier), event_date)) for tier in EARNED_TIERS
    }
    return (
        daily_tier_status(usage, rules)
        .groupBy(*USER_FEATURE_KEY)
        .agg(
            F.min(event_date).alias("first_use_date"),
            F.max(event_date).alias("last_use_date"),
            *[
                days_between(F.min(event_date), day).alias(label)
                for label, day in reached_dates.items()
            ],
        )
    )


def _count_pairs_by_days_to_tier(usage: DataFrame, rules: TierRules) -> DataFrame:
    """Count pairs by feature, tier and days to reach it. Every pair reaches first use on day 0."""
    return (
        tier_milestones(usage, rules)
        .withColumn(Tier.FIRST_USE.label, lit(0))
        .unpivot(
            "feature",
            [tier.label for tier in Tier],
            "adoption_tier",
            "days_since_first_use",
        )
        .dropna()
        .groupBy("feature", "adoption_tier", "days_since_first_use")
        .agg(count("*").alias("users_reached"))
    )


def time_to_tier(usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """Count users who ever reached each earned tier per feature, with the median days taken."""
    return (
        _count_pairs_by_days_to_tier(usage, rules)
        .filter(col("adoption_tier") != Tier.FIRST_USE.label)
        .groupBy("feature", "adoption_tier")
        .agg(
            F.sum("users_reached").alias("users_reached"),
            histogram_median("days_since_first_use", "users_reached").alias(
                "median_days"
            ),
        )
    )


def adoption_curve(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Compute each feature's cumulative share of users reaching a tier, by days since first use."""
    is_first_use = col("adoption_tier") == Tier.FIRST_USE.label
    total_users = F.sum(when(is_first_use, col("users_reached"))).over(
        Window.partitionBy("feature")
    )
    tenure_window = Window.partitionBy("feature", "adoption_tier").orderBy(
        "days_since_first_use"
    )
    return (
        _count_pairs_by_days_to_tier(usage, rules)
        .withColumn("everyone", total_users)
        .filter(~is_first_use)
        .withColumn("cumulative_users", running_total("users_reached", tenure_window))
        .withColumn("cumulative_pct", safe_percent("cumulative_users", "everyone"))
        .drop("everyone")
    )


def time_to_power_survival(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES, as_of: date | None = None
) -> DataFrame:
    """Estimate the probability of becoming a power user, by feature and days since first use.

    Uses the Kaplan-Meier estimator. Unlike in `adoption_curve`, recent users are right-censored:
    they count only for the days they have been observed.
    """
    days_to_power = col(Tier.POWER_USER.label)
    censored_start = when(days_to_power.isNull(), col("first_use_date"))
    outcomes = (
        tier_milestones(filter_as_of(usage, as_of), rules)
        .groupBy("feature", days_to_power, censored_start.alias("waiting_since"))
        .agg(count("*").alias("pairs"), F.max("last_use_date").alias("last_use_date"))
    )
    duration = coalesce(days_to_power, days_between("waiting_since", "as_of"))
    feature_window = Window.partitionBy("feature")
    tenure = col("days_since_first_use")
    survival = product(1 - col("converted") / col("at_risk"))
    return (
        with_as_of(outcomes, "last_use_date", as_of)
        .groupBy("feature", duration.alias("days_since_first_use"))
        .agg(
            F.sum("pairs").alias("pairs"),
            sum_if(days_to_power.isNotNull(), "pairs").alias("converted"),
        )
        .withColumn(
            "at_risk", running_total("pairs", feature_window.orderBy(tenure.desc()))
        )
        .filter(col("converted") > 0)
        .select(
            "feature",
            tenure,
            "at_risk",
            "converted",
            (
                1 - survival.over(cumulative_window(feature_window.orderBy(tenure)))
            ).alias("conversion_probability"),
        )
    )


def monthly_tier_transitions(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES, as_of: date | None = None
) -> DataFrame:
    """Count month-over-month tier transitions per feature, including pairs that kept their tier."""
    # Month-end tiers depend only on each event's week and month, so truncate dates to that grain.
    truncated_date = greatest(week_start("event_date"), month_start("event_date"))
    transitions = (
        daily_tier_status(
            filter_as_of(usage, as_of).withColumn("event_date", truncated_date), rules
        )
        .withColumn("month", month_start("event_date"))
        .withColumn("next_month", lead("month").over(daily_window()))
        .filter(~col("month").eqNullSafe(col("next_month")))
        .withColumn("from_tier", lag("adoption_tier", 1, NO_TIER).over(daily_window()))
        .groupBy("feature", "month", "next_month", "from_tier", "adoption_tier")
        .count()
    )
    # Forward-fill idle months after aggregating, so rows are exploded per group, not per pair.
    idle_months = calendar_months_between(
        "month", coalesce(add_months("next_month", -1), "as_of")
    )
    from_tier = when(col("idle") == 0, col("from_tier")).otherwise(col("adoption_tier"))
    return (
        with_as_of(transitions, "month", as_of)
        .withColumn("idle", explode(sequence(lit(0), idle_months)))
        .groupBy(
            "feature",
            add_months("month", "idle").alias("month_start"),
            from_tier.alias("from_tier"),
            col("adoption_tier").alias("to_tier"),
        )
        .agg(F.sum("count").alias("user_count"))
    )


def tier_mix_projection(
    usage: DataFrame,
    months: int = 12,
    rules: TierRules = DEFAULT_TIER_RULES,
    as_of: date | None = None,
) -> DataFrame:
    """Project each feature's users per tier over the next ``months``, assuming no new users.

    The feature's observed monthly transitions are treated as a Markov chain over the four tiers.
    """
    tiers = [tier.label for tier in Tier]
    source = col("from_tier")
    target = col("to_tier")

    def estimate_probability(from_tier: str, to_tier: str) -> Column:
        transition_count = sum_if(
            (source == from_tier) & (target == to_tier), "user_count"
        )
        probability = try_divide(
            transition_count, sum_if(source == from_tier, "user_count")
        )
        return default_if_missing(probability, float(from_tier == to_tier))

    # Every transition into a tier is followed by one out of it, except in the latest month.
    current_mix = [
        sum_if(target == t, "user_count") - sum_if(source == t, "user_count")
        for t in tiers
    ]
    transition_matrix = array(
        [array([estimate_probability(src, dst) for src in tiers]) for dst in tiers]
    )
    markov_chains = (
        monthly_tier_transitions(usage, rules, as_of)
        .groupBy("feature")
        .agg(array(current_mix).alias("mix"), transition_matrix.alias("inflows"))
    )

    def append_next_month(acc: Column, _: Column) -> Column:
        mix = element_at(acc, -1)
        next_mix = transform(
            "inflows",
            lambda probs: reduce(add, [mix[i] * probs[i] for i in range(len(tiers))]),
        )
        return concat(acc, array(next_mix))

    initial_state = array("mix").cast("array<array<double>>")
    projection = aggregate(
        array_repeat(lit(0), months), initial_state, append_next_month
    )
    users_by_tier = map_from_arrays(lit(tiers), "mix")
    return (
        markov_chains.select(
            "feature", posexplode(projection).alias("months_ahead", "mix")
        )
        .filter(col("months_ahead") > 0)
        .select(
            "feature",
            col("months_ahead").cast("long"),
            explode(users_by_tier).alias("adoption_tier", "expected_users"),
        )
    )
