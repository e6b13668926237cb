"""Weekly time series: running totals, week-over-week trends and streaks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)

from tierwise.functions.dates import shift_date, days_between, weeks_between, week_start
from tierwise.functions.measures import default_if_missing
from tierwise.functions.series import (
    USER_FEATURE_KEY,
    weekly_window,
    growth_streak,
    lagged_uses,
    lead_uses,
    row_number_over,
    recency_rank,
    running_total,
    trend_label,
)
from tierwise.functions.tiers import (
    DEFAULT_TIER_RULES,
    TierRules,
    tier_label,
    tier_rank,
)
from tierwise.operators.activity import active_weeks, weekly_activity, weekly_counts
from tierwise.operators.timeline import (
    fill_calendar,
    filter_as_of,
    with_as_of,
    zero_if_idle,
)

USES = "uses_this_week"
PAIR_WEEK = (*USER_FEATURE_KEY, "week_start")


def weekly_usage(usage: DataFrame, ordered: bool = False) -> DataFrame:
    """Return usage per user, feature and active week, with a running total and sequence number.

    ``ordered`` sorts by user, feature and week.
    """
    weeks = weekly_counts(usage).withColumns(
        {
            "cumulative_uses_to_date": running_total(USES, weekly_window()),
            "week_number": row_number_over(weekly_window()),
        }
    )
    return weeks.orderBy(*PAIR_WEEK) if ordered else weeks


def with_trend(weekly: DataFrame) -> DataFrame:
    """Add each week's running total, previous and next usage, delta, trend and growth streak."""
    weeks = weekly.withColumns(
        {
            "cumulative_uses": running_total(USES, weekly_window()),
            "previous": lagged_uses(USES, weekly_window(), default=None),
            "next_week_uses": lead_uses(USES, weekly_window()),
            "two_week_growth_streak": growth_streak(USES, weekly_window()),
        }
    )
    return weeks.select(
        *weekly.columns,
        "cumulative_uses",
        default_if_missing("previous").alias("prev_week_uses"),
        "next_week_uses",
        (col(USES) - default_if_missing("previous")).alias("wow_delta"),
        trend_label(USES, "previous").alias("usage_trend"),
        "two_week_growth_streak",
    )


def weekly_trend(usage: DataFrame, ordered: bool = False) -> DataFrame:
    """Compare each active week of a pair with its previous and next active weeks, ignoring gaps.

    ``ordered`` sorts by user, feature and week.
    """
    weeks = with_trend(weekly_counts(usage))
    return weeks.orderBy(*PAIR_WEEK) if ordered else weeks


def dense_weekly_trend(usage: DataFrame, until: date | None = None) -> DataFrame:
    """Return `weekly_trend` with gaps zero-filled, up to the pair's last week or to ``until``."""
    weeks = fill_calendar(
        weekly_counts(filter_as_of(usage, until)),
        USER_FEATURE_KEY,
        "week_start",
        7,
        until,
    )
    return with_trend(weeks.select(*PAIR_WEEK, zero_if_idle(USES).alias(USES)))


def previous_calendar_week(usage: DataFrame) -> DataFrame:
    """Return each pair's active weeks that directly follow another, with the usage of both."""
    is_consecutive = (
        days_between(lag("week_start").over(weekly_window()), "week_start") == 7
    )
    return (
        weekly_counts(usage)
        .withColumn(
            "prev_week_uses", when(is_consecutive, lagged_uses(USES, weekly_window()))
        )
        .filter(col("prev_week_uses").isNotNull())
    )


def fill_week_spine(spine: DataFrame, weekly: DataFrame) -> DataFrame:
    """Left join ``weekly`` usage onto ``spine``, filling missing counts with 0."""
    return spine.join(weekly, list(PAIR_WEEK), "left").withColumn(
        USES, default_if_missing(USES)
    )


def product_week_usage(usage: DataFrame) -> DataFrame:
    """Return zero-filled usage per user-feature pair for every week the user used any feature.

    The spine is generated within each user's existing partition, so the filled rows, which far
    outnumber the active ones, are never shuffled. The collected arrays hold one entry per week.
    """
    product_weeks = collect_set("week_start").over(Window.partitionBy("user_id"))
    pairs = (
        weekly_counts(usage)
        .withColumn("product_weeks", product_weeks)
        .groupBy(*USER_FEATURE_KEY)
        .agg(
            any_value("product_weeks").alias("product_weeks"),
            map_from_entries(collect_list(struct("week_start", USES))).alias("uses"),
        )
    )
    return pairs.withColumn("week_start", explode("product_weeks")).select(
        *PAIR_WEEK, default_if_missing(try_element_at("uses", "week_start")).alias(USES)
    )


def nth_latest_week(weekly: DataFrame, n: int = 1) -> DataFrame:
    """Return each pair's ``n``-th latest active week, omitting pairs with fewer weeks."""
    return (
        weekly.withColumn("recency", recency_rank())
        .filter(col("recency") == n)
        .drop("recency")
    )


def recent_weeks(usage: DataFrame) -> DataFrame:
    """Compute each user-feature pair's lifetime totals and last three active weeks in one pass.

    ``prev_week_start``, ``prev_week_uses`` and ``earlier_week_uses`` are null if the pair has too
    few active weeks.
    """
    lookback_cols = {
        "this_week_uses": col(USES),
        "prev_week_start": lag("week_start").over(weekly_window()),
        "prev_week_uses": lagged_uses(USES, weekly_window(), default=None),
        "earlier_week_uses": lagged_uses(USES, weekly_window(), 2, default=None),
    }
    return (
        weekly_activity(usage)
        .withColumns(lookback_cols)
        .groupBy(*USER_FEATURE_KEY)
        .agg(
            F.sum(USES).alias("total_uses"),
            F.sum("active_days").alias("active_days"),
            count("*").alias("active_weeks"),
            F.min("first_use_date").alias("first_use_date"),
            F.max("last_use_date").alias("last_use_date"),
            *[max_by(name, "week_start").alias(name) for name in lookback_cols],
        )
    )


def with_latest_trend(recent: DataFrame) -> DataFrame:
    """Add the delta and trend between each pair's last two active weeks to `recent_weeks`."""
    prev_uses = default_if_missing("prev_week_uses")
    return recent.withColumns(
        {
            "wow_delta": col("this_week_uses") - prev_uses,
            "usage_trend": trend_label(
                "this_week_uses", "prev_week_uses", first="new_this_week"
            ),
            "prev_week_uses": prev_uses,
        }
    )


def attach_recent_weeks(pairs: DataFrame, usage: DataFrame) -> DataFrame:
    """Add usage for each pair's last two active weeks, filling missing counts with 0."""
    usage_cols = ["this_week_uses", "prev_week_uses"]
    recent = recent_weeks(usage).select(*USER_FEATURE_KEY, *usage_cols)
    return pairs.join(recent, list(USER_FEATURE_KEY), "left").fillna(0, usage_cols)


def current_week_trend(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES, as_of: date | None = None
) -> DataFrame:
    """Compare the ``as_of`` calendar week with the week before for every pair, even if inactive."""
    recent = recent_weeks(filter_as_of(usage, as_of)).drop(
        "active_days", "earlier_week_uses"
    )
    current_week = week_start("as_of")
    current_uses, prev_uses = (
        when(week_start("last_use_date") == week, col("this_week_uses"))
        .when(col("prev_week_start") == week, col("prev_week_uses"))
        .otherwise(0)
        for week in (current_week, shift_date(current_week, -7))
    )
    return with_as_of(recent, "last_use_date", as_of).select(
        *USER_FEATURE_KEY,
        "total_uses",
        days_between("first_use_date", "as_of").alias("days_since_first_use"),
        tier_label(tier_rank("total_uses", "active_weeks", rules)).alias(
            "current_tier"
        ),
        prev_uses.alias("prev_week_uses"),
        current_uses.alias("this_week_uses"),
        trend_label(
            current_uses, when(col("first_use_date") < current_week, prev_uses)
        ).alias("trend"),
    )


def weekly_streaks(usage: DataFrame) -> DataFrame:
    """Return each pair's longest streak of active weeks and its longest gap between streaks."""
    weeks = active_weeks(usage).select(
        *PAIR_WEEK,
        # Gaps and islands: subtracting one week per row gives a constant date within each streak.
        shift_date("week_start", -7 * row_number_over(weekly_window())).alias("streak"),
        (
            weeks_between(lag("week_start").over(weekly_window()), "week_start") - 1
        ).alias("idle_before"),
    )
    streaks = weeks.groupBy(*USER_FEATURE_KEY, "streak").agg(
        count("*").alias("weeks"),
        F.min("week_start").alias("start"),
        F.max("idle_before").alias("idle_before"),
    )
    return streaks.groupBy(*USER_FEATURE_KEY).agg(
        F.sum("weeks").alias("active_weeks"),
        count("*").alias("streak_count"),
        F.max("weeks").alias("longest_streak_weeks"),
        F.min(struct(-col("weeks"), "start"))["start"].alias("longest_streak_start"),
        default_if_missing(F.max("idle_before")).alias("longest_break_weeks"),
    )


def weekly_trend_mix(usage: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count new, returning, increasing, flat, decreasing and lapsed users per feature and week."""
    is_returning = (
        days_between(lag("week_start").over(weekly_window()), "week_start") > 7
    )
    trend = when(is_returning, "returning").otherwise(
        trend_label(USES, lagged_uses(USES, weekly_window(), default=None))
    )
    aggregations = {"active_users": count("*")} | {
        f"{name}_users": count_if(col("movement") == name)
        for name in ("new", "returning", "increasing", "flat", "decreasing")
    }
    active_counts = (
        weekly_counts(filter_as_of(usage, as_of))
        .withColumn("movement", trend)
        .groupBy("feature", "week_start")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .transform(with_as_of, "week_start", as_of)
    )
    # Keep only the first week of each gap, to report the users who lapsed from the week before.
    weeks = (
        fill_calendar(active_counts, ["feature"], "week_start", 7, col("as_of"))
        .filter(col("idle_periods") <= 1)
        .select(
            "feature",
            "week_start",
            *[zero_if_idle(name).alias(name) for name in aggregations],
        )
    )
    prev_active_users = lagged_uses(
        "active_users", Window.partitionBy("feature").orderBy("week_start")
    )
    retained_users = (
        col("increasing_users") + col("flat_users") + col("decreasing_users")
    )
    return weeks.withColumn("lapsed_users", prev_active_users - retained_users)
