"""Streaming aggregations over usage events. Each micro-batch writes only the rows it changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from tierwise.functions.dates import to_event_date, shift_date, week_start
from tierwise.functions.measures import rounded_ratio
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.functions.tiers import DEFAULT_TIER_RULES, TierRules
from tierwise.incremental.base import add_stored_counts
from tierwise.operators.funnel import REACH_COLUMNS, tier_reach_aggregates
from tierwise.operators.segments import with_segment
from tierwise.operators.tiers import with_tier
from tierwise.sources.store import Commit, Table, TableStore
from tierwise.streaming.sink import write_to_store

LIVE_TIERS = Table(
    "live_tiers",
    "user_id string, feature string, total_uses bigint, active_days bigint, active_weeks bigint, "
    "first_use_date date, last_use_date date, adoption_tier string",
    key=USER_FEATURE_KEY,
    bucket_by=USER_FEATURE_KEY,
)
# The segment and tier under which the funnel counts each user-feature pair.
FUNNEL_MEMBERS = Table(
    "funnel_members",
    "user_id string, feature string, tier_rank bigint, user_type string",
    key=USER_FEATURE_KEY,
    bucket_by=USER_FEATURE_KEY,
)
# Snapshot of the users at stream start, bucketed to avoid shuffling it in each micro-batch.
SEGMENTS = Table("segments", "user_id string, user_type string", bucket_by=("user_id",))
SEGMENT_FUNNEL = Table(
    "segment_funnel",
    "feature string, user_type string, total_ever_used bigint, reached_occasional bigint, "
    "reached_regular bigint, reached_power_user bigint",
)
ROLLING_USAGE = Table(
    "rolling_usage",
    "feature string, window_end_date date, window_uses bigint, avg_daily_uses double",
    key=("feature", "window_end_date"),
)


def live_tiers(events: DataFrame, rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """Compute each user-feature pair's lifetime metrics and tier as a streaming aggregation.

    The state per pair is a count and a set of active dates. The set has at most one entry per day
    and is merged map-side, so a high-volume user needs no more state than a once-a-day user.
    """
    usage_df = events.groupBy(*USER_FEATURE_KEY).agg(
        count("*").alias("total_uses"),
        collect_set(to_event_date("event_time")).alias("dates"),
    )
    metrics = {
        "active_days": size("dates"),
        "active_weeks": size(array_distinct(transform("dates", week_start))),
        "first_use_date": array_min("dates"),
        "last_use_date": array_max("dates"),
    }
    return with_tier(usage_df.withColumns(metrics).drop("dates"), rules)


def start_tiers_stream(
    events: DataFrame,
    store: TableStore,
    rules: TierRules = DEFAULT_TIER_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts changed user-feature pairs into `LIVE_TIERS`."""

    def upsert_tiers(commit: Commit, updates_df: DataFrame) -> None:
        commit.pin(rules=rules)
        commit.upsert(LIVE_TIERS, updates_df)

    return write_to_store(live_tiers(events, rules), store, upsert_tiers, interval)


def start_segment_funnel_stream(
    events: DataFrame,
    users: DataFrame,
    store: TableStore,
    rules: TierRules = DEFAULT_TIER_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `SEGMENT_FUNNEL`, with segments from a static user table.

    For each changed user-feature pair, subtract its old contribution and add its new one. The
    funnel is never fully recomputed, and a user downgraded from regular also leaves that stage.
    """
    group_cols, is_first_batch = ["feature", "user_type"], True

    def update_funnel(commit: Commit, updates_df: DataFrame) -> None:
        nonlocal is_first_batch
        commit.pin(rules=rules)
        if is_first_batch:
            commit.replace(SEGMENTS, users)
            is_first_batch = False
        updates_df = commit.hold(updates_df.select(*USER_FEATURE_KEY, "tier_rank"))
        previous_df = commit.lookup(FUNNEL_MEMBERS, updates_df)
        members_df = with_segment(updates_df, commit.lookup(SEGMENTS, updates_df))
        current_df = commit.upsert(FUNNEL_MEMBERS, members_df)
        old_counts_df, new_counts_df = (
            df.groupBy(group_cols).agg(*tier_reach_aggregates())
            for df in (previous_df, current_df)
        )
        funnel_df = (
            commit.read(SEGMENT_FUNNEL)
            .unionByName(new_counts_df)
            .unionByName(
                old_counts_df.withColumns({name: -col(name) for name in REACH_COLUMNS})
            )
            .groupBy(group_cols)
            .agg(*[F.sum(name).alias(name) for name in REACH_COLUMNS])
        )
        commit.replace(SEGMENT_FUNNEL, funnel_df.filter("total_ever_used > 0"))

    return write_to_store(live_tiers(events, rules), store, update_funnel, interval)


def start_rolling_usage_stream(
    events: DataFrame, store: TableStore, days: int = 7, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `ROLLING_USAGE` with sliding-window usage counts per feature.

    Windows span ``days`` days and slide by one day. Each micro-batch is pre-aggregated by feature
    and date, so only the daily counts are exploded into windows.
    """

    def update_rolling_usage(commit: Commit, batch_df: DataFrame) -> None:
        commit.pin(days=days)
        batch_counts_df = (
            batch_df.groupBy("feature", to_event_date("event_time").alias("event_date"))
            .count()
            .withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
            .groupBy(
                "feature",
                shift_date("event_date", col("ahead")).alias("window_end_date"),
            )
            .agg(F.sum("count").alias("window_uses"))
        )
        totals_df = add_stored_counts(
            batch_counts_df,
            commit.read(ROLLING_USAGE),
            ROLLING_USAGE.key,
            ["window_uses"],
        )
        avg_daily_uses = rounded_ratio("window_uses", lit(days), 2)
        commit.upsert(
            ROLLING_USAGE, totals_df.withColumn("avg_daily_uses", avg_daily_uses)
        )

    return write_to_store(events, store, update_rolling_usage, interval)
