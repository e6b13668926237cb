"""Streaming jobs. Each processes all available data, stops, and returns its persisted result.

When rerun with the same ``out_dir``, a job reads only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tierwise.incremental.alerts import DormancyAlerts, PowerUserAlerts
from tierwise.incremental.counts import DailyActiveUsers
from tierwise.incremental.tiers import WeeklyTrend
from tierwise.plans.inputs import (
    event_batches,
    open_store,
    read_raw_table,
    get_tier_rules,
    read_usage_stream,
    read_user_accounts,
)
from tierwise.settings import Source
from tierwise.streaming import aggregates, csv_ingest
from tierwise.streaming.sink import start_batch_merge_stream, start_event_merge_stream


def stream_csv_ingest(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest each event CSV file exactly once as it arrives, and return per-file counts.

    The archived files are replayed in two batches. The stream stops after each and resumes from
    its checkpoint.
    """
    store = open_store(spark, out_dir, "csv-stream")
    csv_ingest.replay_archive(read_raw_table(spark, source, "event_csv_lines"), store)
    return csv_ingest.summarise_ingest(store)


def stream_daily_counts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily usage and active user counts per feature from an at-least-once feed."""
    daily_active_users = DailyActiveUsers(open_store(spark, out_dir, "daily-audience"))
    start_batch_merge_stream(
        event_batches(spark, source, streamed=True), daily_active_users
    ).awaitTermination()
    return daily_active_users.read()


def stream_weekly_trend(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Maintain each user's week-over-week trend, correcting it for late-arriving events."""
    trend = WeeklyTrend(open_store(spark, out_dir, "weekly-trend"))
    start_event_merge_stream(read_usage_stream(spark, source), trend).awaitTermination()
    return trend.read()


def stream_rolling_usage(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Maintain a seven-day rolling total and average of usage per feature."""
    store = open_store(spark, out_dir, "rolling-usage")
    aggregates.start_rolling_usage_stream(
        read_usage_stream(spark, source), store
    ).awaitTermination()
    return store.read(aggregates.ROLLING_USAGE)


def stream_tier_table(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Maintain each user's lifetime tier per feature."""
    store = open_store(spark, out_dir, "live-tiers")
    events = read_usage_stream(spark, source)
    aggregates.start_tiers_stream(
        events, store, get_tier_rules(source)
    ).awaitTermination()
    return store.read(aggregates.LIVE_TIERS)


def stream_segment_funnel(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Maintain the adoption funnel per feature and segment."""
    store = open_store(spark, out_dir, "segment-funnel")
    events = read_usage_stream(spark, source)
    users = read_user_accounts(spark, source)
    aggregates.start_segment_funnel_stream(
        events, users, store, get_tier_rules(source)
    ).awaitTermination()
    return store.read(aggregates.SEGMENT_FUNNEL)


def stream_power_user_alerts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Emit a single alert when a user becomes a power user of a feature."""
    alerts = PowerUserAlerts(
        open_store(spark, out_dir, "power-user-alerts"), get_tier_rules(source)
    )
    start_event_merge_stream(
        read_usage_stream(spark, source), alerts
    ).awaitTermination()
    return alerts.read()


def stream_dormancy_alerts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Open an alert when a regular user is inactive on a feature for 14 days; close it on return."""
    alerts = DormancyAlerts(
        open_store(spark, out_dir, "dormancy-alerts"), rules=get_tier_rules(source)
    )
    start_event_merge_stream(
        read_usage_stream(spark, source), alerts
    ).awaitTermination()
    return alerts.read()
