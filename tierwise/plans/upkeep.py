"""Incremental jobs that initialize tables from historical data, then merge new batches."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.dates import to_event_date
from tierwise.incremental.base import IncrementalView, split_by_time
from tierwise.incremental.counts import DailyCounts, PublishedWeeks
from tierwise.incremental.erasure import RETENTION_DAYS, RetainedUsage
from tierwise.incremental.event_log import EventLog
from tierwise.incremental.nightly import NightlyAdoption
from tierwise.incremental.tiers import TierHistory, TierTable
from tierwise.incremental.users import UserTable
from tierwise.operators import onboarding
from tierwise.plans.inputs import (
    event_batches,
    open_store,
    read_raw_table,
    get_tier_rules,
    read_usage_log,
    read_user_accounts,
    user_updates,
)
from tierwise.settings import Source


def merge_daily_counts(
    spark: SparkSession, source: Source, out_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Merge new, late-arriving and redelivered batches into the daily counts."""
    counts = DailyCounts(open_store(spark, out_dir, "daily-counts"))
    _merge_increments(counts, source, increments)
    return counts.read()


def incremental_tier_refresh(
    spark: SparkSession, source: Source, out_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Refresh stored tiers from new batches and report which users changed tier."""
    tiers = TierTable(open_store(spark, out_dir, "tiers"), rules=get_tier_rules(source))
    _merge_increments(tiers, source, increments)
    return tiers.read()


def tier_spells(
    spark: SparkSession, source: Source, out_dir: str | None = None, increments: int = 1
) -> DataFrame:
    """Maintain the periods each user spent in each tier, for point-in-time lookups."""
    history = TierHistory(
        open_store(spark, out_dir, "tier-spells"), rules=get_tier_rules(source)
    )
    _merge_increments(history, source, increments)
    return history.read()


def tier_at_upgrade(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Look up each trial user's tier per feature at upgrade time in the tier history."""
    users = read_user_accounts(spark, source)
    updates = user_updates(spark, source)
    return onboarding.tier_at_upgrade(
        tier_spells(spark, source, out_dir), users, updates
    )


def late_week_restatement(
    spark: SparkSession, source: Source, out_dir: str | None = None, increments: int = 1
) -> DataFrame:
    """Restate published weekly metrics for late-arriving events and return the changed weeks."""
    weeks = PublishedWeeks(open_store(spark, out_dir, "published-weeks"))
    _merge_increments(weeks, source, increments)
    return weeks.restatements()


def upsert_users(
    spark: SparkSession, source: Source, out_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Upsert new and changed accounts from the change feed into the user table."""
    users = UserTable(open_store(spark, out_dir, "users"))
    users.start(read_user_accounts(spark, source))
    for increment in split_by_time(
        user_updates(spark, source), "updated_at", increments
    ):
        users.merge(increment)
    return users.read()


def nightly_adoption_run(
    spark: SparkSession, source: Source, out_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Ingest event batches and account updates, and snapshot the key metrics as of each night."""
    nightly = NightlyAdoption(
        open_store(spark, out_dir, "nightly"), get_tier_rules(source)
    )
    nightly.start(read_usage_log(spark, source), read_user_accounts(spark, source))
    batches = event_batches(spark, source).withColumn(
        "run_date", to_event_date("exported_at")
    )
    for increment in split_by_time(batches, "run_date", increments):
        nightly.advance(increment, user_updates(spark, source))
    return nightly.read()


def compact_event_log(
    spark: SparkSession, source: Source, out_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Append batches to a typed event table partitioned by month, then compact small files."""
    event_log = EventLog(open_store(spark, out_dir, "event-log"))
    event_log.start(read_raw_table(spark, source, "feature_events"))
    batches = read_raw_table(spark, source, "event_batches")
    for increment in split_by_time(batches, "exported_at", increments):
        event_log.merge(increment)
    event_log.compact()
    return event_log.read()


def erase_idle_users(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Erase users idle for 180 days from the stored tables, keeping anonymous lifetime totals."""
    retained_usage = RetainedUsage(
        open_store(spark, out_dir, "retained-usage"), get_tier_rules(source)
    )
    retained_usage.start(read_usage_log(spark, source))
    retained_usage.erase(retention_days)
    return retained_usage.lifetime_figures()


def _merge_increments(view: IncrementalView, source: Source, increments: int) -> None:
    spark = view.store.spark
    view.start(read_usage_log(spark, source))
    batches = event_batches(spark, source)
    for increment in split_by_time(batches, "exported_at", increments):
        view.merge(increment)
