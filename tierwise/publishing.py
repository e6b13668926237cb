"""End-to-end pipelines that read source data and publish reports for downstream consumers."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tierwise.functions.measures import default_if_missing
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.functions.tiers import DEFAULT_TIER_RULES, TierRules
from tierwise.operators.activity import (
    daily_counts,
    summarise_first_use,
    weekly_activity,
)
from tierwise.operators.funnel import summarise_funnel
from tierwise.operators.rolling import daily_rolling_usage
from tierwise.operators.segments import with_segment
from tierwise.operators.tiers import tier_classification, with_tier
from tierwise.operators.timeline import filter_as_of
from tierwise.operators.trends import weekly_trend, weekly_usage
from tierwise.sources.binding import (
    LOG_EVENT_MAPPING,
    LOG_USER_MAPPING,
    WAREHOUSE_EVENT_MAPPING,
    WAREHOUSE_USER_MAPPING,
    EventMapping,
    UserMapping,
    bind_events,
    bind_users,
)
from tierwise.sources.csv_files import load_events, load_users
from tierwise.sources.store import Commit, Table, TableStore

logger = logging.getLogger(__name__)

TIERS = "tier_classification"
FUNNEL = "adoption_funnel"
# Bucket by user and feature so the reports' windows and aggregations avoid another shuffle.
DAYS = Table("daily_counts", bucket_by=USER_FEATURE_KEY)
WEEKS = Table("weekly_activity", bucket_by=USER_FEATURE_KEY)

# The six reports in write order, each mapped to the column summed for its control total.
CONTROL_COLUMNS = {
    TIERS: "total_uses",
    FUNNEL: "total_ever_used",
    "first_use_summary": "total_lifetime_uses",
    "weekly_usage": "uses_this_week",
    "weekly_trend": "uses_this_week",
    "daily_rolling_usage": "daily_uses",
}


def run_from_csv(
    events_dir: str,
    users_dir: str,
    store: TableStore,
    rules: TierRules = DEFAULT_TIER_RULES,
) -> DataFrame:
    """Ingest both CSV exports, publish tiers and the funnel, and return the stored funnel.

    The typed tables, quarantine tables and reports are overwritten in one atomic commit.
    """
    with store.commit() as commit:
        events = load_events(commit, events_dir)
        _publish_adoption(
            commit, bind_events(events), load_users(commit, users_dir), rules
        )
    return store.read(FUNNEL)


def run_from_warehouse(
    event_table: DataFrame,
    user_table: DataFrame,
    store: TableStore,
    event_mapping: EventMapping = WAREHOUSE_EVENT_MAPPING,
    user_mapping: UserMapping = WAREHOUSE_USER_MAPPING,
    rules: TierRules = DEFAULT_TIER_RULES,
) -> DataFrame:
    """Map two warehouse tables, publish tiers and the funnel, and return the stored funnel."""
    events = bind_events(event_table, event_mapping)
    users = bind_users(user_table, user_mapping)
    with store.commit() as commit:
        _publish_adoption(commit, events, users, rules)
    return store.read(FUNNEL)


def publish_configured(
    events: DataFrame,
    users: DataFrame,
    store: TableStore,
    rules: TierRules = DEFAULT_TIER_RULES,
) -> DataFrame:
    """Publish tiers and a funnel with ``total_uses`` per feature, and return the stored funnel."""
    with store.commit() as commit:
        tiers = commit.replace(TIERS, tier_classification(events, rules))
        feature_totals = tiers.groupBy("feature").agg(
            F.sum("total_uses").alias("total_uses")
        )
        commit.replace(
            FUNNEL, _build_funnel(tiers, users, rules).join(feature_totals, "feature")
        )
    return store.read(FUNNEL)


def publish_reports(
    raw_events: DataFrame,
    raw_users: DataFrame,
    store: TableStore,
    rules: TierRules = DEFAULT_TIER_RULES,
    event_mapping: EventMapping = LOG_EVENT_MAPPING,
    user_mapping: UserMapping = LOG_USER_MAPPING,
    as_of: date | None = None,
) -> DataFrame:
    """Write all six reports from one scan of the usage log and return their `control_totals`.

    The daily and weekly aggregates and the user table are staged first, then each report is
    committed separately. An interrupted run resumes from the staged inputs, even if new events have
    arrived. A new run starts if the previous one completed or the settings changed. Dropped row
    counts are recorded in the ``input_audit`` table.
    """
    events = filter_as_of(bind_events(raw_events, event_mapping), as_of)
    users = bind_users(raw_users, user_mapping)
    settings = repr((rules, event_mapping, as_of))
    run_state = store.snapshot().marks
    if not run_state.get("pending") or run_state["settings"] != settings:
        with store.commit() as commit:
            commit.size_for(raw_events)
            staged_counts = commit.replace(DAYS, daily_counts(events))
            commit.replace(WEEKS, weekly_activity(commit.lookup(DAYS)))
            staged_users = commit.replace("users", users)
            audit = _audit_row_counts(
                "events", raw_events, staged_counts, F.sum("daily_uses")
            ).unionByName(
                _audit_row_counts("users", raw_users, staged_users, count("*"))
            )
            commit.replace("input_audit", audit)
            commit.marks.update(pending=list(CONTROL_COLUMNS), settings=settings)

    report_builders = {
        TIERS: lambda txn: tier_classification(txn.lookup(WEEKS), rules),
        FUNNEL: lambda txn: _build_funnel(txn.read(TIERS), txn.read("users"), rules),
        "first_use_summary": lambda txn: summarise_first_use(txn.read(TIERS)),
        "weekly_usage": lambda txn: weekly_usage(txn.lookup(WEEKS)),
        "weekly_trend": lambda txn: weekly_trend(txn.lookup(WEEKS)),
        "daily_rolling_usage": lambda txn: daily_rolling_usage(txn.lookup(DAYS)),
    }
    for name in store.snapshot().marks["pending"]:
        with store.commit() as commit:
            commit.replace(name, report_builders[name](commit))
            commit.marks["pending"].remove(name)
        logger.info("Published %s in %s", name, store.root)
    return control_totals(store)


def control_totals(store: TableStore) -> DataFrame:
    """Return each stored report's row count and the sum of its `CONTROL_COLUMNS` column.

    The funnel total equals the number of user-feature pairs; the other five equal the number of
    usage events.
    """
    snapshot = store.snapshot()
    totals = [
        snapshot.read(name).agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            default_if_missing(F.sum(column)).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def _publish_adoption(
    commit: Commit, events: DataFrame, users: DataFrame, rules: TierRules
) -> None:
    tiers = commit.replace(TIERS, tier_classification(events, rules))
    commit.replace(FUNNEL, _build_funnel(tiers, users, rules))


def _build_funnel(tiers: DataFrame, users: DataFrame, rules: TierRules) -> DataFrame:
    """Build the funnel from the stored tier report to avoid rescanning the events."""
    return summarise_funnel(with_segment(with_tier(tiers, rules), users))


def _audit_row_counts(
    source: str, raw_df: DataFrame, staged_df: DataFrame, count_expr: Column
) -> DataFrame:
    rows_read = raw_df.agg(count("*")).scalar()
    return staged_df.agg(default_if_missing(count_expr).alias("rows_kept")).select(
        lit(source).alias("source"),
        rows_read.alias("rows_read"),
        "rows_kept",
        (rows_read - col("rows_kept")).alias("rows_dropped"),
    )
