"""Materialized usage and active user counts, updated in place when late events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from tierwise.functions.dates import date_literal, month_start, week_start
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.incremental.base import (
    IncrementalView,
    add_stored_counts,
    read_affected_partitions,
)
from tierwise.operators.activity import daily_counts, weekly_counts
from tierwise.sources.store import Commit, Table


class DailyCounts(IncrementalView):
    """``daily_uses`` per user, feature and date. Valid input for any operator that takes ``usage``.

    Each update reads only the affected month partitions and upserts only the changed days.
    """

    COUNTS = Table(
        "daily_counts",
        "user_id string, feature string, event_date date, daily_uses bigint, month_start date",
        key=(*USER_FEATURE_KEY, "event_date", "month_start"),
        partition_by="month_start",
    )

    def absorb(self, commit: Commit, events: DataFrame) -> None:
        deltas = daily_counts(events).withColumn(
            "month_start", month_start("event_date")
        )
        stored = read_affected_partitions(commit, self.COUNTS, deltas)
        commit.upsert(
            self.COUNTS,
            add_stored_counts(deltas, stored, self.COUNTS.key, ["daily_uses"]),
        )

    def read(self) -> DataFrame:
        return self.store.read(self.COUNTS).drop("month_start")


class DailyActiveUsers(IncrementalView):
    """Use counts and exact distinct user counts per feature and date."""

    VISITS = Table(
        "daily_visits",
        "user_id string, feature string, event_date date, uses bigint, is_new boolean, "
        "month_start date",
        partition_by="month_start",
    )
    TOTALS = Table(
        "daily_audience",
        "feature string, event_date date, daily_uses bigint, active_users bigint",
        key=("feature", "event_date"),
    )

    def absorb(self, commit: Commit, events: DataFrame) -> None:
        usage = daily_counts(events).withColumnRenamed("daily_uses", "uses")
        deltas = _record_active_users(
            commit, self.VISITS, usage, "event_date"
        ).withColumnsRenamed({"uses": "daily_uses", "users": "active_users"})
        count_cols = ["daily_uses", "active_users"]
        totals = add_stored_counts(
            deltas, commit.read(self.TOTALS), self.TOTALS.key, count_cols
        )
        commit.upsert(self.TOTALS, totals)

    def read(self) -> DataFrame:
        return self.store.read(self.TOTALS)


class PublishedWeeks(IncrementalView):
    """Weekly use and user counts per feature, as first published and as restated for late events.

    `start` publishes all weeks through the latest one in the log. Batches restate only the affected
    published weeks. Events in later weeks are not restatements and are ignored.
    """

    VISITS = Table(
        "weekly_visits",
        "user_id string, feature string, week_start date, uses bigint, is_new boolean, "
        "month_start date",
        partition_by="month_start",
    )
    FIGURES = Table(
        "weekly_figures",
        "feature string, week_start date, uses bigint, users bigint, "
        "published_uses bigint, published_users bigint",
        key=("feature", "week_start"),
    )

    def begin(self, commit: Commit, events: DataFrame) -> None:
        metrics = self._growth(commit, events).withColumns(
            {"published_uses": col("uses"), "published_users": col("users")}
        )
        latest_week = commit.replace(self.FIGURES, metrics).agg(
            F.max("week_start").cast("string")
        )
        commit.marks["published_through"] = latest_week.first()[0]

    def absorb(self, commit: Commit, events: DataFrame) -> None:
        published_through = date_literal(commit.marks.get("published_through"))
        late_events = events.filter(week_start("event_time") <= published_through)
        deltas = self._growth(commit, late_events).withColumns(
            {"published_uses": lit(0), "published_users": lit(0)}
        )
        count_cols = ["uses", "users", "published_uses", "published_users"]
        restated = add_stored_counts(
            deltas, commit.read(self.FIGURES), self.FIGURES.key, count_cols
        )
        commit.upsert(self.FIGURES, restated)

    def read(self) -> DataFrame:
        return self.store.read(self.FIGURES).select(
            "feature", "week_start", "uses", "users"
        )

    def restatements(self) -> DataFrame:
        """Return the original and current metrics for weeks that changed after publication."""
        return (
            self.store.read(self.FIGURES)
            .filter(col("uses") != col("published_uses"))
            .select(
                "feature",
                "week_start",
                col("published_uses").alias("uses_before"),
                col("uses").alias("uses_after"),
                col("published_users").alias("users_before"),
                col("users").alias("users_after"),
            )
        )

    def _growth(self, commit: Commit, events: DataFrame) -> DataFrame:
        usage = weekly_counts(events).withColumnRenamed("uses_this_week", "uses")
        return _record_active_users(commit, self.VISITS, usage, "week_start")


def _record_active_users(
    commit: Commit, table: Table, usage: DataFrame, period_col: str
) -> DataFrame:
    """Append per-user usage and return the ``uses`` and ``users`` deltas per feature and period.

    Distinct counts are not additive, so a user is counted only on first appearance in a period.
    """
    join_key = [*USER_FEATURE_KEY, period_col]
    usage = usage.withColumn("month_start", month_start(period_col))
    affected_periods = usage.select(
        col(period_col).cast("string"), col("month_start").cast("string")
    )
    month_by_period = (
        dict(affected_periods.distinct().collect()) if table in commit else {}
    )
    in_affected_period = col(period_col).isin(
        [date_literal(start) for start in month_by_period]
    )
    existing_users = commit.read(table, month_by_period.values()).filter(
        in_affected_period & col("is_new")
    )
    flagged_usage = usage.join(
        existing_users.select(*join_key, lit(True).alias("seen")), join_key, "left"
    )
    return (
        commit.append(table, flagged_usage.withColumn("is_new", isnull("seen")))
        .groupBy("feature", period_col)
        .agg(F.sum("uses").alias("uses"), count_if("is_new").alias("users"))
    )
