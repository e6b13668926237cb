"""Persisted event-time alerts that are corrected when late events arrive.

New events can only increase a user-feature pair's running totals, so events beyond a threshold can
be discarded. This bounds the state to a few dozen values per pair, regardless of event volume.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    greatest,
    lead,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tierwise.functions.dates import (
    date_literal,
    to_event_date,
    shift_date,
    days_between,
    week_start,
)
from tierwise.functions.series import USER_FEATURE_KEY, daily_window
from tierwise.functions.tiers import DEFAULT_TIER_RULES, Tier, TierRules, in_tier
from tierwise.incremental.base import IncrementalView
from tierwise.operators.activity import daily_counts, repartitioned_daily_counts
from tierwise.operators.progression import with_tier_status
from tierwise.operators.retention import DORMANT_DAYS
from tierwise.session import get_shuffle_partitions
from tierwise.sources.store import Commit, Table, TableStore


class PowerUserAlerts(IncrementalView):
    """One alert per power user and feature, with the time at which both thresholds were met.

    ``reached_at`` is the later of two event times: the event that meets the use threshold, and the
    first event of the week that meets the active-week threshold.
    """

    EVIDENCE = Table(
        "power_user_evidence",
        "user_id string, feature string, "
        "first_uses array<timestamp_ntz>, week_openers array<timestamp_ntz>",
        key=USER_FEATURE_KEY,
        bucket_by=USER_FEATURE_KEY,
    )
    ALERTS = Table(
        "power_user_alerts",
        "user_id string, feature string, reached_at timestamp_ntz, days_to_power_user bigint",
        key=USER_FEATURE_KEY,
        bucket_by=USER_FEATURE_KEY,
    )

    def __init__(
        self, store: TableStore, rules: TierRules = DEFAULT_TIER_RULES
    ) -> None:
        super().__init__(store)
        self.uses = rules.power_uses
        self.weeks = rules.power_weeks

    def absorb(self, commit: Commit, events: DataFrame) -> None:
        commit.pin(uses=self.uses, weeks=self.weeks)
        num_partitions = max(
            commit.size_for(events, self.EVIDENCE, self.ALERTS),
            get_shuffle_partitions(events),
        )
        stored_state = commit.lookup(self.EVIDENCE, events)
        state = commit.upsert(
            self.EVIDENCE, self._evidence(stored_state, events, num_partitions)
        )
        reached_at = greatest(
            element_at("first_uses", -1), element_at("week_openers", -1)
        )
        days = days_between(
            to_event_date(element_at("first_uses", 1)), to_event_date(reached_at)
        )
        alerts = state.filter(
            (size("first_uses") == self.uses) & (size("week_openers") == self.weeks)
        ).select(
            *USER_FEATURE_KEY,
            reached_at.alias("reached_at"),
            days.alias("days_to_power_user"),
        )
        existing_alerts = commit.lookup(self.ALERTS, alerts)
        commit.upsert(self.ALERTS, alerts.join(existing_alerts, alerts.columns, "anti"))

    def read(self) -> DataFrame:
        return self.store.read(self.ALERTS)

    def _evidence(
        self, stored_state: DataFrame, events: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Merge new events into the stored state of each affected pair.

        The state holds the earliest event times and the first event time of each of the earliest
        active weeks.
        """
        # A file split can be too large to sort in memory, so repartition first. Salting the key
        # with the input partition ID avoids skew, even when one pair's events spike within a week.
        salted_key = [*USER_FEATURE_KEY, week_start("event_time"), "split"]
        rank_in_week = row_number().over(
            Window.partitionBy(*salted_key).orderBy("event_time")
        )
        new_event_times = (
            events.withColumn("split", spark_partition_id())
            .repartition(num_partitions, *salted_key)
            .withColumn("place", rank_in_week)
            .filter(col("place") <= self.uses)
            .repartition(num_partitions, *USER_FEATURE_KEY)
            .groupBy(*USER_FEATURE_KEY)
            .agg(collect_list("event_time").alias("times"))
        )

        def merge_event_times(column: str) -> Column:
            return sort_array(coalesce(concat(column, "times"), "times"))

        def is_first_in_week(timestamp: Column, index: Column) -> Column:
            return ~week_start(timestamp).eqNullSafe(
                week_start(get("candidates", index - 1))
            )

        return (
            new_event_times.join(stored_state, list(USER_FEATURE_KEY), "left")
            .withColumn("candidates", merge_event_times("week_openers"))
            .select(
                *USER_FEATURE_KEY,
                F.slice(merge_event_times("first_uses"), 1, self.uses).alias(
                    "first_uses"
                ),
                F.slice(F.filter("candidates", is_first_in_week), 1, self.weeks).alias(
                    "week_openers"
                ),
            )
        )


class DormancyAlerts(IncrementalView):
    """Alerts for regular users who have not used a feature for ``idle_days``.

    The as-of date is the latest event date in the entire log, so alerts also fire for pairs with no
    new events. A stored alert is ``open``, ``closed`` (the user returned) or ``withdrawn``
    (invalidated by late events).
    """

    # Each pair's daily usage until it exceeds the regular tier's use range, with candidate alerts.
    WATCH = Table(
        "dormancy_watch",
        "user_id string, feature string, event_date date, daily_uses bigint, "
        "alert_date date, returned_date date",
        key=USER_FEATURE_KEY,
        bucket_by=USER_FEATURE_KEY,
    )
    ALERTS = Table(
        "dormancy_alerts",
        "user_id string, feature string, last_use_date date, alert_date date, "
        "returned_date date, status string",
        key=(*USER_FEATURE_KEY, "last_use_date"),
        bucket_by=USER_FEATURE_KEY,
    )
    # Index of the pairs to re-evaluate on each date, which avoids a full scan of WATCH.
    REMINDERS = Table(
        "dormancy_reminders",
        "user_id string, feature string, alert_date date",
        partition_by="alert_date",
    )

    def __init__(
        self,
        store: TableStore,
        idle_days: int = DORMANT_DAYS,
        rules: TierRules = DEFAULT_TIER_RULES,
    ) -> None:
        super().__init__(store)
        self.idle_days, self.rules = idle_days, rules

    def absorb(self, commit: Commit, events: DataFrame) -> None:
        commit.pin(idle_days=self.idle_days, rules=self.rules)
        num_partitions = commit.size_for(events, self.WATCH, self.ALERTS)
        new_counts = commit.hold(repartitioned_daily_counts(events, num_partitions))
        prev_as_of_str = commit.marks.get("as_of")
        prev_as_of = date_literal(prev_as_of_str)
        latest_date = new_counts.agg(
            greatest(F.max("event_date"), prev_as_of).cast("string")
        )
        commit.marks["as_of"] = latest_date.first()[0]
        as_of = date_literal(commit.marks["as_of"])

        due_reminders = commit.read(
            self.REMINDERS, self._dates_passed(prev_as_of_str, commit.marks["as_of"])
        )
        pending_state = commit.lookup(self.WATCH, due_reminders).filter(
            col("alert_date") > prev_as_of
        )
        unchanged_state = pending_state.join(
            new_counts.select(*USER_FEATURE_KEY).distinct(),
            list(USER_FEATURE_KEY),
            "anti",
        )
        history = new_counts.unionByName(
            commit.lookup(self.WATCH, new_counts).select(new_counts.columns)
        )
        updated_state = commit.upsert(
            self.WATCH,
            self._watch(history.repartition(num_partitions, *USER_FEATURE_KEY)),
        )
        commit.append(self.REMINDERS, updated_state.filter(col("alert_date") > as_of))
        due_alerts = updated_state.unionByName(unchanged_state).filter(
            col("alert_date") <= as_of
        )

        existing_alerts = self._standing(commit.lookup(self.ALERTS, new_counts))
        commit.upsert(
            self.ALERTS, self._changes(existing_alerts, due_alerts, num_partitions)
        )

    def read(self) -> DataFrame:
        return self._standing(self.store.read(self.ALERTS))

    def _dates_passed(self, prev_as_of: str | None, as_of: str | None) -> list[date]:
        """Return the dates in ``(prev_as_of, as_of]`` that may have reminders scheduled."""
        if prev_as_of is None:
            return []
        start = date.fromisoformat(prev_as_of)
        days = min(self.idle_days, (date.fromisoformat(as_of) - start).days)
        return [start + timedelta(offset) for offset in range(1, days + 1)]

    @staticmethod
    def _standing(alerts: DataFrame) -> DataFrame:
        return alerts.filter(col("status") != "withdrawn").drop("status")

    def _watch(self, history: DataFrame) -> DataFrame:
        deadline = shift_date("event_date", self.idle_days)
        returned_date = col("returned_date")
        is_alert_candidate = in_tier(Tier.REGULAR) & (
            returned_date.isNull() | (returned_date > deadline)
        )
        return (
            with_tier_status(daily_counts(history), self.rules)
            .withColumn("returned_date", lead("event_date").over(daily_window()))
            .filter(col("cumulative_uses") - col("daily_uses") < self.rules.power_uses)
            .withColumn("alert_date", when(is_alert_candidate, deadline))
        )

    def _changes(
        self, existing_alerts: DataFrame, due_alerts: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Diff existing alerts against due alerts, returning those to insert, update or withdraw."""
        join_key = [*self.ALERTS.key, "alert_date"]
        old_alert, new_alert = col("was"), col("now")
        status = (
            when(new_alert.isNull(), "withdrawn")
            .when(new_alert["returned_date"].isNull(), "open")
            .otherwise("closed")
        )
        return (
            due_alerts.withColumnRenamed("event_date", "last_use_date")
            .select(*join_key, struct("returned_date").alias("now"))
            .repartition(num_partitions, *join_key)
            .join(
                existing_alerts.select(*join_key, struct("returned_date").alias("was")),
                join_key,
                "full",
            )
            .filter(~new_alert.eqNullSafe(old_alert))
            .select(*join_key, "now.returned_date", status.alias("status"))
        )
