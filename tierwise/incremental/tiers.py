"""Incremental tier and trend tables. Each increment rewrites only affected user-feature pairs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    greatest,
    isnull,
    least,
    lit,
    size,
    struct,
)

from tierwise.functions.measures import default_if_missing
from tierwise.functions.series import (
    USER_FEATURE_KEY,
    weekly_window,
    lagged_uses,
    trend_label,
)
from tierwise.functions.tiers import DEFAULT_TIER_RULES, Tier, TierRules
from tierwise.incremental.base import IncrementalView
from tierwise.operators.activity import (
    daily_counts,
    repartitioned_daily_counts,
    repartitioned_weekly_counts,
    weekly_activity,
)
from tierwise.operators.progression import tier_spells, with_tier_status
from tierwise.operators.tiers import with_tier
from tierwise.sources.store import Commit, Table, TableStore


class TierTable(IncrementalView):
    """Lifetime tier per user-feature pair, plus its ``starting_tier`` from the initial load.

    Each row stores one date per active week, so a week spanning several increments counts once.
    """

    TIERS = Table(
        "tiers",
        "user_id string, feature string, total_uses bigint, active_weeks bigint, "
        "first_use_date date, last_use_date date, adoption_tier string, starting_tier string, "
        "weeks array<date>",
        key=USER_FEATURE_KEY,
        bucket_by=USER_FEATURE_KEY,
    )

    def __init__(
        self, store: TableStore, rules: TierRules = DEFAULT_TIER_RULES
    ) -> None:
        super().__init__(store)
        self.rules = rules

    def begin(self, commit: Commit, events: DataFrame) -> None:
        commit.pin(rules=self.rules)
        commit.size_for(events)
        tiers = self._classify(self._summarise(events))
        commit.replace(
            self.TIERS, tiers.withColumn("starting_tier", col("adoption_tier"))
        )

    def absorb(self, commit: Commit, events: DataFrame) -> None:
        commit.pin(rules=self.rules)
        existing = commit.lookup(self.TIERS, events)
        previous_state = existing.select(
            *USER_FEATURE_KEY,
            struct(existing.drop(*USER_FEATURE_KEY).columns).alias("before")
        )
        affected_pairs = self._summarise(events).join(
            previous_state, list(USER_FEATURE_KEY), "left"
        )
        merged = affected_pairs.withColumns(
            {
                "total_uses": col("total_uses")
                + default_if_missing("before.total_uses"),
                "first_use_date": least("first_use_date", "before.first_use_date"),
                "last_use_date": greatest("last_use_date", "before.last_use_date"),
                "weeks": coalesce(array_union("weeks", "before.weeks"), "weeks"),
                "starting_tier": col("before.starting_tier"),
            }
        )
        commit.upsert(self.TIERS, self._classify(merged))

    def read(self) -> DataFrame:
        return self.store.read(self.TIERS).drop("weeks")

    @staticmethod
    def _summarise(events: DataFrame) -> DataFrame:
        return (
            weekly_activity(events)
            .repartition(*USER_FEATURE_KEY)
            .groupBy(*USER_FEATURE_KEY)
            .agg(
                F.sum("uses_this_week").alias("total_uses"),
                F.min("first_use_date").alias("first_use_date"),
                F.max("last_use_date").alias("last_use_date"),
                collect_list("week_start").alias("weeks"),
            )
        )

    def _classify(self, pairs: DataFrame) -> DataFrame:
        return with_tier(pairs.withColumn("active_weeks", size("weeks")), self.rules)


class TierHistory(IncrementalView):
    """Tier validity intervals per user-feature pair, for point-in-time lookups.

    A late-arriving event can shift all of a pair's later boundaries, so the intervals of affected
    pairs are recomputed from stored daily counts. Power user is a terminal tier, so counts are
    retained only up to the date it is reached, which is a few dozen dates at most.
    """

    DAYS = Table(
        "deciding_days",
        "user_id string, feature string, event_date date, daily_uses bigint, "
        "adoption_tier string, previous_tier string",
        key=USER_FEATURE_KEY,
        bucket_by=USER_FEATURE_KEY,
    )
    SPELLS = Table(
        "tier_spells",
        "user_id string, feature string, adoption_tier string, valid_from date, valid_to date",
        key=USER_FEATURE_KEY,
        bucket_by=USER_FEATURE_KEY,
    )

    def __init__(
        self, store: TableStore, rules: TierRules = DEFAULT_TIER_RULES
    ) -> None:
        super().__init__(store)
        self.rules = rules

    def absorb(self, commit: Commit, events: DataFrame) -> None:
        commit.pin(rules=self.rules)
        num_partitions = commit.size_for(events, self.DAYS, self.SPELLS)
        new_counts = repartitioned_daily_counts(events, num_partitions)
        counts = new_counts.unionByName(
            commit.lookup(self.DAYS, events).select(new_counts.columns)
        )
        history = with_tier_status(
            daily_counts(counts.repartition(num_partitions, *USER_FEATURE_KEY)),
            self.rules,
        )
        retained_days = history.filter(
            ~col("previous_tier").eqNullSafe(Tier.POWER_USER.label)
        )
        upserted_days = commit.upsert(self.DAYS, retained_days)
        commit.upsert(
            self.SPELLS,
            tier_spells(upserted_days.repartition(num_partitions, *USER_FEATURE_KEY)),
        )

    def read(self) -> DataFrame:
        return self.store.read(self.SPELLS)

    def on(self, day: date) -> DataFrame:
        """Return each pair's tier interval as of the end of ``day``, if it has one."""
        has_started = col("valid_from") <= day
        has_ended = col("valid_to") <= day
        return self.read().filter(has_started & (isnull("valid_to") | ~has_ended))


class WeeklyTrend(IncrementalView):
    """Usage trend per pair and active week. A late event updates its own week and the next."""

    WEEKS = Table(
        "weekly_trend",
        "user_id string, feature string, week_start date, uses_this_week bigint, "
        "prev_week_uses bigint, usage_trend string",
        key=(*USER_FEATURE_KEY, "week_start"),
        bucket_by=USER_FEATURE_KEY,
    )

    def absorb(self, commit: Commit, events: DataFrame) -> None:
        num_partitions = commit.size_for(events, self.WEEKS)
        new_counts = commit.hold(repartitioned_weekly_counts(events, num_partitions))
        existing = commit.lookup(self.WEEKS, new_counts)
        trends = (
            new_counts.withColumn("grew", lit(True))
            .unionByName(
                existing.withColumn("grew", lit(False)), allowMissingColumns=True
            )
            .repartition(num_partitions, *USER_FEATURE_KEY)
            .groupBy(*self.WEEKS.key)
            .agg(
                F.sum("uses_this_week").alias("uses_this_week"),
                bool_or("grew").alias("grew"),
                F.max("prev_week_uses").alias("stored_previous"),
            )
            .withColumn(
                "previous", lagged_uses("uses_this_week", weekly_window(), default=None)
            )
            .withColumn("prev_week_uses", default_if_missing("previous"))
            .withColumn("usage_trend", trend_label("uses_this_week", "previous"))
        )
        commit.upsert(
            self.WEEKS, trends.filter("grew OR prev_week_uses != stored_previous")
        )

    def read(self) -> DataFrame:
        return self.store.read(self.WEEKS)
