"""Nightly job that ingests event batches and account updates and records adoption metrics.

Metrics are maintained incrementally, never recomputed. For each affected user-feature pair, the job
finds the night it first appeared, became a power user, or entered or left the trial segment, and
applies those deltas to the latest metrics. A multi-night backlog therefore costs little more than
a single night.

Events and account updates are pre-aggregated to bound the row count of skewed accounts, then
repartitioned by user to match the stored tables' buckets. All later per-user and per-pair work
stays within a bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tierwise.functions.dates import date_literal, to_event_date, week_start
from tierwise.functions.measures import default_if_missing
from tierwise.functions.series import (
    USER_FEATURE_KEY,
    user_feature_window,
    running_total,
    cumulative_window,
)
from tierwise.functions.tiers import DEFAULT_TIER_RULES, Tier, TierRules, in_tier
from tierwise.incremental.base import ingest_new_rows
from tierwise.incremental.users import UserTable
from tierwise.operators.tiers import with_tier
from tierwise.session import checkpoint, partitioned_checkpoint
from tierwise.sources.binding import TRIAL, bind_events
from tierwise.sources.store import Commit, Table, TableStore

FIGURES = (
    "total_uses",
    "total_ever_used",
    "reached_power_user",
    "trial_users_total",
    "trial_power_users",
)
_METRIC_SCHEMA = ", ".join(["feature string", *(f"{name} bigint" for name in FIGURES)])
# Night index for previously stored state. The nights in an increment are numbered from 1.
_STORED = 0


class NightlyAdoption:
    """Maintains the tier and user tables and a nightly point-in-time history of feature metrics."""

    TIERS = Table(
        "tiers",
        "user_id string, feature string, total_uses bigint, weeks array<date>, "
        "adoption_tier string",
        key=USER_FEATURE_KEY,
        bucket_by=("user_id",),
    )
    USERS = UserTable.USERS
    LATEST = Table("latest_figures", _METRIC_SCHEMA)
    HISTORY = Table("nightly_figures", f"run_date date, {_METRIC_SCHEMA}")

    def __init__(
        self, store: TableStore, rules: TierRules = DEFAULT_TIER_RULES
    ) -> None:
        self.store, self.rules = store, rules

    def start(self, events: DataFrame, users: DataFrame) -> None:
        """Initialize the tables from the event log and user list. No-op if already initialized."""
        if self.LATEST in self.store.snapshot():
            return
        null_version = {
            "updated_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None),
        }
        with self.store.commit() as commit:
            accounts = users.withColumns({**null_version, "night": lit(1)})
            self._apply(commit, events.withColumn("night", lit(1)), accounts)

    def advance(self, batches: DataFrame, updates: DataFrame) -> None:
        """Process every pending export date in ``batches`` in a single commit.

        Each night includes the data exported or updated on or before its date. Rows and updates
        that were already applied are skipped. Late-arriving data counts from the next night
        processed, so historical metrics are never restated.
        """
        snapshot = self.store.snapshot()
        if self.LATEST not in snapshot:
            raise RuntimeError(f"{self.store.root} has not been started")
        export_dates = (
            batches.select(to_event_date("exported_at").cast("string"))
            .dropna()
            .distinct()
        )
        pending_nights = sorted(
            day
            for (day,) in export_dates.collect()
            if day > snapshot.marks.get("night", "")
        )
        if not pending_nights:
            return
        run_dates = array([date_literal(night) for night in pending_nights])

        def to_night_index(day: Column) -> Column:
            return size(F.filter(run_dates, lambda run_date: run_date < day)) + 1

        with self.store.commit() as commit:
            new_rows = ingest_new_rows(commit, batches).withColumn(
                "night", to_night_index(col("export_date"))
            )
            indexed_updates = updates.withColumn(
                "night", to_night_index(to_event_date("updated_at"))
            )
            eligible_updates = indexed_updates.filter(
                col("night") <= len(pending_nights)
            )
            metrics = self._apply(
                commit, bind_events(new_rows, carry=["night"]), eligible_updates
            )
            feature_window = Window.partitionBy("feature").orderBy("night")
            valid_until = (
                lead("night", 1, len(pending_nights) + 1).over(feature_window) - 1
            )
            nightly_metrics = (
                metrics.withColumn("until", valid_until)
                .withColumn("night", explode(sequence("night", "until")))
                .filter(col("night") != _STORED)
                .withColumn("run_date", run_dates[col("night") - 1])
            )
            commit.append(self.HISTORY, nightly_metrics)
            commit.marks["night"] = pending_nights[-1]

    def read(self) -> DataFrame:
        """Return the metric history: one row per night and feature with usage as of that night."""
        return self.store.read(self.HISTORY)

    def _apply(
        self, commit: Commit, events: DataFrame, accounts: DataFrame
    ) -> DataFrame:
        """Update all tables except the history. Return feature metrics for nights with changes."""
        commit.pin(rules=self.rules)
        num_partitions = commit.size_for(events, self.TIERS, self.USERS)
        weekly_counts = events.groupBy(
            *USER_FEATURE_KEY, "night", week_start("event_time").alias("week")
        ).count()
        new_usage = partitioned_checkpoint(
            weekly_counts.repartition(num_partitions, "user_id")
            .groupBy(*USER_FEATURE_KEY, "night")
            .agg(
                F.sum("count").alias("total_uses"), collect_list("week").alias("weeks")
            )
        )
        trial_transitions = self._update_users(
            commit, accounts, new_usage, num_partitions
        )
        transitioned_users = checkpoint(
            trial_transitions.filter("moved").select("user_id")
        )
        pairs = self._update_tiers(
            commit, new_usage, transitioned_users, num_partitions
        )
        deltas = (
            _compute_user_count_deltas(pairs.join(trial_transitions, "user_id", "left"))
            .unionByName(
                new_usage.select("feature", "night", "total_uses"),
                allowMissingColumns=True,
            )
            .unionByName(commit.read(self.LATEST).withColumn("night", lit(_STORED)))
            .groupBy("feature", "night")
            .agg(*[default_if_missing(F.sum(name)).alias(name) for name in FIGURES])
        )
        feature_window = Window.partitionBy("feature").orderBy("night")
        metrics = checkpoint(
            deltas.withColumns(
                {name: running_total(name, feature_window) for name in FIGURES}
            )
        )
        latest_values = [max_by(name, "night").alias(name) for name in FIGURES]
        commit.replace(self.LATEST, metrics.groupBy("feature").agg(*latest_values))
        return metrics

    def _update_users(
        self,
        commit: Commit,
        accounts: DataFrame,
        new_usage: DataFrame,
        num_partitions: int,
    ) -> DataFrame:
        """Upsert the latest accounts. Return each affected user's trial entries and exits."""
        affected_users = accounts.select("user_id").union(new_usage.select("user_id"))
        existing = commit.lookup(self.USERS, affected_users).withColumn(
            "night", lit(_STORED)
        )
        account = struct("updated_at", "update_id", "user_type", "signup_date")
        user_window = Window.partitionBy("user_id").orderBy("night")

        def is_trial(col_name: str) -> Column:
            return col(col_name)["user_type"].eqNullSafe(TRIAL).cast("int")

        latest_first = Window.partitionBy("user_id", "night").orderBy(desc("account"))
        nightly_accounts = (
            accounts.withColumn("account", account)
            .withColumn("place", row_number().over(latest_first))
            .filter("place = 1")
            .select("user_id", "night", "account")
            .repartition(num_partitions, "user_id")
        )
        # A union with a table that has no buckets yet would lose the partitioning.
        if self.USERS in commit:
            nightly_accounts = nightly_accounts.union(
                existing.select("user_id", "night", account)
            )
        account_changes = partitioned_checkpoint(
            nightly_accounts.withColumn(
                "account", F.max("account").over(cumulative_window(user_window))
            )
            .withColumn("previous", lag("account").over(user_window))
            .filter(~col("account").eqNullSafe(col("previous")))
            .withColumn("step", is_trial("account") - is_trial("previous"))
            .drop("previous")
        )
        is_new = col("night") != _STORED
        latest_accounts = (
            account_changes.filter(is_new)
            .groupBy("user_id")
            .agg(F.max("account").alias("account"))
        )
        commit.upsert(self.USERS, latest_accounts.select("user_id", "account.*"))
        trial_steps = collect_list(struct("night", "step")).alias("trial_steps")
        by_user = account_changes.filter("step != 0").groupBy("user_id")
        return by_user.agg(trial_steps, bool_or(is_new).alias("moved"))

    def _update_tiers(
        self,
        commit: Commit,
        new_usage: DataFrame,
        transitioned_users: DataFrame,
        num_partitions: int,
    ) -> DataFrame:
        """Upsert pairs with new usage. Return affected pairs' first-use and power-user nights."""
        existing = commit.lookup(
            self.TIERS, new_usage.select("user_id").union(transitioned_users)
        )
        nightly_usage = new_usage.repartition(num_partitions, "user_id")
        if self.TIERS in commit:
            nightly_usage = nightly_usage.union(
                existing.withColumn("night", lit(_STORED)).select(new_usage.columns)
            )
        pair_window = user_feature_window().orderBy("night")
        cumulative_uses = running_total("total_uses", pair_window)
        cumulative_weeks = array_distinct(
            flatten(collect_list("weeks").over(cumulative_window(pair_window)))
        )
        pairs = partitioned_checkpoint(
            nightly_usage.withColumns(
                {"total_uses": cumulative_uses, "weeks": cumulative_weeks}
            )
            .withColumn("active_weeks", size("weeks"))
            .transform(with_tier, self.rules)
            .groupBy(*USER_FEATURE_KEY)
            .agg(
                F.min("night").alias("first_night"),
                F.min(when(in_tier(Tier.POWER_USER), col("night"))).alias(
                    "power_night"
                ),
                F.max(struct("night", "total_uses", "weeks", "adoption_tier")).alias(
                    "last"
                ),
            )
        )
        commit.upsert(
            self.TIERS,
            pairs.select(*USER_FEATURE_KEY, "last.*").filter(col("night") != _STORED),
        )
        return pairs.drop("last")


def _compute_user_count_deltas(pairs: DataFrame) -> DataFrame:
    """Return the per-night deltas that each pair contributes to its feature's user counts.

    A pair is counted from its ``first_night`` or ``power_night``. Each trial entry or exit takes
    effect on that night or on the night of the transition, whichever is later.
    """
    metrics_by_night_col = {
        "first_night": ("total_ever_used", "trial_users_total"),
        "power_night": ("reached_power_user", "trial_power_users"),
    }

    def build_delta(night: Column, metric: str, amount: Column) -> Column:
        metric_cols = [
            (amount if name == metric else lit(0)).alias(name) for name in FIGURES[1:]
        ]
        return struct(night.alias("night"), *metric_cols)

    def build_delta_array(
        night_col: str, total_metric: str, trial_metric: str
    ) -> Column:
        total_deltas = array(build_delta(col(night_col), total_metric, lit(1)))
        trial_deltas = transform(
            "trial_steps",
            lambda x: build_delta(
                greatest(x["night"], night_col), trial_metric, x["step"]
            ),
        )
        return when(
            col(night_col).isNotNull(),
            coalesce(concat(total_deltas, trial_deltas), total_deltas),
        )

    deltas = array(
        [
            build_delta_array(night_col, *metrics)
            for night_col, metrics in metrics_by_night_col.items()
        ]
    )
    exploded = pairs.select("feature", inline(flatten(array_compact(deltas))))
    return exploded.filter(col("night") != _STORED)
