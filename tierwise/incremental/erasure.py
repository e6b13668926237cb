"""Data retention policy that erases inactive users and keeps only their anonymized aggregates."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tierwise.functions.dates import days_between
from tierwise.functions.measures import default_if_missing
from tierwise.functions.tiers import DEFAULT_TIER_RULES, TierRules
from tierwise.operators.tiers import pair_tiers
from tierwise.sources.store import Table, TableStore

logger = logging.getLogger(__name__)

RETENTION_DAYS = 180

_GROUP_KEY = ["feature", "adoption_tier"]


class RetainedUsage:
    """Stored usage events and tiers for users who have not been erased."""

    USES = Table("uses", "user_id string, feature string, event_time timestamp_ntz")
    TIERS = Table(
        "tiers",
        "user_id string, feature string, total_uses bigint, active_weeks bigint, "
        "last_use_date date, adoption_tier string",
    )
    ERASED = Table(
        "erased_totals",
        "feature string, adoption_tier string, erased_users bigint, erased_uses bigint",
    )

    def __init__(
        self, store: TableStore, rules: TierRules = DEFAULT_TIER_RULES
    ) -> None:
        self.store, self.rules = store, rules

    def start(self, events: DataFrame) -> None:
        """Run the initial load of all events and tiers. Rerunning does not restore erased users."""
        with self.store.commit() as commit:
            commit.pin(rules=self.rules)
            if self.USES not in commit:
                stored_events = commit.replace(self.USES, events)
                commit.replace(self.TIERS, pair_tiers(stored_events, self.rules))

    def erase(self, retention_days: int = RETENTION_DAYS) -> list[str]:
        """Erase users inactive for at least ``retention_days`` as of the latest event date.

        Both tables and the aggregates are updated in one commit. Superseded files written by this
        run are then deleted. Paths written by earlier runs are logged and returned for the store's
        owner to delete; until then, they still contain the erased users' data.
        """
        if retention_days < 1:
            raise ValueError("The retention period must be at least one day")
        with self.store.commit() as commit:
            tiers = commit.read(self.TIERS)
            as_of = tiers.agg(F.max("last_use_date")).scalar()
            last_seen = tiers.groupBy("user_id").agg(
                F.max("last_use_date").alias("seen")
            )
            inactive_users = commit.hold(
                last_seen.filter(days_between("seen", as_of) >= retention_days)
            )
            if not inactive_users.isEmpty():
                commit.append(
                    self.ERASED,
                    _aggregate_tier_totals(
                        tiers.join(inactive_users, "user_id", "semi"), "erased"
                    ),
                )
                for table in (self.USES, self.TIERS):
                    commit.replace(
                        table,
                        commit.read(table).join(inactive_users, "user_id", "anti"),
                    )
        remaining_paths = self.store.purge(self.USES, self.TIERS)
        if remaining_paths:
            logger.warning(
                "To complete the erasure, remove %s", ", ".join(remaining_paths)
            )
        return remaining_paths

    def lifetime_figures(self) -> DataFrame:
        """Return retained and erased user and use counts per feature and tier."""
        snapshot = self.store.snapshot()
        retained = _aggregate_tier_totals(snapshot.read(self.TIERS), "kept")
        erased = snapshot.read(self.ERASED)
        combined = retained.unionByName(erased, allowMissingColumns=True)
        count_cols = combined.drop(*_GROUP_KEY).columns
        return combined.groupBy(_GROUP_KEY).agg(
            *[default_if_missing(F.sum(c)).alias(c) for c in count_cols]
        )


def _aggregate_tier_totals(tiers: DataFrame, prefix: str) -> DataFrame:
    return tiers.groupBy(_GROUP_KEY).agg(
        count("*").alias(f"{prefix}_users"), F.sum("total_uses").alias(f"{prefix}_uses")
    )
