"""User table maintained from a change feed of account inserts and updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from tierwise.sources.store import Table, TableStore


class UserTable:
    """One row per user, from their latest update or, if there is none, the initial load.

    Each row stores its update version and is only replaced by a newer one, so merges are idempotent
    and updates may arrive out of order.
    """

    USERS = Table(
        "users",
        "user_id string, user_type string, signup_date date, updated_at timestamp_ntz, "
        "update_id bigint",
        key=("user_id",),
        bucket_by=("user_id",),
    )

    def __init__(self, store: TableStore) -> None:
        self.store = store

    def start(self, users: DataFrame) -> None:
        """Insert the users that are not already in the table."""
        with self.store.commit() as commit:
            new_users = users.join(commit.lookup(self.USERS), "user_id", "anti")
            null_version = {"updated_at": lit(None), "update_id": lit(None)}
            commit.upsert(self.USERS, new_users.withColumns(null_version))

    def merge(self, updates: DataFrame) -> None:
        """Upsert each user's latest update from `bind_updates`, by timestamp and then update id."""
        version = struct("updated_at", "update_id")
        versioned_row = struct("updated_at", "update_id", "user_type", "signup_date")
        latest_updates = updates.groupBy("user_id").agg(
            F.max(versioned_row).alias("row")
        )
        with self.store.commit() as commit:
            existing = commit.lookup(self.USERS, updates).dropna(subset="updated_at")
            newer_updates = (
                latest_updates.select("user_id", "row.*")
                .join(
                    existing.select("user_id", version.alias("stored")),
                    "user_id",
                    "left",
                )
                .filter(isnull("stored") | (version > col("stored")))
            )
            commit.upsert(self.USERS, newer_updates)

    def read(self) -> DataFrame:
        """Return the stored users. ``updated_at`` is null for users that were never updated."""
        return self.store.read(self.USERS).drop("update_id")
