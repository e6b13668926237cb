"""The full event log as a typed table, partitioned by month, with small-file compaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tierwise.functions.dates import to_event_date, month_start
from tierwise.functions.parsing import with_pushdown_barrier, parse_time
from tierwise.incremental.base import BATCH_ROW_KEY, IncrementalView, ingest_new_rows
from tierwise.sources.store import Commit, Table


class EventLog(IncrementalView):
    """One row per valid event, parsed from raw log and batch rows. Invalid rows are quarantined.

    Late events are written to the month partition of their event time. Events from the initial load
    have null ``batch_id`` and ``row_no``.
    """

    USES = Table(
        "event_log",
        "user_id string, feature string, event_type string, event_time timestamp_ntz, "
        "event_date date, batch_id bigint, row_no bigint, month_start date",
        partition_by="month_start",
    )
    QUARANTINE = Table(
        "event_log_quarantine",
        "user_id string, feature string, event_type string, time_text string, "
        "batch_id bigint, row_no bigint, reason string",
    )

    def begin(self, commit: Commit, events: DataFrame) -> None:
        self.absorb(commit, events.withColumns(dict.fromkeys(BATCH_ROW_KEY, lit(None))))

    def absorb_batches(self, commit: Commit, batches: DataFrame) -> None:
        self.absorb(commit, ingest_new_rows(commit, batches))

    def absorb(self, commit: Commit, events: DataFrame) -> None:
        quarantine_reason = (
            when(isnull("user_id"), "missing_user")
            .when(isnull("feature"), "missing_feature")
            .when(isnull("event_time"), "bad_time")
        )
        date_cols = {
            "event_date": to_event_date("event_time"),
            "month_start": month_start("event_time"),
        }
        parsed_events = (
            events.withColumnRenamed("event_time", "time_text")
            .withColumn("event_time", with_pushdown_barrier(parse_time("time_text")))
            .withColumns({"reason": quarantine_reason, **date_cols})
        )
        commit.append(self.USES, parsed_events.filter(isnull("reason")))
        commit.append(self.QUARANTINE, parsed_events.filter(col("reason").isNotNull()))

    def compact(self) -> None:
        """Compact the small files created by appends, skipping partitions that have none."""
        with self.store.commit() as commit:
            commit.compact(self.USES)
            commit.compact(self.QUARANTINE)

    def read(self) -> DataFrame:
        return self.store.read(self.USES).drop("month_start")
