"""Initial load and batch ingestion logic shared by incremental views."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tierwise.functions.dates import to_event_date
from tierwise.functions.measures import default_if_missing
from tierwise.sources.binding import bind_events
from tierwise.sources.store import Commit, Table, TableStore

BATCH_ROW_KEY = ["batch_id", "row_no"]

RECEIVED_ROWS_TABLE = Table(
    "received_rows",
    "batch_id bigint, row_no bigint, export_date date, "
    "user_id string, feature string, event_type string, event_time string",
    partition_by="export_date",
)


class IncrementalView(ABC):
    """An incrementally maintained materialized view that accepts arbitrarily late events.

    Each update is one atomic commit, so an interruption never loses or double-counts data.
    """

    def __init__(self, store: TableStore) -> None:
        self.store = store

    @abstractmethod
    def absorb(self, commit: Commit, events: DataFrame) -> None:
        """Update the stored tables with events that have not been processed yet."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the materialized result."""

    def begin(self, commit: Commit, events: DataFrame) -> None:
        """Write the initial tables. By default, the history is treated as the first increment."""
        self.absorb(commit, events)

    def absorb_batches(self, commit: Commit, batches: DataFrame) -> None:
        """Apply the events from batch rows that have not already been ingested."""
        self.absorb(commit, bind_events(ingest_new_rows(commit, batches)))

    def start(self, events: DataFrame) -> None:
        """Run the initial load from historical events. No-op if the store is already initialized."""
        snapshot = self.store.snapshot()
        if snapshot.marks.get("started"):
            return
        if RECEIVED_ROWS_TABLE in snapshot:
            raise RuntimeError(
                f"{self.store.root} has taken batches; the history must come first"
            )
        with self.store.commit() as commit:
            self.begin(commit, events)
            commit.marks["started"] = True

    def merge(self, batches: DataFrame) -> None:
        """Merge exported batches into the view, skipping rows that were already ingested."""
        with self.store.commit() as commit:
            self.absorb_batches(commit, batches)


def ingest_new_rows(commit: Commit, batches: DataFrame) -> DataFrame:
    """Deduplicate batch rows, append the new ones and return them with ``export_date``.

    Ingestion is tracked per row rather than per batch, since a partial delivery may be completed
    later. Redelivered rows keep their export time, so only those export date partitions are read.
    """
    incoming_rows = batches.withColumn("export_date", to_event_date("exported_at"))
    existing_rows = read_affected_partitions(commit, RECEIVED_ROWS_TABLE, incoming_rows)
    new_rows = incoming_rows.dropDuplicates(BATCH_ROW_KEY).join(
        existing_rows, BATCH_ROW_KEY, "anti"
    )
    return commit.append(RECEIVED_ROWS_TABLE, new_rows)


def read_affected_partitions(
    commit: Commit, table: Table, increment: DataFrame
) -> DataFrame:
    """Read the partitions affected by ``increment``, without listing any other directories."""
    if table not in commit:
        return commit.read(table)
    partitions = (
        increment.select(col(table.partition_by).cast("string")).distinct().collect()
    )
    return commit.read(table, [row[0] for row in partitions])


def add_stored_counts(
    increment: DataFrame,
    stored: DataFrame,
    join_key: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return ``increment`` with the stored values for the same key added to its ``count_cols``."""
    stored_counts = stored.select(*join_key, struct(*count_cols).alias("before"))
    totals = {
        name: col(name) + default_if_missing(f"before.{name}") for name in count_cols
    }
    return (
        increment.join(stored_counts, list(join_key), "left")
        .withColumns(totals)
        .drop("before")
    )


def split_by_time(df: DataFrame, time_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` consecutive, equal-width ranges of ``time_col``."""
    timestamp = col(time_col).cast("timestamp_ntz")
    min_time, max_time = df.agg(F.min(timestamp), F.max(timestamp)).first()
    if min_time is None:
        return [df]
    bounds = [
        min_time + (max_time - min_time) * i / num_splits for i in range(1, num_splits)
    ]
    after_bounds = [
        (timestamp > lit(bound.isoformat()).cast("timestamp_ntz")) for bound in bounds
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in zip(
            [lit(True), *after_bounds], [*after_bounds, lit(False)]
        )
    ]
