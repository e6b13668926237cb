"""Exactly-once ingestion of event CSV files from a landing directory."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tierwise.sources.archive import export_names, restore_exports, with_file_name
from tierwise.sources.csv_files import (
    EVENT_QUARANTINE,
    EVENTS,
    select_valid_events,
    validate_event_lines,
    materialize_validated_lines,
    read_lines,
    rejected,
)
from tierwise.sources.store import Commit, Table, TableStore
from tierwise.sources.tables import FILES_PER_BATCH, create_file_stream_reader
from tierwise.streaming.sink import write_to_store

EXPORT_NAMES = Table("export_names", "export string, file_name string")


def start_csv_ingest_stream(
    input_dir: str,
    store: TableStore,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends valid CSV lines to the event table and quarantines the rest."""

    def ingest_batch(commit: Commit, batch_df: DataFrame) -> None:
        validated_df = materialize_validated_lines(
            commit, validate_event_lines(batch_df)
        )
        commit.append(EVENTS, select_valid_events(validated_df))
        commit.append(EVENT_QUARANTINE, rejected(validated_df))

    lines = read_lines(
        create_file_stream_reader(store.spark, files_per_batch), input_dir
    )
    return write_to_store(lines, store, ingest_batch, interval)


def replay_archive(lines: DataFrame, store: TableStore, num_batches: int = 2) -> None:
    """Replay archived lines into the store's inbox in batches, ingesting each batch in turn.

    Each batch contains part of every file. It is staged and then moved into the inbox atomically,
    so an interrupted replay of the same archive resumes where it stopped.
    """
    with store.commit() as commit:
        commit.pin(waves=num_batches, archived_lines=lines.count())
        commit.replace(EXPORT_NAMES, export_names(lines))
    for batch_id in range(num_batches):
        landing_path = store.path(f"inbox/wave-{batch_id}")
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        if not landing_path.exists():
            assigned_batch = pmod(
                col("line_no") % num_batches + F.hash("file_name"), lit(num_batches)
            )
            restore_exports(
                lines.filter(assigned_batch == batch_id), f"{store.root}/{staging_dir}"
            )
            if not store.path(staging_dir).publish_as(landing_path):
                raise OSError(f"Could not move wave {batch_id} into {store.root}/inbox")
        start_csv_ingest_stream(f"{store.root}/inbox", store).awaitTermination()


def summarise_ingest(store: TableStore) -> DataFrame:
    """Return each export's accepted and rejected line counts and accepted event time range."""
    snapshot = store.snapshot()
    lines = snapshot.read(EVENTS).unionByName(
        snapshot.read(EVENT_QUARANTINE), allowMissingColumns=True
    )
    file_stats_df = lines.groupBy("source_file").agg(
        count("event_time").alias("accepted"),
        count("reason").alias("rejected"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    named_stats_df = with_file_name(file_stats_df, snapshot.read(EXPORT_NAMES))
    return named_stats_df.groupBy("file_name").agg(
        F.sum("accepted").alias("accepted_lines"),
        F.sum("rejected").alias("rejected_lines"),
        F.min("first").alias("first_event_time"),
        F.max("last").alias("last_event_time"),
    )
