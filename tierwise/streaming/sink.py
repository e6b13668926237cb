"""Exactly-once streaming sink for a table store."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierwise.incremental.base import IncrementalView
from tierwise.sources.store import Commit, TableStore

_CHECKPOINT_DIR = "_stream"


class CheckpointMismatchError(RuntimeError):
    """The stream's checkpoint is inconsistent with the store's last committed micro-batch."""


def write_to_store(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch's new or changed rows, in one commit per batch.

    Spark may replay the last micro-batch after a restart. The batch ID and query ID are committed
    with the data, so a replayed batch is detected and not applied twice. A lost, replaced or rolled
    back checkpoint would skip or duplicate rows, so the stream fails instead.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(store.path(f"{_CHECKPOINT_DIR}/metadata").read())["id"]
        last_query_id, last_batch_id = store.snapshot().marks.get(
            "stream", (query_id, -1)
        )
        if query_id != last_query_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise CheckpointMismatchError(
                f"{store.root} holds {last_batch_id + 1} micro-batches of query {last_query_id}, but its "
                f"checkpoint offers number {batch_id} of query {query_id}. Restore the matching "
                f"{_CHECKPOINT_DIR} folder, or start again in a new folder."
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be evaluated, or Spark would not checkpoint its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            process_batch(commit, batch_df)
            commit.marks["stream"] = query_id, batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/{_CHECKPOINT_DIR}")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def start_event_merge_stream(
    events: DataFrame, view: IncrementalView, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges usage events into an incremental view."""
    return write_to_store(events, view.store, view.absorb, interval)


def start_batch_merge_stream(
    batches: DataFrame, view: IncrementalView, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges exported batches into an incremental view, handling redelivery."""
    return write_to_store(batches, view.store, view.absorb_batches, interval)
