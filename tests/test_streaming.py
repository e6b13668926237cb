"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import shutil
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_tables
from tests.builders import (
    make_arrow_table,
    to_raw_rows,
    collect_sorted_rows,
    make_weekly_events,
)
from tests.comparison import assert_matches_sql
from tests.faults import stop_at_commit
from tierwise import TableStore
from tierwise.plans import get_jobs, get_sql_statement
from tierwise.plans.inputs import read_usage_stream
from tierwise.sources.tables import SCHEMAS
from tierwise.streaming.aggregates import LIVE_TIERS, start_tiers_stream
from tierwise.streaming.csv_ingest import start_csv_ingest_stream, summarise_ingest

STREAMED_TABLES = ("feature_events", "event_batches")
TABLE_STREAM_JOBS = [name for name in get_jobs("live") if name != "stream_csv_ingest"]


def write_stream_input(data_dir, table, batch_index, rows, partition=""):
    target_dir = data_dir / f"{table}.parquet" / partition
    target_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows), target_dir / f".{batch_index}"
    )
    # Backdate each batch a month more than the last to simulate copies that preserve mtime.
    mtime = time.time() - batch_index * 30 * 86_400
    os.utime(target_dir / f".{batch_index}", (mtime, mtime))
    (target_dir / f".{batch_index}").rename(target_dir / f"{batch_index}.parquet")


@pytest.mark.parametrize("name", TABLE_STREAM_JOBS)
def test_stream_matches_sql_with_out_of_order_batches_and_failures_around_commit(
    spark, tmp_path, name
):
    job = get_jobs()[name]
    tables = awkward_tables.generate_tables()
    data_dir = tmp_path / "data"
    for table in tables.keys() - STREAMED_TABLES:
        write_stream_input(data_dir, table, 0, tables[table])

    for batch_index, stop_after_commit in enumerate([None, True, False]):
        for table in STREAMED_TABLES:
            write_stream_input(
                data_dir, table, batch_index, tables[table][batch_index::3]
            )
        if stop_after_commit is not None:
            expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
            with stop_at_commit(after=stop_after_commit), expect_failure:
                job(spark, str(data_dir), f"{tmp_path}/out")
        result_df = job(spark, str(data_dir), f"{tmp_path}/out")
        assert_matches_sql(result_df, get_sql_statement(job), str(data_dir))


@pytest.mark.parametrize("name", TABLE_STREAM_JOBS)
def test_stream_discovers_partition_added_between_runs(
    spark, awkward_dir, tmp_path, name
):
    job = get_jobs()[name]
    tables = awkward_tables.generate_tables()
    write_stream_input(tmp_path, "app_users", 0, tables["app_users"])
    for batch_index in range(2):
        for table in STREAMED_TABLES:
            write_stream_input(
                tmp_path,
                table,
                batch_index,
                tables[table][batch_index::2],
                f"day={batch_index}",
            )
        result_df = job(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(result_df, get_sql_statement(job), awkward_dir)


@pytest.mark.parametrize("lost", ["_stream", "_commits"])
def test_stream_fails_on_store_and_checkpoint_mismatch(spark, tmp_path, lost):
    job = get_jobs()["stream_tier_table"]
    write_stream_input(
        tmp_path, "feature_events", 0, to_raw_rows(make_weekly_events("u", "search", 2))
    )
    job(spark, str(tmp_path), f"{tmp_path}/out")
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns(lost)
    )
    dirs_before = TableStore(spark, tmp_path / "copy").folders()
    write_stream_input(
        tmp_path, "feature_events", 1, to_raw_rows(make_weekly_events("u", "search", 3))
    )
    with pytest.raises(
        StreamingQueryException, match="Restore the matching _stream folder"
    ):
        job(spark, str(tmp_path), f"{tmp_path}/copy")
    assert TableStore(spark, tmp_path / "copy").folders() == dirs_before


@pytest.mark.parametrize("after", [False, True])
def test_archived_csv_replays_in_two_batches_and_resumes_after_failure(
    spark, tmp_path, after
):
    job = get_jobs()["stream_csv_ingest"]
    file_name = "é" * 300
    event_time = datetime(2024, 5, 1, 10)
    lines = [f"u,search,,{event_time}"] * 4 + ["junk"]
    write_stream_input(
        tmp_path,
        "event_csv_lines",
        0,
        [(file_name, n, line) for n, line in enumerate(lines, 1)],
    )
    with stop_at_commit(2, after), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        assert collect_sorted_rows(job(spark, str(tmp_path), f"{tmp_path}/out")) == [
            (file_name, 4, 1, event_time, event_time)
        ]
    assert (
        len(
            {
                part_file.parents[1]
                for part_file in (tmp_path / "out/inbox").rglob("part-*")
            }
        )
        == 2
    )


def test_running_stream_picks_up_new_files(spark, store, tmp_path):
    write_stream_input(
        tmp_path, "feature_events", 0, to_raw_rows(make_weekly_events("u", "search", 2))
    )
    query = start_tiers_stream(
        read_usage_stream(spark, str(tmp_path)), store, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(store.read(LIVE_TIERS), "adoption_tier") == [
            ("first_use",)
        ]
        write_stream_input(
            tmp_path,
            "feature_events",
            1,
            to_raw_rows(make_weekly_events("u", "search", 6, 1, 1)),
        )
        # The first call can return on a trigger that listed the directory before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(store.read(LIVE_TIERS), "adoption_tier") == [
            ("regular",)
        ]
    finally:
        query.stop()


def test_csv_files_are_ingested_exactly_once_regardless_of_age(store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "new + 100%.csv").write_text(
        "u,search,,2024-05-01 10:00:00\n" * 2 + "junk\n"
    )
    with stop_at_commit(after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_csv_ingest_stream(str(inbox), store).awaitTermination()
    (inbox / "old.csv").write_text("user_id,feature,event_type,event_time\nu,,,\n")
    os.utime(inbox / "old.csv", (1, 1))
    for _ in range(2):
        start_csv_ingest_stream(str(inbox), store).awaitTermination()

    event_time = datetime(2024, 5, 1, 10)
    assert collect_sorted_rows(summarise_ingest(store)) == [
        ("new + 100%.csv", 2, 1, event_time, event_time),
        ("old.csv", 0, 1, None, None),
    ]
