"""Tests for the nightly run, log compaction and inactive-user erasure under failures and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    accounts,
    to_batch_rows,
    to_raw_rows,
    day,
    make_df,
    log,
    noon_on_day,
    make_daily_events,
    collect_sorted_rows,
    make_events_across_weeks,
)
from tests.comparison import assert_matches_sql
from tests.faults import Stopped, stop_at_commit
from tierwise import TableStore, session
from tierwise.incremental.erasure import RetainedUsage
from tierwise.incremental.event_log import EventLog
from tierwise.incremental.nightly import NightlyAdoption
from tierwise.plans import get_sql_statement, upkeep
from tierwise.sources.binding import bind_updates


def test_nightly_snapshots_preserve_point_in_time_metrics(store):
    nightly = NightlyAdoption(store)
    nightly.start(
        log(make_events_across_weeks("a", "search", uses=24, weeks=5)),
        accounts(("a", "trial", None)),
    )
    first_batch_df, second_batch_df, third_batch_df = (
        make_df(
            "event_batches",
            to_batch_rows(batch_id, make_daily_events(user, feature, {0: 1})),
        )
        for batch_id, user, feature in [
            (1, "b", "search"),
            (3, "a", "search"),
            (4, "b", "export"),
        ]
    )
    update_rows = [
        (1, "b", "trial", None, noon_on_day(102)),
        (2, "a", "paid", None, noon_on_day(104, 40_000)),
    ]
    updates_df = bind_updates(make_df("user_updates", update_rows))
    nightly.advance(first_batch_df.union(second_batch_df), updates_df)
    with stop_at_commit(), pytest.raises(Stopped):
        nightly.advance(third_batch_df, updates_df)
    assert nightly.read().count() == 2
    for replayed_df in (second_batch_df.union(third_batch_df), third_batch_df):
        nightly.advance(replayed_df, updates_df)
    assert collect_sorted_rows(nightly.read()) == [
        (day(101), "search", 25, 2, 0, 1, 0),
        (day(103), "search", 26, 2, 1, 2, 1),
        (day(104), "export", 1, 1, 0, 1, 0),
        (day(104), "search", 26, 2, 1, 1, 0),
    ]


def test_nightly_run_handles_invalid_and_duplicate_rows_when_rebucketing(
    store, monkeypatch
):
    nightly = NightlyAdoption(store)
    users_df = accounts(("a", "trial", None), ("a", "trial", None), ("", None, None))
    nightly.start(
        log(make_events_across_weeks("a", "search", uses=24, weeks=5)), users_df
    )
    # The invalid and duplicate rows are synthetic test data.
    invalid_events = [
        (None, "search", noon_on_day(0)),
        ("a", None, noon_on_day(0)),
        ("a", "search", "junk"),
    ]
    new_user_events = [(f"user {i}", "export", noon_on_day(0)) for i in range(20)]
    batch_rows = to_batch_rows(
        1,
        [
            ("a", "search", noon_on_day(0)),
            ("", "", noon_on_day(0)),
            *invalid_events,
            *new_user_events,
        ],
    )
    conflicting_updates = [
        (1, "a", "trial", None, noon_on_day(101)),
        (2, "a", None, None, noon_on_day(101)),
    ]
    update_rows = [
        *conflicting_updates,
        (3, "", "trial", "junk", noon_on_day(100)),
        (4, "a", "trial", None, noon_on_day(102)),
    ]
    updates_df = bind_updates(make_df("user_updates", 2 * update_rows))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    nightly.advance(make_df("event_batches", 2 * batch_rows), updates_df)
    nightly.advance(
        make_df("event_batches", to_batch_rows(2, invalid_events)), updates_df
    )
    assert collect_sorted_rows(nightly.read()) == [
        (day(101), "", 1, 1, 0, 1, 0),
        (day(101), "export", 20, 20, 0, 0, 0),
        (day(101), "search", 25, 1, 1, 0, 0),
        (day(102), "", 1, 1, 0, 1, 0),
        (day(102), "export", 20, 20, 0, 0, 0),
        (day(102), "search", 25, 1, 1, 1, 1),
    ]


@pytest.mark.parametrize("increments", [1, 3])
def test_nightly_history_is_independent_of_increment_count(
    spark, awkward_dir, increments
):
    job = upkeep.nightly_adoption_run
    assert_matches_sql(
        job(spark, awkward_dir, None, increments), get_sql_statement(job), awkward_dir
    )


def test_compaction_rewrites_only_month_partitions_with_appends(store):
    event_log = EventLog(store)
    initial_rows = [
        *to_raw_rows(make_daily_events("u", "search", {0: 2, 40: 1})),
        ("u", None, None, "junk"),
    ]
    event_log.start(make_df("feature_events", initial_rows))
    january_dir = store.folders()[EventLog.USES.name][0]
    late_batches = [
        make_df(
            "event_batches", to_batch_rows(n, make_daily_events("u", "search", {40: 1}))
        )
        for n in (1, 2)
    ]
    event_log.merge(late_batches[0])
    event_log.merge(
        late_batches[1].union(
            late_batches[1].withColumns({"row_no": lit(2), "event_time": lit("")})
        )
    )
    rows_before = collect_sorted_rows(event_log.read())
    with stop_at_commit(), pytest.raises(Stopped):
        event_log.compact()
    assert len(event_log.read().inputFiles()) == 4
    event_log.compact()
    event_log.merge(late_batches[0])
    assert collect_sorted_rows(event_log.read()) == rows_before
    assert [row[-2] for row in rows_before] == [None, None, None, 1, 2]
    assert len(event_log.read().inputFiles()) == 2
    assert january_dir in store.folders()[EventLog.USES.name]
    reasons = collect_sorted_rows(store.read(EventLog.QUARANTINE), "batch_id", "reason")
    assert reasons == [(None, "missing_feature"), (2, "bad_time")]


def read_user_ids_on_disk(root_dir):
    tables = (pq.read_table(path) for path in Path(root_dir).rglob("*.parquet"))
    return {row.get("user_id") for table in tables for row in table.to_pylist()} - {
        None
    }


@pytest.fixture
def idle_and_active():
    return log(
        make_daily_events("idle 180", "search", {0: 2, 20: 1}),
        make_daily_events("idle 179", "search", {21: 3}),
        make_daily_events("active", "search", {0: 1}),
        make_daily_events("active", "export", {200: 1}),
    )


@pytest.mark.parametrize("after", [False, True])
def test_erased_user_is_purged_from_disk_and_counted_once(
    store, tmp_path, idle_and_active, after
):
    retained_usage = RetainedUsage(store)
    retained_usage.start(idle_and_active)
    with stop_at_commit(after=after), pytest.raises(Stopped):
        retained_usage.erase()
    for _ in range(2):
        retained_usage.start(idle_and_active)
        assert retained_usage.erase() == []
    assert read_user_ids_on_disk(tmp_path) == {"idle 179", "active"}
    assert collect_sorted_rows(retained_usage.lifetime_figures()) == [
        ("export", "first_use", 1, 1, 0, 0),
        ("search", "first_use", 1, 1, 0, 0),
        ("search", "occasional", 1, 3, 1, 3),
    ]


def test_erase_reports_but_keeps_superseded_files_from_previous_run(
    spark, store, idle_and_active
):
    RetainedUsage(store).start(idle_and_active)
    previous_run_dirs = [path for paths in store.folders().values() for path in paths]
    reopened_usage = RetainedUsage(TableStore(spark, store.root))
    assert reopened_usage.erase(retention_days=179) == previous_run_dirs
    assert all(spark.read.parquet(path).count() for path in previous_run_dirs)
    assert (
        collect_sorted_rows(store.read(reopened_usage.USES), "user_id")
        == [("active",)] * 2
    )
