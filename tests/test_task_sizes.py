"""Tests that task count, rather than task size, scales with the input without changing results."""

import re

import pytest

from tests.builders import (
    accounts,
    to_batch_rows,
    day,
    make_df,
    log,
    noon_on_day,
    collect_sorted_rows,
    make_weekly_events,
)
from tierwise import session
from tierwise.incremental.alerts import DormancyAlerts, PowerUserAlerts
from tierwise.incremental.tiers import TierHistory, TierTable, WeeklyTrend
from tierwise.models.propensity import build_propensity_inputs
from tierwise.operators.journeys import session_paths, usage_sessions
from tierwise.operators.onboarding import tier_at_upgrade
from tierwise.operators.progression import tier_history
from tierwise.streaming.sink import start_event_merge_stream

USERS = sorted(f"user {i}" for i in range(200))
USES = [
    event for user in USERS for event in make_weekly_events(user, "export", 2, 4, 4)
]
TASKS = 20


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", len(USES) // TASKS, raising=False)


def get_shuffle_partition_counts(df):
    """Return the partition counts of the shuffles on user_id in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {
        int(n)
        for n in re.findall(r"Exchange hashpartitioning\(user_id.*?, (\d+)\),", plan)
    }


@pytest.fixture
def stored_widths(spark, monkeypatch):
    """Record the shuffle partition counts of every DataFrame that is written or checkpointed."""
    partition_counts = set()
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_partition_counts(df):
        partition_counts.update(get_shuffle_partition_counts(df))
        return df

    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: original_checkpoint(record_partition_counts(df)),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: original_write(record_partition_counts(df))),
    )
    return partition_counts


@pytest.fixture
def stream(spark, tmp_path):
    """Stream `USES` as one micro-batch, replacing the last event with a new user's much later one."""
    events_df = log(USES[:-1], [("latecomer", "export", noon_on_day(70))])
    input_dir = str(tmp_path / "log")
    events_df.write.parquet(input_dir)
    return spark.readStream.schema(events_df.schema).parquet(input_dir)


def test_tier_interval_build_and_lookup_partitions_scale_with_input_size(
    store, stored_widths, monkeypatch
):
    history = TierHistory(store)
    history.start(log(USES))
    assert stored_widths == {TASKS}

    monkeypatch.setattr(session, "ROWS_PER_TASK", 3 * len(USERS) // TASKS)
    schema = "user_id string, user_type string, updated_at timestamp_ntz"
    updates_df = make_df(schema, [("user 7", "paid", noon_on_day(10))])
    result_df = tier_at_upgrade(
        history.read(), accounts(("user 7", "trial", day(0))), updates_df
    )
    assert TASKS in get_shuffle_partition_counts(result_df)
    assert collect_sorted_rows(result_df) == [
        ("user 7", "export", day(10), "occasional", day(7), 3)
    ]


def test_tier_table_bucket_count_scales_with_initial_load(store):
    TierTable(store).start(log(USES))
    assert len(store.folders()["tiers"]) == TASKS


def test_tier_history_adds_partitions_only_for_large_input():
    assert get_shuffle_partition_counts(tier_history(log(USES))) == {TASKS}
    assert get_shuffle_partition_counts(tier_history(log(USES[:10]))) == {8}


def test_tier_intervals_are_rebucketed_for_large_batches_only(store):
    history = TierHistory(store)
    history.start(log(USES[:15]))
    history.merge(make_df("event_batches", to_batch_rows(1, USES[15:-1])))
    base_dirs = set(store.folders()["tier_spells"]) | set(
        store.folders()["deciding_days"]
    )
    assert len({path.rpartition("=")[2] for path in base_dirs}) == TASKS

    history.merge(make_df("event_batches", to_batch_rows(2, USES[-1:])))
    assert base_dirs < set(store.folders()["tier_spells"]) | set(
        store.folders()["deciding_days"]
    )
    assert get_shuffle_partition_counts(history.read()) == {TASKS}
    intervals = [
        ("first_use", day(0), day(7)),
        ("occasional", day(7), day(14)),
        ("regular", day(14), None),
    ]
    assert collect_sorted_rows(history.read()) == [
        (user, "export", *interval) for user in USERS for interval in intervals
    ]


def test_dormancy_alert_partitions_scale_with_micro_batch_size(
    store, stream, stored_widths
):
    alerts = DormancyAlerts(store)
    start_event_merge_stream(stream, alerts).awaitTermination()
    assert stored_widths == {TASKS}
    expected = [(user, "export", day(14), day(28), None) for user in USERS[:-1]]
    assert collect_sorted_rows(alerts.read()) == expected


def test_power_user_alert_partitions_scale_with_micro_batch_size(
    store, stream, stored_widths
):
    alerts = PowerUserAlerts(store)
    start_event_merge_stream(stream, alerts).awaitTermination()
    assert stored_widths == {TASKS}
    alerts.merge(
        make_df(
            "event_batches",
            to_batch_rows(1, make_weekly_events("user 7", "export", 0, 0, 0, 14, 1)),
        )
    )
    assert collect_sorted_rows(alerts.read()) == [
        ("user 7", "export", noon_on_day(28), 28)
    ]


def test_weekly_trend_partitions_scale_with_micro_batch_size(
    store, stream, stored_widths
):
    trend = WeeklyTrend(store)
    start_event_merge_stream(stream, trend).awaitTermination()
    assert stored_widths == {TASKS}
    assert trend.read().count() == 3 * len(USERS) + 1
    assert collect_sorted_rows(
        trend.read().filter("user_id = 'user 7'").drop("user_id", "feature")
    ) == [
        (day(0), 2, 0, "new"),
        (day(7), 4, 2, "increasing"),
        (day(14), 4, 4, "flat"),
    ]


def test_propensity_input_partitions_scale_with_input_size(stored_widths):
    inputs_df = build_propensity_inputs(log(USES))
    assert stored_widths == {TASKS}
    assert collect_sorted_rows(inputs_df, "user_id", "age", "early_uses") == [
        (user, 14, 6) for user in USERS
    ]


def test_sessionisation_partitions_scale_with_input_size(stored_widths):
    seconds_to_midnight = 12 * 3600
    feature_delays = [("search", 0), ("export", 60), ("export", 120)]
    session_starts = [0, seconds_to_midnight - 90]
    session_events = [
        ("owl", feature, noon_on_day(0, start + delay))
        for start in session_starts
        for feature, delay in feature_delays
    ]
    sessions_df = usage_sessions(log(USES[10:], session_events))
    assert stored_widths | get_shuffle_partition_counts(sessions_df) == {TASKS}
    assert collect_sorted_rows(sessions_df) == [
        ("owl", noon_on_day(0, start), noon_on_day(0, start + 120), 3, 2)
        for start in session_starts
    ] + [
        (user, noon_on_day(offset), noon_on_day(offset), event_count, 1)
        for user in USERS[1:]
        for offset, event_count in [(0, 2), (7, 4), (14, 4)]
    ]


def test_session_path_partitions_scale_with_input_size(stored_widths):
    assert collect_sorted_rows(session_paths(log(USES))) == [
        (["export"], 600, 200, 600, 600)
    ]
    assert stored_widths == {TASKS}
