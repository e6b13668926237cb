"""Test that skew handling preserves results and distributes skewed keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    make_df,
    log,
    noon_on_day,
    collect_sorted_rows,
    make_weekly_events,
)
from tests.comparison import assert_matches_sql
from tierwise import session
from tierwise.incremental.alerts import PowerUserAlerts
from tierwise.operators import journeys
from tierwise.operators.segments import usage_by_segment_at_time
from tierwise.operators.sequence import attach_first_use, sequence_events
from tierwise.operators.skew import detect_skewed_keys, repeat_rows
from tierwise.plans import activity, get_sql_statement
from tierwise.plans.inputs import read_usage_log, read_user_accounts, user_updates


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_skewed_key_limit_defaults_to_shuffle_partition_count():
    key_counts = make_df("name string, n bigint", [(f"key{n}", n) for n in range(30)])
    assert detect_skewed_keys(key_counts, ["name"], "n", threshold=29) is None
    assert collect_sorted_rows(
        key_counts.filter(detect_skewed_keys(key_counts, ["name"], "n", 27)), "n"
    ) == [(28,), (29,)]
    assert collect_sorted_rows(
        key_counts.filter(detect_skewed_keys(key_counts, ["name"], "n", 0)), "n"
    ) == [(n,) for n in range(22, 30)]


def test_skewed_key_limit_is_configurable():
    key_counts = make_df("name string, n bigint", [(f"key{n}", n) for n in range(30)])
    assert (
        key_counts.filter(
            detect_skewed_keys(key_counts, ["name"], "n", 0, limit=20)
        ).count()
        == 20
    )


def test_rows_are_repeated_across_chunk_boundaries():
    repeated = repeat_rows(make_df("n bigint", [(1,), (3,), (4,), (7,)]), "n", chunk=3)
    assert collect_sorted_rows(repeated) == [
        (n, copy) for n in (1, 3, 4, 7) for copy in range(1, n + 1)
    ]


@pytest.mark.parametrize(
    "heavy_rows", [5, 100], ids=["heavy hours", "heavy pairs only"]
)
def test_skew_handling_preserves_event_sequence(spark, awkward_dir, heavy_rows):
    bot_events = [
        ("robot", "export", noon_on_day(0, 900 * (n // 2))) for n in range(500)
    ]
    events = read_usage_log(spark, awkward_dir).union(log(bot_events))
    assert (
        events.groupBy("user_id", "feature")
        .count()
        .filter(f"count > {heavy_rows}")
        .take(1)
    )
    assert collect_sorted_rows(
        sequence_events(events, heavy_rows=heavy_rows)
    ) == collect_sorted_rows(sequence_events(events))


def test_attach_first_use_matches_sql_for_skewed_pairs(spark, awkward_dir):
    result = attach_first_use(read_usage_log(spark, awkward_dir), heavy_rows=5)
    assert_matches_sql(
        result, get_sql_statement(activity.attach_first_use), awkward_dir
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_skewed_users_are_attributed_to_segment_at_event_time(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    inputs = (
        read_usage_log(spark, data_dir),
        read_user_accounts(spark, data_dir),
        user_updates(spark, data_dir),
    )
    segment_usage = usage_by_segment_at_time(*inputs)
    assert_matches_sql(
        segment_usage, get_sql_statement(activity.usage_by_segment_at_time), data_dir
    )


def test_session_paths_match_sql_for_skewed_users(spark, awkward_dir):
    paths = journeys.session_paths(read_usage_log(spark, awkward_dir), heavy_rows=5)
    assert_matches_sql(paths, get_sql_statement(activity.session_paths), awkward_dir)


def test_duplicate_events_are_numbered_across_partitions():
    duplicates = [("robot", "export", noon_on_day(0))] * 4000
    numbered = sequence_events(
        log(duplicates, [("robot", "export", noon_on_day(-1))]), heavy_rows=50
    )
    assert collect_sorted_rows(numbered, "use_number") == [
        (number,) for number in range(1, 4002)
    ]
    assert max_partition_fraction(numbered) < 0.3


def test_alerts_repartition_skewed_events_before_sorting(spark, store, monkeypatch):
    repartitioned_dfs = []
    df_class = type(spark.range(0))
    repartition = df_class.repartition
    events = log(make_weekly_events("robot", "export", 4000, 1, 1, 1, 1)).repartition(
        40
    )

    def record_repartition(df, *keys):
        repartitioned_dfs.append(repartition(df, *keys))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(df_class, "repartition", record_repartition)
    alerts = PowerUserAlerts(store)
    alerts.start(events)
    assert (
        "Sort"
        not in repartitioned_dfs[0]._jdf.queryExecution().executedPlan().toString()
    )
    assert max_partition_fraction(repartitioned_dfs[0]) < 0.3
    assert collect_sorted_rows(alerts.read()) == [
        ("robot", "export", noon_on_day(28), 28)
    ]


def test_long_session_with_many_features_is_sorted_across_partitions(
    spark, monkeypatch
):
    max_fractions = []
    checkpoint = journeys.checkpoint

    def record_checkpoint(df):
        max_fractions.append(max_partition_fraction(checkpointed := checkpoint(df)))
        return checkpointed

    monkeypatch.setattr(journeys, "checkpoint", record_checkpoint)
    monkeypatch.setattr(session, "checkpoint", record_checkpoint)
    events = log(
        [
            ("robot", f"feature {n % 3000}", noon_on_day(0, 600 * n))
            for n in range(12_000)
        ]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sessions = collect_sorted_rows(journeys.usage_sessions(events))
        path_count = journeys.session_paths(events).count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sessions == [
        ("robot", noon_on_day(0), noon_on_day(0, 600 * 11_999), 12_000, 3000)
    ]
    assert path_count == 3 * 3000
    assert len(max_fractions) == 2
    assert max(max_fractions) < 0.3
