"""Tests that incremental tables reach the same state regardless of batching, replays or crashes."""

from datetime import date, datetime

import pytest

from tests.builders import (
    accounts,
    to_batch_rows,
    day,
    make_df,
    log,
    noon_on_day,
    make_daily_events,
    collect_sorted_rows,
    make_weekly_events,
)
from tests.comparison import assert_matches_sql
from tests.faults import Stopped, stop_at_commit
from tierwise import TableStore, TierRules
from tierwise.incremental.alerts import DormancyAlerts, PowerUserAlerts
from tierwise.incremental.base import split_by_time
from tierwise.incremental.counts import DailyCounts, PublishedWeeks
from tierwise.incremental.tiers import TierHistory, TierTable, WeeklyTrend
from tierwise.incremental.users import UserTable
from tierwise.plans import get_sql_statement, upkeep
from tierwise.plans.inputs import read_usage_log
from tierwise.sources.binding import bind_updates
from tierwise.sources.tables import read_table


def make_batch_df(batch_id, *event_groups):
    return make_df(
        "event_batches",
        to_batch_rows(batch_id, [event for group in event_groups for event in group]),
    )


def read_latest_layer(store, table):
    layer_path = f"{store.root}/{table.name}/{store.path(table.name).names()[-1]}"
    return store.spark.read.schema(table.columns).parquet(layer_path)


@pytest.mark.parametrize(
    ("kind", "job", "view"),
    [
        (DailyCounts, upkeep.merge_daily_counts, DailyCounts.read),
        (TierTable, upkeep.incremental_tier_refresh, TierTable.read),
        (TierHistory, upkeep.tier_spells, TierHistory.read),
        (PublishedWeeks, upkeep.late_week_restatement, PublishedWeeks.restatements),
    ],
)
def test_merge_is_idempotent_across_partial_batches_replays_and_failed_commit(
    spark, awkward_dir, store, kind, job, view
):
    events = read_usage_log(spark, awkward_dir)
    batches = read_table(spark, awkward_dir, "event_batches")
    partial_batches = batches.filter("row_no <= 40 AND batch_id != 7")
    kind(store).start(events)
    kind(store).merge(partial_batches)
    with stop_at_commit(), pytest.raises(Stopped):
        kind(store).merge(batches)

    resumed = kind(TableStore(spark, store.root))
    resumed.start(events)
    resumed.merge(batches)
    resumed.merge(partial_batches)
    assert_matches_sql(view(resumed), get_sql_statement(job), awkward_dir)


def test_split_by_time_has_no_gaps_or_overlaps():
    df = make_df(
        "at timestamp_ntz", [(noon_on_day(offset),) for offset in (0, 1, 2, 3, 6, 6)]
    )
    assert [chunk.count() for chunk in split_by_time(df, "at", 3)] == [3, 1, 2]
    assert [chunk.count() for chunk in split_by_time(df, "at", 1)] == [6]


def test_merge_writes_only_affected_user_feature_pairs(store):
    tiers = TierTable(store)
    tiers.start(
        log(
            make_weekly_events("a", "search", 4, 4),
            make_weekly_events("b", "search", 1),
        )
    )
    tiers.merge(
        make_batch_df(
            1,
            make_daily_events("a", "search", {-7: 1, 8: 1}),
            make_weekly_events("c", "search", 1),
        )
    )
    assert collect_sorted_rows(
        read_latest_layer(store, TierTable.TIERS), "user_id"
    ) == [("a",), ("c",)]
    assert collect_sorted_rows(tiers.read().drop("feature")) == [
        ("a", 10, 3, day(-7), day(8), "regular", "occasional"),
        ("b", 1, 1, day(0), day(0), "first_use", "first_use"),
        ("c", 1, 1, day(0), day(0), "first_use", None),
    ]


def test_late_event_updates_historical_tiers(store):
    def get_tiers_on_days(*offsets):
        return [
            [row.adoption_tier for row in history.on(day(n)).collect()] for n in offsets
        ]

    history = TierHistory(store)
    history.start(log(make_daily_events("u", "search", {0: 2, 9: 1})))
    assert get_tiers_on_days(-1, 8, 9) == [[], ["first_use"], ["occasional"]]
    history.merge(make_batch_df(1, make_daily_events("u", "search", {-1: 1})))
    assert get_tiers_on_days(-1, 0, 9) == [
        ["first_use"],
        ["occasional"],
        ["occasional"],
    ]


def test_rejects_initial_load_after_incremental_batches(store):
    counts = DailyCounts(store)
    counts.merge(make_batch_df(1, make_weekly_events("a", "search", 1)))
    with pytest.raises(RuntimeError, match="history must come first"):
        counts.start(log(make_weekly_events("a", "search", 1)))


def test_merge_rejects_changed_tier_rules(store):
    TierTable(store).start(log(make_weekly_events("a", "search", 1)))
    with pytest.raises(ValueError, match="was built with rules"):
        TierTable(store, TierRules(power_uses=30)).merge(
            make_batch_df(1, make_weekly_events("a", "search", 1))
        )


def test_merge_handles_min_and_max_dates(store):
    boundary_events = [
        ("a", "search", datetime(1, 1, 1)),
        ("a", "search", datetime(9999, 12, 31)),
    ]
    counts = DailyCounts(store)
    counts.merge(make_batch_df(1, boundary_events))
    counts.merge(make_batch_df(2, boundary_events))
    assert collect_sorted_rows(counts.read(), "event_date", "daily_uses") == [
        (date.min, 2),
        (date.max, 2),
    ]


def test_only_published_weeks_with_late_events_are_restated(store):
    weeks = PublishedWeeks(store)
    weeks.start(log(make_weekly_events("a", "search", 2, 3)))
    weeks.merge(
        make_batch_df(
            1,
            make_daily_events("a", "search", {1: 1, 14: 5}),
            make_daily_events("b", "search", {2: 1}),
        )
    )
    assert collect_sorted_rows(weeks.restatements()) == [("search", day(0), 2, 4, 1, 2)]
    assert collect_sorted_rows(weeks.read()) == [
        ("search", day(0), 4, 2),
        ("search", day(7), 3, 1),
    ]
    assert collect_sorted_rows(
        read_latest_layer(store, PublishedWeeks.FIGURES), "week_start"
    ) == [(day(0),)]


def test_late_events_update_only_their_week_and_next_active_week(store):
    trend = WeeklyTrend(store)
    trend.start(log(make_weekly_events("u", "search", 1, 0, 3, 3)))
    trend.merge(make_batch_df(1, make_weekly_events("u", "search", 0, 5)))
    assert collect_sorted_rows(
        read_latest_layer(store, WeeklyTrend.WEEKS), "week_start", "usage_trend"
    ) == [
        (day(7), "increasing"),
        (day(14), "decreasing"),
    ]


def test_user_upsert_ignores_stale_updates(store):
    def make_updates_df(*rows):
        return bind_updates(make_df("user_updates", list(rows)))

    users = UserTable(store)
    initial_users = accounts(("a", "trial", day(0)), ("b", "trial", day(0)))
    users.start(initial_users)
    users.merge(
        make_updates_df(
            (5, "a", None, "junk", noon_on_day(9)),
            (1, "c", "trial", None, noon_on_day(1)),
        )
    )
    users.merge(
        make_updates_df(
            (9, "a", "paid", None, noon_on_day(8)),
            (4, "a", "paid", None, noon_on_day(9)),
        )
    )
    users.merge(make_updates_df((2, "c", "paid", "2021-01-05", noon_on_day(1))))
    users.start(initial_users)
    assert collect_sorted_rows(users.read()) == [
        ("a", None, None, noon_on_day(9)),
        ("b", "trial", day(0), None),
        ("c", "paid", day(1), noon_on_day(1)),
    ]


def test_power_user_alert_is_emitted_once_and_corrected_by_late_events(store):
    alerts = PowerUserAlerts(store)
    alerts.start(log(make_weekly_events("u", "search", 30, 1, 1, 1)))
    assert alerts.read().isEmpty()
    alerts.merge(make_batch_df(1, make_daily_events("u", "search", {30: 1})))
    assert collect_sorted_rows(alerts.read()) == [("u", "search", noon_on_day(30), 30)]
    alerts.merge(make_batch_df(2, make_daily_events("u", "search", {40: 50})))
    assert read_latest_layer(store, PowerUserAlerts.ALERTS).isEmpty()
    alerts.merge(make_batch_df(3, make_daily_events("u", "search", {-3: 1})))
    assert collect_sorted_rows(alerts.read()) == [("u", "search", noon_on_day(21), 24)]
    state_row = store.read(PowerUserAlerts.EVIDENCE).first()
    assert (len(state_row.first_uses), len(state_row.week_openers)) == (25, 5)


def test_alert_counts_duplicate_events_and_empty_keys_but_skips_invalid_rows(store):
    alerts = PowerUserAlerts(store)
    alerts.start(log())
    # The invalid rows are synthetic test data.
    null_key_events = make_weekly_events(None, "", 21, 1, 1, 1, 1) + make_weekly_events(
        "", None, 21, 1, 1, 1, 1
    )
    alerts.merge(
        make_batch_df(
            1,
            null_key_events,
            [("", "", "junk")],
            make_weekly_events("", "", 20, 1, 1, 1, 1),
        )
    )
    assert alerts.read().isEmpty()
    alerts.merge(make_batch_df(2, make_daily_events("", "", {0: 1})))
    assert collect_sorted_rows(alerts.read()) == [("", "", noon_on_day(28), 28)]


def test_dormancy_alert_is_opened_closed_and_withdrawn(store):
    def read_stored_alerts():
        return collect_sorted_rows(
            store.read(DormancyAlerts.ALERTS), "alert_date", "returned_date", "status"
        )

    alerts = DormancyAlerts(store)
    alerts.start(
        log(
            make_weekly_events("u", "search", 8, 1, 1),
            make_daily_events("other", "export", {27: 1}),
        )
    )
    assert read_stored_alerts() == []
    alerts.merge(make_batch_df(1, make_daily_events("other", "export", {28: 1})))
    assert read_stored_alerts() == [(day(28), None, "open")]
    alerts.merge(make_batch_df(2, make_daily_events("u", "search", {30: 1})))
    assert read_stored_alerts() == [(day(28), day(30), "closed")]
    alerts.merge(make_batch_df(3, make_daily_events("u", "search", {28: 1})))
    assert read_stored_alerts() == [(day(28), None, "withdrawn")]
    assert alerts.read().isEmpty()
