"""Test that end-to-end runs publish complete reports and handle interruptions and reruns."""

import pytest

from tests.builders import (
    to_raw_rows,
    make_df,
    noon_on_day,
    collect_sorted_rows,
    make_events_across_weeks,
    make_weekly_events,
)
from tests.comparison import assert_matches_sql
from tests.faults import Stopped, stop_at_commit
from tierwise import EventMapping, TierRules, publishing
from tierwise.plans import get_jobs, get_sql_statement
from tierwise.sources.tables import SchemaError, read_table


def test_interrupted_run_resumes_from_original_inputs(spark, awkward_dir, store):
    events = read_table(spark, awkward_dir, "feature_events")
    users = read_table(spark, awkward_dir, "app_users")
    with stop_at_commit(4), pytest.raises(Stopped):
        publishing.publish_reports(events, users, store)
    committed = store.folders()
    assert committed.keys() & publishing.CONTROL_COLUMNS == {
        publishing.TIERS,
        publishing.FUNNEL,
    }

    publishing.publish_reports(events.union(events), users, store)
    assert store.folders()[publishing.TIERS] == committed[publishing.TIERS]
    for name in publishing.CONTROL_COLUMNS:
        assert_matches_sql(
            store.read(name), get_sql_statement(get_jobs()[name]), awkward_dir
        )


def test_interrupted_run_restarts_when_rules_change(store):
    inputs = make_df(
        "feature_events", to_raw_rows(make_weekly_events("u", "search", 2))
    ), make_df("app_users", [])
    with stop_at_commit(3), pytest.raises(Stopped):
        publishing.publish_reports(*inputs, store)
    publishing.publish_reports(*inputs, store, TierRules(occasional_uses=2))
    assert collect_sorted_rows(store.read(publishing.TIERS), "adoption_tier") == [
        ("occasional",)
    ]


def test_rerun_overwrites_completed_run_and_audits_dropped_rows(store):
    users = make_df(
        "app_users", [("u", "paid", None), ("u", "trial", None), (None, None, None)]
    )
    for event_rows in (
        make_weekly_events("u", "search", 1),
        make_weekly_events("u", "search", 2, 3),
    ):
        events = make_df(
            "feature_events", [*to_raw_rows(event_rows), ("u", "search", None, "junk")]
        )
        totals = publishing.publish_reports(events, users, store)
    assert ("weekly_usage", 2, 5) in collect_sorted_rows(totals)
    assert collect_sorted_rows(store.read("input_audit")) == [
        ("events", 6, 5, 1),
        ("users", 3, 1, 2),
    ]


def test_interrupted_csv_run_publishes_nothing_and_rerun_publishes_all_tables(
    store, tmp_path
):
    lines = [
        ",".join(row)
        for row in to_raw_rows(
            make_events_across_weeks("u", "search", uses=25, weeks=5)
        )
    ]
    (tmp_path / "events.csv").write_text("\n".join([*lines, "junk"]))
    (tmp_path / "users.csv").write_text("u,trial,2021-01-01")
    inputs = f"{tmp_path}/events.csv", f"{tmp_path}/users.csv"
    with stop_at_commit(), pytest.raises(Stopped):
        publishing.run_from_csv(*inputs, store)
    assert store.folders() == {}

    funnel = publishing.run_from_csv(*inputs, store)
    assert collect_sorted_rows(funnel, "feature", "trial_to_power_pct") == [
        ("search", 100.0)
    ]
    assert {name: store.read(name).count() for name in store.folders()} == {
        "events": 25,
        "event_quarantine": 1,
        "users": 1,
        "user_quarantine": 0,
        "tier_classification": 1,
        "adoption_funnel": 1,
    }


def test_warehouse_rerun_overwrites_both_reports_unless_mapping_is_invalid(store):
    users = make_df("warehouse_users", [])
    for feature in ("search", "export"):
        events = make_df(
            "warehouse_events", [(2**40, feature, "engagement", noon_on_day(0))]
        )
        publishing.run_from_warehouse(events, users, store)
    with pytest.raises(SchemaError, match="no column feature, event_time"):
        publishing.run_from_warehouse(events, users, store, EventMapping())
    assert collect_sorted_rows(store.read(publishing.TIERS), "user_id", "feature") == [
        (2**40, "export")
    ]
    assert collect_sorted_rows(store.read(publishing.FUNNEL), "feature") == [
        ("export",)
    ]
