"""Property-based tests for invariants that hold for any event log."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import accounts, log, collect_sorted_rows
from tests.comparison import assert_matches_sql
from tierwise.operators import activity, funnel, journeys, rolling, trends
from tierwise.plans import get_jobs, get_sql_statement

event_bursts = st.tuples(
    st.sampled_from(["a", "b", ""]),
    st.sampled_from(["search", "export"]),
    st.datetimes(datetime(1969, 11, 1), datetime(1970, 3, 1)),
    st.lists(st.integers(0, 4000), min_size=1, max_size=8),
)
event_logs = st.lists(event_bursts, min_size=1, max_size=40).map(
    lambda bursts: [
        (user, feature, start + timedelta(seconds=offset))
        for user, feature, start, offsets in bursts
        for offset in offsets
    ]
)


@settings(max_examples=8)
@given(event_logs)
def test_lifetime_totals_match_reference_implementation(events):
    dates, weeks = defaultdict(list), defaultdict(set)
    for user, feature, ts in events:
        dates[user, feature].append(ts.date())
        weeks[user, feature].add(ts.isocalendar()[:2])
    assert collect_sorted_rows(activity.pair_totals(log(events))) == sorted(
        (*pair, len(days), len(set(days)), len(weeks[pair]), min(days), max(days))
        for pair, days in dates.items()
    )


@settings(max_examples=8)
@given(event_logs)
def test_sessionization_matches_reference_implementation(events):
    sessions = []
    for user, ts, feature in sorted(
        (user, ts, feature) for user, feature, ts in events
    ):
        previous = sessions[-1][-1] if sessions else None
        if (
            previous is None
            or previous[0] != user
            or ts - previous[1] > timedelta(seconds=1800)
        ):
            sessions.append([])
        sessions[-1].append((user, ts, feature))
    assert collect_sorted_rows(journeys.usage_sessions(log(events))) == [
        (s[0][0], s[0][1], s[-1][1], len(s), len({feature for *_, feature in s}))
        for s in sessions
    ]


@settings(max_examples=4)
@given(event_logs)
def test_time_series_totals_equal_event_count(events):
    for build_series, column in [
        (trends.dense_weekly_trend, "uses_this_week"),
        (trends.product_week_usage, "uses_this_week"),
        (rolling.calendar_rolling_average, "daily_uses"),
    ]:
        assert sum(
            n for (n,) in collect_sorted_rows(build_series(log(events)), column)
        ) == len(events)


@settings(max_examples=4)
@given(event_logs)
def test_funnel_reach_is_non_increasing(events):
    reach = collect_sorted_rows(
        funnel.adoption_funnel(log(events), accounts()), *funnel.REACH_COLUMNS
    )
    assert all(list(row) == sorted(row, reverse=True) for row in reach)
    assert sum(row[0] for row in reach) == len({event[:2] for event in events})


@pytest.fixture
def unusual_settings(spark):
    overrides = {
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.usefixtures("unusual_settings")
@pytest.mark.parametrize(
    "name",
    [
        "tier_classification",
        "usage_sessions",
        "load_events_csv",
        "upsert_users",
        "stream_rolling_usage",
    ],
)
def test_results_do_not_depend_on_session_settings(spark, awkward_dir, name):
    job = get_jobs()[name]
    assert_matches_sql(job(spark, awkward_dir), get_sql_statement(job), awkward_dir)
