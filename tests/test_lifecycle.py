"""Example-based tests for calendar time series, tier progression, retention and sessions."""

from datetime import date

import pytest

from tests.builders import (
    accounts,
    catalog,
    day,
    make_df,
    log,
    noon_on_day,
    make_daily_events,
    collect_sorted_rows,
    make_events_across_weeks,
    make_weekly_events,
)
from tierwise.functions.tiers import Tier
from tierwise.operators import (
    activity,
    coadoption,
    funnel,
    journeys,
    onboarding,
    progression,
    retention,
    rolling,
    trends,
)

# The user is regular in week 3, drops to occasional at 25 uses in week 4, and is a power user in week 5.
FALL_AND_RECOVER = make_weekly_events("u", "search", 8, 8, 8, 1, 1)


def test_inactive_weeks_are_zero_filled_through_end_date():
    events = log(make_weekly_events("u", "search", 4, 2, 0, 0, 2, 0, 9))
    dense_trend = trends.dense_weekly_trend(events, until=day(36))
    assert collect_sorted_rows(
        dense_trend, "week_start", "uses_this_week", "usage_trend"
    ) == [
        (day(0), 4, "new"),
        (day(7), 2, "decreasing"),
        (day(14), 0, "decreasing"),
        (day(21), 0, "flat"),
        (day(28), 2, "increasing"),
        (day(35), 0, "decreasing"),
    ]


def test_calendar_rolling_average_decays_after_one_day_spike():
    averages = rolling.calendar_rolling_average(
        log(make_weekly_events("u", "search", 10)), until=day(7)
    )
    assert [
        mean
        for _, mean in collect_sorted_rows(averages, "event_date", "rolling_7day_avg")
    ] == [
        *(10.0, 5.0, 3.33, 2.5, 2.0, 1.67, 1.43),
        0.0,
    ]


def test_spike_requires_ten_uses_and_three_times_daily_rate():
    events = log(
        make_daily_events("alone", "search", {0: 10}),
        make_daily_events("few", "search", {0: 9}),
        make_daily_events("at_limit", "search", {0: 8, 1: 8, 6: 12}),
        make_daily_events("below", "search", {0: 9, 1: 8, 6: 12}),
    )
    spikes = rolling.usage_spikes(events)
    assert collect_sorted_rows(spikes, "user_id", "daily_rate") == [
        ("alone", 1.43),
        ("at_limit", 4.0),
    ]


def test_only_adjacent_calendar_weeks_are_compared():
    week_over_week = trends.previous_calendar_week(
        log(make_weekly_events("u", "search", 4, 2, 0, 0, 2))
    )
    assert collect_sorted_rows(week_over_week) == [("u", "search", day(7), 2, 4)]


def test_fill_week_spine_zero_fills_missing_weeks():
    spine = make_df(
        "user_id string, feature string, week_start date",
        [("u", "search", day(n)) for n in (0, 7)],
    )
    weekly_counts = activity.weekly_counts(
        log(make_weekly_events("u", "search", 4, 0, 2))
    )
    assert collect_sorted_rows(
        trends.fill_week_spine(spine, weekly_counts), "week_start", "uses_this_week"
    ) == [
        (day(0), 4),
        (day(7), 0),
    ]


def test_attach_recent_weeks_preserves_all_user_feature_pairs():
    pairs = make_df(
        "user_id string, feature string", [(user, "search") for user in "abc"]
    )
    events = log(
        make_weekly_events("a", "search", 1, 4, 0, 2),
        make_weekly_events("b", "search", 3),
    )
    assert collect_sorted_rows(
        trends.attach_recent_weeks(pairs, events).drop("feature")
    ) == [
        ("a", 2, 4),
        ("b", 3, 0),
        ("c", 0, 0),
    ]


def test_longest_streak_tie_is_broken_by_earliest_start():
    streaks = trends.weekly_streaks(
        log(make_weekly_events("u", "search", 1, 0, 1, 1, 0, 0, 0, 1, 1))
    )
    assert collect_sorted_rows(streaks) == [("u", "search", 5, 3, 2, day(14), 3)]


def test_tier_history_records_downgrades_and_upgrades():
    intervals = progression.tier_spells(progression.tier_history(log(FALL_AND_RECOVER)))
    assert collect_sorted_rows(
        intervals, "valid_from", "valid_to", "adoption_tier"
    ) == [
        (day(0), day(14), "occasional"),
        (day(14), day(21), "regular"),
        (day(21), day(28), "occasional"),
        (day(28), None, "power_user"),
    ]


def test_time_to_tier_includes_past_tier_excluded_from_funnel():
    four_week_events = log(FALL_AND_RECOVER[:-1])
    assert collect_sorted_rows(
        funnel.adoption_funnel(four_week_events, accounts()), "reached_regular"
    ) == [(0,)]
    assert collect_sorted_rows(progression.time_to_tier(four_week_events)) == [
        ("search", "occasional", 1, 0.0),
        ("search", "regular", 1, 14.0),
    ]


def test_skipped_tier_counts_as_reached():
    result = progression.time_to_tier(
        log(make_events_across_weeks("u", "search", uses=40, weeks=5))
    )
    assert collect_sorted_rows(result, "adoption_tier", "median_days") == [
        ("occasional", 0.0),
        ("power_user", 28.0),
        ("regular", 28.0),
    ]


def test_conversion_window_includes_day_30_and_excludes_day_31():
    events = log(
        make_daily_events("in_time", "search", {0: 21, 7: 1, 14: 1, 21: 1, 30: 1}),
        make_daily_events("too_late", "search", {0: 21, 7: 1, 14: 1, 21: 1, 31: 1}),
    )
    users = accounts(("in_time", "trial", day(0)), ("too_late", "trial", day(0)))
    for conversion_fn in (funnel.conversion_within_days, funnel.conversion_from_signup):
        assert collect_sorted_rows(
            conversion_fn(events, users), "trial_to_power_pct"
        ) == [(50.0,)]
        assert collect_sorted_rows(
            conversion_fn(events, users, days=31), "trial_to_power_pct"
        ) == [(100.0,)]


def test_survival_censors_users_with_short_observation_windows():
    events = log(
        FALL_AND_RECOVER,
        make_weekly_events("old", "search", 1),
        make_daily_events("new", "search", {20: 1}),
    )
    assert collect_sorted_rows(progression.time_to_power_survival(events)) == [
        ("search", 28, 2, 1, 0.5)
    ]


def test_week_spanning_two_months_counts_once():
    # Days 86 and 87 are 31 March and 1 April.
    transitions = progression.monthly_tier_transitions(
        log(make_daily_events("u", "search", {79: 5, 86: 5, 87: 5}))
    )
    assert collect_sorted_rows(transitions, "month_start", "from_tier", "to_tier") == [
        (date(2021, 3, 1), "none", "occasional"),
        (date(2021, 4, 1), "occasional", "occasional"),
    ]


def test_tier_mix_projection_applies_observed_transitions_monthly():
    events = log(
        make_daily_events("stays", "search", {0: 1}),
        make_daily_events("rises", "search", {0: 1, 35: 2}),
    )
    projection = progression.tier_mix_projection(events, months=2).filter(
        "expected_users > 0"
    )
    assert collect_sorted_rows(projection.drop("feature")) == [
        (1, "first_use", 0.5),
        (1, "occasional", 1.5),
        (2, "first_use", 0.25),
        (2, "occasional", 1.75),
    ]


@pytest.mark.parametrize(
    ("as_of", "idle"), [(None, []), (day(27), []), (day(28), [(14,)])]
)
def test_dormancy_supports_historical_as_of_date(as_of, idle):
    events = log(make_daily_events("u", "search", {0: 8, 7: 1, 14: 1, 60: 1}))
    assert (
        collect_sorted_rows(
            retention.dormant_regulars(events, as_of=as_of), "idle_days"
        )
        == idle
    )


def test_time_series_extend_to_as_of_date_after_last_event():
    events = log(make_weekly_events("u", "search", 1))
    cohort_retention = retention.weekly_retention(events, as_of=day(15))
    assert collect_sorted_rows(cohort_retention, "weeks_since", "retention_pct") == [
        (0, 100.0),
        (1, 0.0),
        (2, 0.0),
    ]
    trend_mix = trends.weekly_trend_mix(events, as_of=day(15))
    assert collect_sorted_rows(
        trend_mix, "week_start", "new_users", "lapsed_users"
    ) == [
        (day(0), 1, 0),
        (day(7), 0, 1),
    ]
    active_users = rolling.rolling_active_users(events, spans=(1, 2), as_of=day(2))
    assert collect_sorted_rows(active_users.drop("feature")) == [
        (day(0), 1, 1, 100.0),
        (day(1), 0, 1, 0.0),
        (day(2), 0, 0, None),
    ]


def test_gap_of_exactly_30_minutes_does_not_end_session():
    steps = [
        ("search", 0),
        ("search", 0),
        ("export", 1800),
        ("search", 3600),
        ("search", 5401),
    ]
    events = log(
        [("u", feature, noon_on_day(0, seconds)) for feature, seconds in steps]
    )
    assert collect_sorted_rows(journeys.usage_sessions(events)) == [
        ("u", noon_on_day(0), noon_on_day(0, 3600), 4, 2),
        ("u", noon_on_day(0, 5401), noon_on_day(0, 5401), 1, 1),
    ]


def test_co_adoption_at_lower_tier():
    events = log(
        make_weekly_events("a", "search", 3),
        make_weekly_events("a", "export", 3),
        make_weekly_events("b", "search", 3),
    )
    assert collect_sorted_rows(
        coadoption.feature_co_adoption(events, Tier.OCCASIONAL)
    ) == [
        ("export", "search", 1, 1, 100.0),
        ("search", "export", 2, 1, 50.0),
    ]


@pytest.mark.parametrize(
    ("adopters", "bundles"), [(100, [(["export", "search"], 2, 7, 0.07)]), (101, [])]
)
def test_feature_bundles_min_support_is_inclusive(adopters, bundles):
    search_events = [make_weekly_events(f"u{n}", "search", 3) for n in range(adopters)]
    export_events = [make_weekly_events(f"u{n}", "export", 3) for n in range(7)]
    assert (
        collect_sorted_rows(
            coadoption.feature_bundles(
                log(*search_events, *export_events), min_support=0.07
            )
        )
        == bundles
    )


def test_activation_trial_ends_on_day_13_and_counts_power_users_of_any_feature():
    events = log(
        make_daily_events("early", "search", {13: 1}),
        make_events_across_weeks("early", "unlisted", uses=25, weeks=5),
        make_daily_events("late", "search", {-1: 1, 14: 1}),
    )
    users = accounts(*[(user, "trial", day(0)) for user in ("early", "late", "idle")])
    assert collect_sorted_rows(
        onboarding.activation_hook(events, users, catalog("search", "unused"))
    ) == [
        ("search", 1, 1, 100.0, 2, 0, 0.0),
        ("unused", 0, 0, None, 3, 1, 33.3),
    ]
