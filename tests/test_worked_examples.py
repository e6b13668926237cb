"""Tests for the analyses against hand-calculated results on both sides of each threshold."""

from datetime import date

from tests.builders import (
    accounts,
    to_batch_rows,
    to_raw_rows,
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
from tierwise.operators import (
    funnel,
    onboarding,
    progression,
    quality,
    retention,
    segments,
    tiers,
    trends,
)
from tierwise.plans import live
from tierwise.sources.binding import bind_updates

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


def make_user_updates(*rows):
    """Build user updates from (user, new type, timestamp) tuples, numbered in input order."""
    update_rows = [
        (i, user, user_type, None, updated_at)
        for i, (user, user_type, updated_at) in enumerate(rows)
    ]
    return bind_updates(make_df("user_updates", update_rows))


def make_events_for_each_tier():
    usage_by_user = {
        "first": (2, 2),
        "occasional": (9, 3),
        "regular": (10, 3),
        "power": (25, 5),
    }
    return [
        event
        for user, usage in usage_by_user.items()
        for event in make_events_across_weeks(user, "search", *usage)
    ]


def test_automated_account_requires_100_events_with_20_percent_in_least_active_hours():
    def make_events_every_8_hours(user, *counts):
        return [
            (user, "x", noon_on_day(0, 28_800 * i))
            for i, n in enumerate(counts)
            for _ in range(n)
        ]

    events_df = log(
        make_events_every_8_hours("robot", 40, 40, 20),
        make_events_every_8_hours("naps", 41, 40, 19),
        make_events_every_8_hours("few", 33, 33, 33),
    )
    assert collect_sorted_rows(quality.automated_accounts(events_df)) == [
        ("robot", 100, 20, 20.0)
    ]


def test_conversion_intervals_match_published_wilson_bounds():
    unconverted_events = [make_weekly_events(f"u{n}", "search", 1) for n in range(9)]
    power_user_events = [
        make_events_across_weeks("keen", feature, 25, 5)
        for feature in ("search", "export")
    ]
    assert collect_sorted_rows(
        funnel.conversion_intervals(
            log(
                *unconverted_events,
                *power_user_events,
                make_events_across_weeks("x", "api", 24, 5),
            )
        )
    ) == [
        ("api", 1, 0, 0.0, 0.0, 79.3),
        ("export", 1, 1, 100.0, 20.7, 100.0),
        ("search", 10, 1, 10.0, 1.8, 40.4),
    ]


def test_dormancy_requires_7_inactive_days_and_has_30_day_return_window():
    events_df = log(
        *(
            make_daily_events(f"after {gap_days}", "search", {0: 1, gap_days: 1})
            for gap_days in (7, 8, 37, 38)
        ),
        make_daily_events("seen just long enough", "search", {1: 1}),
        make_daily_events("too recent", "search", {2: 1}),
    )
    assert collect_sorted_rows(retention.dormancy_return_rates(events_df, [7])) == [
        ("search", 7, 4, 2, 50.0)
    ]


def test_near_power_user_is_active_and_within_5_events_and_1_week_of_threshold():
    usage_by_user = {
        "near": (20, 4),
        "few uses": (19, 5),
        "few weeks": (30, 3),
        "there": (25, 5),
    }
    events_df = log(
        *(
            make_events_across_weeks(user, "search", *usage)
            for user, usage in usage_by_user.items()
        )
    )
    assert collect_sorted_rows(
        retention.near_power_users(events_df, as_of=day(34))
    ) == [("near", "search", 20, 4, day(21), "regular", 5, 1)]
    assert retention.near_power_users(events_df, as_of=day(35)).isEmpty()


def test_churn_after_two_declines_requires_over_30_inactive_days():
    events_df = log(
        make_weekly_events("gone", "search", 3, 2, 1),
        make_daily_events("back on day 30", "search", {0: 3, 7: 2, 14: 1, 44: 1}),
        make_daily_events("back on day 31", "search", {0: 3, 7: 2, 14: 2, 45: 1}),
        make_daily_events("seen for 30 days", "search", {15: 1}),
        make_daily_events("seen for 29 days", "search", {16: 1}),
    )
    assert collect_sorted_rows(retention.decline_churn_signal(events_df)) == [
        ("search", 2, 1, 50.0, 8, 2, 25.0)
    ]


def test_at_risk_user_requires_decline_in_last_two_active_weeks():
    weekly_counts = {
        "falling": (5, 0, 3, 2),
        "level": (5, 3, 3),
        "once": (5, 3),
        "up": (5, 3, 1, 0, 2),
    }
    events_df = log(
        *(
            make_weekly_events(user, "search", *counts)
            for user, counts in weekly_counts.items()
        )
    )
    assert collect_sorted_rows(retention.at_risk_users(events_df)) == [
        ("falling", "search", "regular", day(21), 2, 3, 5, 7)
    ]


def test_adoption_curve_counts_each_tier_from_day_reached():
    events_df = log(
        make_weekly_events("fast", "search", 8, 1, 1, 1, 14),
        make_daily_events("slow", "search", {3: 2, 8: 1}),
        make_weekly_events("never", "search", 1, 1),
    )
    assert collect_sorted_rows(
        progression.adoption_curve(events_df).drop("feature")
    ) == [
        ("occasional", 0, 1, 1, 33.3),
        ("occasional", 5, 1, 2, 66.7),
        ("power_user", 28, 1, 1, 33.3),
        ("regular", 14, 1, 1, 33.3),
    ]


def test_dropoff_distinguishes_low_usage_from_single_day_usage():
    weekly_counts = {
        "a": (1, 1),
        "b": (3,),
        "c": (2, 1),
        "d": (1,),
        "e": (9,),
        "f": (5, 5),
    }
    events_df = log(
        *(
            make_weekly_events(user, "search", *counts)
            for user, counts in weekly_counts.items()
        )
    )
    assert collect_sorted_rows(funnel.first_use_dropoff(events_df)) == [
        ("search", 6, 2, 3, 33.3, 50.0)
    ]


def test_funnels_by_segment_and_by_signup_month():
    users_df = accounts(
        ("first", "trial", date(2021, 1, 31)),
        ("power", "trial", JANUARY),
        ("silent", "trial", JANUARY),
        ("regular", None, FEBRUARY),
    )
    assert collect_sorted_rows(
        funnel.funnel_by_segment(log(make_events_for_each_tier()), users_df)
    ) == [
        ("search", "trial", 2, 1, 1, 1, 50.0, 50.0, 50.0),
        ("search", "unknown", 2, 2, 1, 0, 100.0, 50.0, 0.0),
    ]
    assert collect_sorted_rows(
        funnel.signup_cohort_funnel(log(make_events_for_each_tier()), users_df)
    ) == [
        (JANUARY, "search", 3, 2, 1, 1, 1, 50.0),
        (FEBRUARY, "search", 1, 1, 1, 1, 0, 0.0),
    ]


def test_current_week_trend_compares_with_previous_calendar_week():
    weekly_counts = {"back": (1, 0, 1), "gone": (4,), "new": (0, 0, 2), "quiet": (0, 3)}
    events_df = log(
        *(
            make_weekly_events(user, "search", *counts)
            for user, counts in weekly_counts.items()
        )
    )
    assert collect_sorted_rows(
        trends.current_week_trend(events_df).drop("feature")
    ) == [
        ("back", 2, 14, "first_use", 0, 1, "increasing"),
        ("gone", 4, 14, "occasional", 0, 0, "flat"),
        ("new", 2, 0, "first_use", 0, 2, "new"),
        ("quiet", 3, 7, "occasional", 3, 0, "decreasing"),
    ]


def test_monthly_subtotals_count_distinct_users_across_features():
    events_df = log(
        make_daily_events("a", "x", {0: 2, 28: 7}),
        make_daily_events("a", "y", {27: 1}),
        make_weekly_events("b", "x", 4),
    )
    totals_df = segments.monthly_usage_totals(events_df, accounts(("a", "paid", None)))
    assert [row[1:] for row in collect_sorted_rows(totals_df) if row[0] == JANUARY] == [
        ("feature", "x", "all", 6, 2),
        ("feature", "y", "all", 1, 1),
        ("feature_segment", "x", "paid", 2, 1),
        ("feature_segment", "x", "unknown", 4, 1),
        ("feature_segment", "y", "paid", 1, 1),
        ("segment", "all", "paid", 3, 1),
        ("segment", "all", "unknown", 4, 1),
        ("total", "all", "all", 7, 2),
    ]


def test_user_profile_counts_distinct_days_and_breaks_ties_by_feature_name():
    events_df = log(
        make_weekly_events("a", "y", 2, 1),
        make_weekly_events("a", "x", 3),
        make_weekly_events("a", "z", 0, 1, 1),
    )
    assert collect_sorted_rows(
        segments.user_adoption_profile(events_df, accounts(("silent", "paid", None)))
    ) == [
        ("a", "unknown", 8, 3, 1, 2, 0, 0, "x"),
        ("silent", "paid", 0, 0, 0, 0, 0, 0, None),
    ]


def test_segment_change_takes_effect_at_its_exact_timestamp():
    events_df = log(
        [
            ("a", "x", noon_on_day(0, -1)),
            ("a", "x", noon_on_day(0)),
            ("a", "x", noon_on_day(5)),
        ]
    )
    updates_df = make_user_updates(
        ("a", "enterprise", noon_on_day(0)),
        ("a", "paid", noon_on_day(0)),
        ("a", None, noon_on_day(5, 1)),
    )
    segment_usage_df = segments.usage_by_segment_at_time(
        events_df, accounts(("a", "trial", None)), updates_df
    )
    assert collect_sorted_rows(segment_usage_df) == [
        ("x", "paid", 2, 1),
        ("x", "trial", 1, 1),
    ]


def test_feature_discovery_median_excludes_events_before_signup():
    events_df = log(
        *(
            make_daily_events(user, "x", {offset: 1})
            for user, offset in zip("abcz", (-1, 0, 5, 9))
        )
    )
    users_df = accounts(*((user, "trial", day(0)) for user in "abcd"))
    assert collect_sorted_rows(
        onboarding.feature_discovery(events_df, users_df, catalog("x", "unused"))
    ) == [
        ("unused", "trial", 4, 0, 0.0, None),
        ("x", "trial", 4, 3, 75.0, 2.5),
    ]


def test_feature_uptake_order_considers_first_use_only():
    first_use_offsets = {"ax": 0, "ay": 2, "bx": 0, "by": 5, "cx": 1, "cz": 1}
    events_df = log(
        *(
            make_daily_events(user, feature, {offset: 1, 9: 1})
            for (user, feature), offset in first_use_offsets.items()
        )
    )
    assert collect_sorted_rows(onboarding.feature_uptake_order(events_df)) == [
        ("x", "y", 2, 66.7, 3.5),
        ("x", "z", 1, 33.3, 0.0),
    ]


def test_trial_upgrades_are_grouped_by_tier_as_of_day_13():
    events_df = log(
        *(
            make_daily_events(user, "x", {0: 2, offset: 1})
            for user, offset in zip("abc", (13, 14, -1))
        )
    )
    users_df = accounts(*((user, "trial", day(0)) for user in "abc"))
    updates_df = make_user_updates(
        ("a", "paid", noon_on_day(50)),
        ("b", "enterprise", noon_on_day(1)),
        ("c", "trial", noon_on_day(1)),
    )
    assert collect_sorted_rows(
        onboarding.trial_upgrade_by_tier(events_df, users_df, updates_df)
    ) == [
        ("x", "first_use", 2, 1, 50.0),
        ("x", "occasional", 1, 1, 100.0),
    ]


def test_tier_at_upgrade_uses_end_of_day_tier():
    events_df = log(*(make_daily_events(user, "x", {0: 2, 5: 1}) for user in "abcd"))
    users_df = accounts(*((user, "trial", None) for user in "abc"), ("d", "paid", None))
    updates_df = make_user_updates(
        *(
            (user, "paid", noon_on_day(offset, -60))
            for user, offset in zip("aabcd", (9, 4, 5, -1, 5))
        )
    )
    tier_intervals_df = progression.tier_spells(progression.tier_history(events_df))
    assert collect_sorted_rows(
        onboarding.tier_at_upgrade(tier_intervals_df, users_df, updates_df)
    ) == [
        ("a", "x", day(4), "first_use", day(0), 4),
        ("b", "x", day(5), "occasional", day(5), 0),
    ]


def test_tier_depth_profile_summarises_usage_per_tier():
    events_df = log(
        *(
            make_weekly_events(f"u{event_count}", "x", event_count)
            for event_count in (1, 2, 3, 4, 30)
        )
    )
    assert collect_sorted_rows(tiers.tier_depth_profile(events_df)) == [
        ("x", "first_use", 2, 3, 40.0, 7.5, 1.5, 2),
        ("x", "occasional", 3, 37, 60.0, 92.5, 4.0, 30),
    ]


def test_looser_and_stricter_rules_move_users_between_tiers():
    assert collect_sorted_rows(
        tiers.tier_rule_sensitivity(log(make_events_for_each_tier())).drop("feature")
    ) == [
        ("loose", 0, 1, 2, 1, 2),
        ("standard", 1, 1, 1, 1, 0),
        ("strict", 1, 2, 1, 0, 2),
    ]


def test_binge_user_requires_25_events_in_at_most_4_weeks():
    weekly_counts = {"binge": (1, 11, 11, 2), "short": (24,), "habit": (21, 1, 1, 1, 1)}
    events_df = log(
        *(
            make_weekly_events(user, "x", *counts)
            for user, counts in weekly_counts.items()
        )
    )
    assert collect_sorted_rows(tiers.binge_users(events_df)) == [
        ("binge", "x", 25, 4, 4, day(7), 11, 44.0)
    ]


def test_quality_audit_counts_violations_per_rule():
    valid_row = ("a", "x", "engagement", "2021-01-04 12:00:00")
    event_rows = [
        valid_row,
        valid_row,
        valid_row,
        (None, "y", None, "2021-02-30 12:00:00"),
        ("b", None, *valid_row[2:]),
    ]
    user_rows = [
        ("a", "trial", "2021-01-04"),
        ("a", "Trial", None),
        (None, "paid", "soon"),
    ]
    audit_df = quality.event_quality_audit(
        make_df("feature_events", event_rows),
        make_df("app_users", user_rows),
        catalog("x"),
    )
    assert collect_sorted_rows(audit_df) == [
        ("account_bad_date", 3, 2),
        ("account_bad_type", 3, 1),
        ("account_null_id", 3, 1),
        ("account_repeated", 3, 1),
        ("bad_time", 5, 1),
        ("no_account", 5, 1),
        ("null_feature", 5, 1),
        ("null_user", 5, 1),
        ("other_event_type", 5, 1),
        ("repeated_event", 5, 2),
        ("unlisted_feature", 5, 1),
    ]


def test_event_is_late_when_exported_two_or_more_days_later():
    batch_rows = to_batch_rows(
        0, make_daily_events("u", "x", {97: 1, 98: 1, 99: 1, 101: 1})
    )
    delivered_rows = [
        *batch_rows[1:],
        *batch_rows[1:3],
        (0, 7, noon_on_day(100), "u", None, None, None),
    ]
    assert collect_sorted_rows(
        quality.batch_delivery_audit(make_df("event_batches", delivered_rows))
    ) == [(0, noon_on_day(100), 6, 2, 3, 3, 1, 1, 2)]


def test_streaming_aggregates_match_expected_values(spark, tmp_path):
    batch_rows = to_batch_rows(
        1,
        [
            *make_daily_events("a", "x", {0: 2}),
            *make_daily_events("b", "x", {0: 1, 1: 1}),
        ],
    )
    tables = {
        "feature_events": to_raw_rows(
            [*make_daily_events("a", "x", {0: 3}), *make_daily_events("b", "x", {6: 2})]
        ),
        "event_batches": batch_rows + batch_rows[:3],
        "app_users": [("a", "trial", None)],
    }
    for name, rows in tables.items():
        make_df(name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted_rows(live.stream_daily_counts(spark, str(tmp_path))) == [
        ("x", day(0), 3, 2),
        ("x", day(1), 1, 1),
    ]
    expected_windows = [(3, 0.43)] * 6 + [(5, 0.71)] + [(2, 0.29)] * 6
    assert collect_sorted_rows(live.stream_rolling_usage(spark, str(tmp_path))) == [
        ("x", day(offset), *window) for offset, window in enumerate(expected_windows)
    ]
    assert collect_sorted_rows(live.stream_segment_funnel(spark, str(tmp_path))) == [
        ("x", "trial", 1, 1, 0, 0),
        ("x", "unknown", 1, 0, 0, 0),
    ]
