"""Test the six core reports against worked examples with explicit expected values."""

from datetime import date, datetime

import pytest

from tests.builders import (
    accounts,
    day,
    log,
    make_daily_events,
    collect_sorted_rows,
    make_events_across_weeks,
    make_weekly_events,
)
from tierwise import TierRules
from tierwise.operators.activity import first_use_summary
from tierwise.operators.funnel import adoption_funnel
from tierwise.operators.rolling import daily_rolling_usage
from tierwise.operators.tiers import tier_classification
from tierwise.operators.trends import weekly_trend, weekly_usage
from tierwise.plans import get_jobs

# User, account type, uses, weeks, tier, rank within the feature and percentile.
TIER_BOUNDARY_CASES = [
    ("u01", "trial", 1, 1, "first_use", 8, 0.0),
    ("u02", "paid", 2, 2, "first_use", 7, 8.3),
    ("u03", "paid", 3, 1, "occasional", 6, 16.7),
    ("u04", "paid", 9, 9, "occasional", 5, 25.0),
    ("u05", "paid", 10, 2, "occasional", 4, 33.3),
    ("u06", "trial", 10, 3, "regular", 4, 33.3),
    ("u07", "paid", 24, 3, "regular", 3, 50.0),
    ("u08", "enterprise", 24, 5, "regular", 3, 50.0),
    ("u09", "paid", 25, 2, "occasional", 2, 66.7),
    ("u10", "paid", 25, 3, "occasional", 2, 66.7),
    ("u11", "paid", 25, 4, "occasional", 2, 66.7),
    ("u12", "trial", 25, 5, "power_user", 2, 66.7),
    ("u13", None, 30, 1, "occasional", 1, 100.0),
]
BOUNDARY_EVENTS = [
    make_events_across_weeks(user, "search", uses, weeks)
    for user, _, uses, weeks, *_ in TIER_BOUNDARY_CASES
]
BOUNDARY_ACCOUNTS = [
    (user, user_type, day(0))
    for user, user_type, *_ in TIER_BOUNDARY_CASES
    if user_type
]

# Events on both sides of a Sunday/Monday week boundary, on the following Sunday, and on a Monday
# after two inactive weeks.
EVENTS_WITH_GAPS = (
    [("u", "search", datetime(2021, 1, 3, 23, 59, 59))] * 4
    + [
        ("u", "search", datetime(2021, 1, 4)),
        ("u", "search", datetime(2021, 1, 10, 12)),
    ]
    + [("u", "search", datetime(2021, 1, 25, 12))] * 2
)


def test_first_use_summary_counts_duplicate_rows_as_separate_events():
    assert collect_sorted_rows(first_use_summary(log(EVENTS_WITH_GAPS))) == [
        ("u", "search", date(2021, 1, 3), 8, 4, date(2021, 1, 25), 22)
    ]


def test_weekly_usage_starts_on_monday_across_years_and_skips_inactive_weeks():
    assert collect_sorted_rows(
        weekly_usage(log(EVENTS_WITH_GAPS)).drop("user_id", "feature")
    ) == [
        (date(2020, 12, 28), 4, 4, 1),
        (date(2021, 1, 4), 2, 6, 2),
        (date(2021, 1, 25), 2, 8, 3),
    ]


def test_weekly_trend_with_fluctuating_usage():
    trend = weekly_trend(log(make_weekly_events("u", "search", 3, 5, 4, 6, 5, 7)))
    assert collect_sorted_rows(trend.drop("user_id", "feature")) == [
        (day(0), 3, 3, 0, 5, 3, "new", 0),
        (day(7), 5, 8, 3, 4, 2, "increasing", 1),
        (day(14), 4, 12, 5, 6, -1, "decreasing", 0),
        (day(21), 6, 18, 4, 5, 2, "increasing", 0),
        (day(28), 5, 23, 6, 7, -1, "decreasing", 0),
        (day(35), 7, 30, 5, 0, 2, "increasing", 0),
    ]


def test_weekly_trend_compares_across_inactive_weeks():
    trends = collect_sorted_rows(
        weekly_trend(log(EVENTS_WITH_GAPS)), "week_start", "usage_trend"
    )
    assert [trend for _, trend in trends] == ["new", "decreasing", "flat"]


def test_rolling_averages_use_active_days_and_ties_share_rank():
    assert collect_sorted_rows(
        daily_rolling_usage(log(EVENTS_WITH_GAPS)).drop("user_id", "feature")
    ) == [
        (date(2021, 1, 3), 4, 4.0, 4.0, 4.0, 4, 1, 1),
        (date(2021, 1, 4), 1, 2.5, 2.5, 2.5, 5, 0, 3),
        (date(2021, 1, 10), 1, 2.0, 2.0, 2.0, 6, 0, 3),
        (date(2021, 1, 25), 2, 2.0, 1.33, 2.0, 8, 1, 2),
    ]


def test_rolling_averages_support_custom_window_sizes():
    daily_usage = daily_rolling_usage(
        log(make_daily_events("u", "search", {0: 9, 1: 1, 5: 2})), windows=[2]
    )
    assert collect_sorted_rows(
        daily_usage, "event_date", "rolling_2day_avg", "above_rolling_avg"
    ) == [
        (day(0), 9.0, 1),
        (day(1), 5.0, 0),
        (day(5), 1.5, 1),
    ]


def test_tier_report_uses_last_two_active_weeks_per_pair():
    tiers = tier_classification(
        log(
            make_weekly_events("a", "search", 3, 5, 4, 6, 5, 7, 4, 7),
            make_weekly_events("b", "dashboard", 7, 6, 3, 2),
            make_weekly_events("c", "reporting", 1),
            make_weekly_events("d", "bulk_edit", 6, 3, 3),
        )
    )
    trend_columns = ["this_week_uses", "prev_week_uses", "wow_delta", "usage_trend"]
    assert collect_sorted_rows(
        tiers, "user_id", "total_uses", "active_weeks", "adoption_tier", *trend_columns
    ) == [
        ("a", 41, 8, "power_user", 7, 4, 3, "increasing"),
        ("b", 18, 4, "regular", 2, 3, -1, "decreasing"),
        ("c", 1, 1, "first_use", 1, 0, 1, "new_this_week"),
        ("d", 12, 3, "regular", 3, 3, 0, "flat"),
    ]
    assert (
        collect_sorted_rows(tiers, "usage_rank_in_feature", "usage_percentile")
        == [(1, 0.0)] * 4
    )


def test_tier_rank_and_percentile_at_threshold_boundaries():
    tiers = tier_classification(log(*BOUNDARY_EVENTS))
    rank_columns = ["usage_rank_in_feature", "usage_percentile"]
    assert collect_sorted_rows(tiers, "user_id", "adoption_tier", *rank_columns) == [
        (user, tier, rank, percentile)
        for user, *_, tier, rank, percentile in TIER_BOUNDARY_CASES
    ]


def test_funnel_keeps_users_without_accounts_and_leaves_undefined_rates_null():
    events = log(*BOUNDARY_EVENTS, make_weekly_events("u02", "export", 1))
    users = accounts(*BOUNDARY_ACCOUNTS, ("no_uses", "trial", day(0)))
    assert collect_sorted_rows(adoption_funnel(events, users)) == [
        ("export", 1, 0, 0, 0, 0.0, 0.0, 0.0, None, None, 0, 0, None, None, None, 1, 2),
        (
            "search",
            13,
            11,
            4,
            1,
            84.6,
            30.8,
            7.7,
            36.4,
            25.0,
            3,
            1,
            33.3,
            25.0,
            19.3,
            30,
            1,
        ),
    ]


def test_funnel_supports_custom_rules_and_segment():
    funnel = adoption_funnel(
        log(*BOUNDARY_EVENTS),
        accounts(*BOUNDARY_ACCOUNTS),
        TierRules(power_weeks=3),
        segment="paid",
    )
    columns = [
        "reached_power_user",
        "paid_users_total",
        "paid_power_users",
        "paid_to_power_pct",
    ]
    assert collect_sorted_rows(funnel, *columns) == [(3, 8, 2, 25.0)]


TIERS_DESCENDING = ["power_user", "regular", "occasional", "first_use"]
REPORT_SORT_KEYS = {
    "first_use_summary": lambda row: (
        row.feature,
        -row.total_lifetime_uses,
        row.user_id,
    ),
    "weekly_usage": lambda row: row[:3],
    "weekly_trend": lambda row: row[:3],
    "daily_rolling_usage": lambda row: row[:3],
    "tier_classification": lambda row: (
        row.feature,
        TIERS_DESCENDING.index(row.adoption_tier),
        -row.total_uses,
        row.user_id,
    ),
    "adoption_funnel": lambda row: (-row.pct_to_power_user, row.feature),
}


@pytest.mark.parametrize("name", REPORT_SORT_KEYS)
def test_reports_are_sorted_when_ordered_is_true(spark, awkward_dir, name):
    job = get_jobs()[name]
    expected = sorted(job(spark, awkward_dir).collect(), key=REPORT_SORT_KEYS[name])
    assert job(spark, awkward_dir, ordered=True).collect() == expected


@pytest.mark.parametrize(
    ("name", "report"),
    [
        ("order_by_usage", "first_use_summary"),
        ("order_by_period", "weekly_usage"),
        ("order_by_tier", "tier_classification"),
        ("order_by_conversion", "adoption_funnel"),
    ],
)
def test_sorted_extracts_match_source_reports(spark, awkward_dir, name, report):
    expected = sorted(
        get_jobs()[report](spark, awkward_dir).collect(), key=REPORT_SORT_KEYS[report]
    )
    assert get_jobs()[name](spark, awkward_dir).collect() == expected
