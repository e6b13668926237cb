"""Tests for mapping source tables to the canonical event and user schemas."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lower

from tests.builders import make_df, collect_sorted_rows
from tierwise import EventMapping, UserMapping, bind_events, bind_users
from tierwise.sources.binding import WAREHOUSE_EVENT_MAPPING, WAREHOUSE_USER_MAPPING
from tierwise.sources.tables import SchemaError, read_table


def test_drops_invalid_rows_and_keeps_empty_strings():
    raw_time = "2024-03-10 02:30:00"
    rows = [
        ("", "", None, raw_time),
        ("u", "f", "x", raw_time),
        ("u", "f", "x", raw_time),
    ]
    rows += [(None, "f", "x", raw_time), ("u", None, "x", raw_time)]
    rows += [("u", "f", "x", None), ("u", "f", "x", "junk")]
    event_time = datetime(2024, 3, 10, 2, 30)
    assert collect_sorted_rows(bind_events(make_df("feature_events", rows))) == [
        ("", "", event_time),
        ("u", "f", event_time),
        ("u", "f", event_time),
    ]


def test_maps_columns_and_filters_by_event_type():
    raw_df = make_df(
        "who bigint, what string, kind string, day date",
        [
            (1, "open", "click", date(2024, 5, 1)),
            (2, "open", "Click", date(2024, 5, 1)),
        ],
    )
    events_df = bind_events(
        raw_df, EventMapping("who", "what", "day", "kind", keep_type="click")
    )
    assert collect_sorted_rows(events_df) == [(1, "open", datetime(2024, 5, 1))]


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        ("UTC", datetime(2023, 11, 5, 6, 30, 0, 7)),
        ("Asia/Tokyo", datetime(2023, 11, 5, 15, 30, 0, 7)),
    ],
)
def test_timestamps_use_mapping_timezone_instead_of_session_timezone(zone, expected):
    instant = datetime(2023, 11, 5, 6, 30, 0, 7, tzinfo=UTC)
    raw_df = make_df(
        "user_id string, feature string, event_time timestamp", [("u", "f", instant)]
    )
    assert collect_sorted_rows(
        bind_events(raw_df, EventMapping(zone=zone)), "event_time"
    ) == [(expected,)]


def test_deduplicates_users_by_earliest_signup_then_min_user_type():
    rows = [
        ("early", "trial", "2024-01-01"),
        ("early", "paid", "2024-02-01"),
        ("tied", "trial", "2024-01-01"),
        ("tied", "paid", "2024-01-01"),
        ("tied", None, "2024-01-01"),
        ("undated", "enterprise", "2023-02-30"),
        ("undated", None, "2024-06-01"),
        (None, "paid", "2024-01-01"),
    ]
    assert collect_sorted_rows(bind_users(make_df("app_users", rows))) == [
        ("early", "trial", date(2024, 1, 1)),
        ("tied", "paid", date(2024, 1, 1)),
        ("undated", None, date(2024, 6, 1)),
    ]


def test_warehouse_user_is_trial_if_any_signup_date_row_is_not_activated():
    morning, evening, next_day = (
        datetime(2024, 1, *day_hour) for day_hour in [(1, 8), (1, 20), (2, 8)]
    )
    rows = [
        (1, morning, evening),
        (1, evening, None),
        (2, morning, evening),
        (2, next_day, None),
    ]
    users_df = bind_users(
        make_df("warehouse_users", [*rows, (3, None, None)]), WAREHOUSE_USER_MAPPING
    )
    signup_date = morning.date()
    assert collect_sorted_rows(users_df) == [
        (1, "trial", signup_date),
        (2, None, signup_date),
        (3, "trial", None),
    ]


def test_user_type_rule_is_configurable():
    raw_df = make_df(
        "id bigint, plan string, since date", [(1, "PAID", date(2024, 1, 1))]
    )
    users_df = bind_users(raw_df, UserMapping("id", "plan", "since", type_rule=lower))
    assert collect_sorted_rows(users_df) == [(1, "paid", date(2024, 1, 1))]


def test_schema_error_lists_missing_mapped_columns():
    with pytest.raises(
        SchemaError, match="no column event_name, occurred_at; it has user_id"
    ):
        bind_events(make_df("feature_events", []), WAREHOUSE_EVENT_MAPPING)
    with pytest.raises(SchemaError, match="no column event_type"):
        bind_events(
            make_df("warehouse_events", []).drop("event_type"), WAREHOUSE_EVENT_MAPPING
        )
    with pytest.raises(SchemaError, match="no column activated_at, created_at"):
        bind_users(make_df("app_users", []), WAREHOUSE_USER_MAPPING)


def test_rejects_numeric_time_column():
    with pytest.raises(SchemaError, match="not bigint"):
        bind_events(make_df("user_id string, feature string, event_time bigint", []))


def test_read_table_rejects_table_missing_declared_column(spark, tmp_path):
    make_df("app_users", []).drop("user_type").write.parquet(
        f"{tmp_path}/app_users.parquet"
    )
    with pytest.raises(SchemaError, match="app_users has no column user_type"):
        read_table(spark, str(tmp_path), "app_users")
