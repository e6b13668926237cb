"""Tests for the command-line interface."""

import csv
from datetime import datetime

import pytest

from tests.builders import (
    make_df,
    noon_on_day,
    collect_sorted_rows,
    make_events_across_weeks,
    make_weekly_events,
)
from tierwise import TableStore
from tierwise.cli import main
from tierwise.plans import get_jobs


def test_list_describes_every_job(capsys):
    main(["list"])
    listed_jobs = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert listed_jobs == list(get_jobs())


def test_csv_output_preserves_edge_case_feature_names(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "feature_reach",
            awkward_dir,
            "--save",
            f"{tmp_path}/out",
            "--format",
            "csv",
        ]
    )
    parts = [
        part.read_text(encoding="utf-8") for part in (tmp_path / "out").glob("*.csv")
    ]
    saved_features = {
        row["feature"] for part in parts for row in csv.DictReader(part.splitlines())
    }
    assert saved_features == {
        row.feature for row in get_jobs()["feature_reach"](spark, awkward_dir).collect()
    }


def test_rejects_option_not_supported_by_job(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "feature_reach", awkward_dir, "--ordered"])
    assert "feature_reach does not take --ordered" in capsys.readouterr().err


def test_missing_input_or_table_exits_with_error_message(tmp_path, capsys):
    for command, message in [
        (["run", "feature_reach", str(tmp_path)], "Path does not exist"),
        (["show", str(tmp_path), "tiers"], "No table tiers"),
    ]:
        with pytest.raises(SystemExit):
            main(command)
        assert message in capsys.readouterr().err


def test_from_csv_writes_tier_report(tmp_path, capsys):
    (tmp_path / "events.csv").write_text(
        "u,search,engagement,2024-05-01 10:00:00\n" * 3
    )
    (tmp_path / "users.csv").write_text("u,trial,2024-05-01\n")
    main(
        [
            "from-csv",
            f"{tmp_path}/events.csv",
            f"{tmp_path}/users.csv",
            f"{tmp_path}/out",
        ]
    )
    assert "power_user_rank" in capsys.readouterr().out
    main(["show", f"{tmp_path}/out", "tier_classification"])
    assert "occasional" in capsys.readouterr().out


SETTINGS_TOML = """
[events]
table = "clicks"
user = "account"
feature = "screen"
time = "at"
event_type = "kind"
keep_type = "tap"

[users]
table = "customers"
user = "id"
user_type = "plan"
signup = "joined"

[tiers]
regular_uses = 4
power_uses = 6
power_weeks = 2
"""


@pytest.fixture
def own_tables(tmp_path):
    """Return a directory containing custom-schema tables and a settings file that maps them."""
    events = [
        *make_events_across_weeks(1, "search", uses=6, weeks=2),
        *make_weekly_events(2, "search", 1),
    ]
    rows = [(*event, "tap") for event in [*events, (3, "search", datetime(9999, 1, 1))]]
    schema = "account long, screen string, at timestamp_ntz, kind string"
    rows.append((4, "search", noon_on_day(0), "ping"))
    make_df(schema, rows).write.parquet(f"{tmp_path}/clicks.parquet")
    customers_df = make_df("id long, plan string, joined date", [(1, "trial", None)])
    customers_df.write.parquet(f"{tmp_path}/customers.parquet")
    (tmp_path / "own.toml").write_text(SETTINGS_TOML)
    return tmp_path


def run_and_read(spark, job, data_dir, *options):
    main(["run", job, str(data_dir), "--save", f"{data_dir}/saved", *options])
    return spark.read.parquet(f"{data_dir}/saved")


@pytest.mark.parametrize("job", ["funnel_by_segment", "stream_segment_funnel"])
def test_funnel_supports_custom_column_mapping_and_thresholds(spark, own_tables, job):
    funnel_df = run_and_read(
        spark, job, own_tables, "--settings", f"{own_tables}/own.toml"
    )
    counts = collect_sorted_rows(
        funnel_df, "user_type", "total_ever_used", "reached_power_user"
    )
    assert counts == [("trial", 1, 1), ("unknown", 2, 0)]


def test_set_option_overrides_settings_file(spark, own_tables):
    options = ["--settings", f"{own_tables}/own.toml", "--set", "tiers.power_uses=7"]
    funnel_df = run_and_read(spark, "adoption_funnel", own_tables, *options)
    assert collect_sorted_rows(funnel_df, "total_ever_used", "reached_power_user") == [
        (3, 0)
    ]


def test_as_of_date_excludes_far_future_event(spark, own_tables):
    options = ["--settings", f"{own_tables}/own.toml", "--as-of", "2021-01-13"]
    assert (
        run_and_read(spark, "rolling_active_users", own_tables, *options).count() == 10
    )


def test_configured_run_writes_both_reports_under_settings_file_name(spark, own_tables):
    options = ["--runs", f"{own_tables}/own.toml", "--out-dir", f"{own_tables}/out"]
    summary_df = run_and_read(spark, "configured_adoption_run", own_tables, *options)
    assert collect_sorted_rows(summary_df) == [
        ("own", "search", 8, 3, 1, 1, 1, 33.3, 1)
    ]
    store = TableStore(spark, own_tables / "out" / "own")
    assert store.read("tier_classification").count() == 3
    assert collect_sorted_rows(store.read("adoption_funnel"), "trial_to_power_pct") == [
        (100.0,)
    ]


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ("[events]\ntime = 'when'", "has no column when"),
        ("[users]\nsignup = 'joined'", "has no column joined"),
        ("[events]\ncolour = 'red'", "Unknown setting events.colour"),
        ("[tiers]\npower_uses = 2", "must be positive and ascending"),
        ("[tiers]\npower_uses = 'many'", "needs type int"),
        ("as_of = 'today'", "needs type date"),
        ("[events", "Cannot read the settings"),
    ],
)
def test_invalid_setting_exits_with_error_message(
    awkward_dir, tmp_path, capsys, settings, message
):
    (tmp_path / "bad.toml").write_text(settings)
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "adoption_funnel",
                awkward_dir,
                "--settings",
                f"{tmp_path}/bad.toml",
            ]
        )
    assert message in capsys.readouterr().err
