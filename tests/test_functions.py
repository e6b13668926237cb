"""Tests for column expressions against plain Python reference implementations."""

import itertools
import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, collect_sorted_rows
from tierwise import TierRules
from tierwise.functions.dates import day_in_cycle, seconds_between, week_start
from tierwise.functions.measures import histogram_median, rounded_ratio, safe_percent
from tierwise.functions.parsing import parse_date, parse_time
from tierwise.functions.tiers import tier_label, tier_rank


def parse_time_strictly(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, flags=re.ASCII):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def generate_malformed_timestamps():
    """Yield synthetic, deliberately corrupted timestamps that a lenient parser might accept."""
    valid = "2024-02-29 02:30:09"
    symbols = "0159-: T.+Z\n\t\x00\x7f٣"
    yield from (
        valid[:i] + char + valid[i + 1 :] for i in range(20) for char in ["", *symbols]
    )
    parts = [
        ["", " ", "+", "-", "0", "    -", "\x7f"],
        ["2024", "0001", "0000", "9999", "24"],
        ["-2-9", "-02-9", "-02-29", "-12-31", "-002-9"],
        [" ", "T", "  "],
        [
            "1:2:3",
            "01:2:3",
            "01:02:3",
            "23:59:59",
            "24:00:00",
            "01:02",
            "01",
            "1:2:003",
            "",
        ],
        [
            "",
            " ",
            "Z",
            ".",
            ".5",
            ".55",
            "+1",
            "-01",
            "UTC",
            " Z",
            "   ",
            "+01:00",
            ":",
        ],
    ]
    rng = random.Random(0)
    for text in map("".join, itertools.product(*parts)):
        if len(text) == len(valid) or rng.random() < 0.02:
            yield text


def test_parse_time_accepts_only_valid_timestamps_in_exact_format():
    input_df = make_df(
        "text string", [(text,) for text in generate_malformed_timestamps()]
    )
    parsed = (
        input_df.select("text", parse_time("text").alias("time")).toArrow().to_pylist()
    )
    assert [
        row for row in parsed if row["time"] != parse_time_strictly(row["text"])
    ] == []
    assert 30 < sum(row["time"] is not None for row in parsed) < len(parsed) / 10


def test_parse_date_accepts_only_valid_dates_in_exact_format():
    invalid = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T",
        "0000-01-01",
    ]
    input_df = make_df(
        "text string", [(text,) for text in ["2024-02-29", None, "", *invalid]]
    )
    parsed = input_df.select("text", parse_date("text")).dropna()
    assert [tuple(row) for row in parsed.collect()] == [
        ("2024-02-29", date(2024, 2, 29))
    ]


def test_ratios_match_decimal_half_up_rounding():
    def divide_half_up(numerator, denominator, quantum):
        if denominator == 0:
            return None
        return float(
            (Decimal(numerator) / denominator).quantize(Decimal(quantum), ROUND_HALF_UP)
        )

    cases = list(
        itertools.product([*range(420), 3 * 10**12 + 1], [0, 3, 8, 200, 400, 2000])
    )
    ratios = make_df("a bigint, b bigint", cases).withColumns(
        {"ratio": rounded_ratio("a", "b", 2), "percent": safe_percent("a", "b")}
    )
    expected = [
        (a, b, divide_half_up(a, b, "0.01"), divide_half_up(100 * a, b, "0.1"))
        for a, b in cases
    ]
    assert collect_sorted_rows(ratios) == expected


def test_weeks_and_cycles_start_on_monday_before_and_after_epoch():
    days = [date(1969, 9, 1) + timedelta(days=offset) for offset in range(250)]
    result = make_df("day date", [(day,) for day in days]).withColumns(
        {"monday": week_start("day"), "weekday": day_in_cycle("day", 9) % 7}
    )
    assert collect_sorted_rows(result) == [
        (day, day - timedelta(day.weekday()), day.weekday()) for day in days
    ]


def test_seconds_between_ignores_daylight_saving():
    timestamps = make_df(
        "first timestamp_ntz, last timestamp_ntz",
        [(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 30))],
    )
    assert timestamps.select(seconds_between("first", "last")).first()[0] == 3600


def test_histogram_median_skips_nulls_and_averages_middle_values():
    bins = [
        ("even", 1, 2),
        ("even", 4, 2),
        ("even", None, 9),
        ("odd", 1, 2),
        ("odd", 4, 3),
    ]
    histogram = make_df("kind string, value bigint, n bigint", bins)
    medians = histogram.groupBy("kind").agg(
        histogram_median("value", "n").alias("median")
    )
    assert collect_sorted_rows(medians) == [("even", 2.5), ("odd", 4.0)]


@pytest.mark.parametrize(
    "rules", [TierRules(), TierRules(2, 6, 2, 15, 3), TierRules(1, 4, 5, 4, 2)]
)
def test_tier_classification_matches_reference_across_uses_and_weeks(rules):
    def get_expected_tier(uses, weeks):
        if uses < rules.occasional_uses:
            return "first_use"
        if (
            rules.regular_uses <= uses < rules.power_uses
            and weeks >= rules.regular_weeks
        ):
            return "regular"
        if uses >= rules.power_uses and weeks >= rules.power_weeks:
            return "power_user"
        return "occasional"

    grid = list(itertools.product(range(1, 30), range(1, 8)))
    tiers = make_df("uses bigint, weeks bigint", grid).withColumn(
        "tier", tier_label(tier_rank(col("uses"), col("weeks"), rules))
    )
    assert collect_sorted_rows(tiers) == [
        (uses, weeks, get_expected_tier(uses, weeks)) for uses, weeks in grid
    ]


@pytest.mark.parametrize(
    "bad", [{"occasional_uses": 0}, {"regular_uses": 30}, {"power_weeks": 0}]
)
def test_tier_rules_reject_invalid_thresholds(bad):
    with pytest.raises(ValueError, match="thresholds"):
        TierRules(**bad)
