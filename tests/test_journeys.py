"""Tests for sessionization, session paths and workflow funnels, especially across midnight."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest

from tests.builders import to_raw_rows, make_df, log, noon_on_day, collect_sorted_rows
from tierwise.operators.journeys import (
    HEAVY_USER_ROWS,
    session_paths,
    usage_sessions,
    workflow_funnel,
)
from tierwise.sources.binding import bind_events

MIDNIGHT, DAY = 43_200, 86_400


def uses(user_id, *steps):
    return [(user_id, feature, noon_on_day(0, seconds)) for feature, seconds in steps]


@pytest.mark.parametrize(
    "heavy_rows", [HEAVY_USER_ROWS, 3, 0], ids=["whole", "mixed", "split"]
)
def test_feature_visits_and_session_paths_span_midnight(heavy_rows):
    steps = [
        ("a", MIDNIGHT - 20),
        ("b", MIDNIGHT - 10),
        ("b", MIDNIGHT),
        ("a", MIDNIGHT + 1800),
    ]
    events = log(
        uses("u", *steps, ("a", MIDNIGHT + 3601)),
        uses("v", ("b", 0), ("a", 0), ("a", 0)),
    )
    assert collect_sorted_rows(session_paths(events, heavy_rows=heavy_rows)) == [
        (["a"], 4, 2, 3, 2),
        (["a", "b"], 2, 2, 2, 1),
        (["a", "b", "a"], 1, 1, 1, 1),
        (["b"], 2, 2, 0, 1),
        (["b", "a"], 1, 1, 0, 1),
    ]


@pytest.mark.parametrize("heavy_rows", [HEAVY_USER_ROWS, 0], ids=["whole", "split"])
def test_session_paths_skip_invalid_rows_and_keep_empty_keys(heavy_rows):
    # The invalid and duplicate rows are synthetic test data.
    invalid_rows = [
        (None, "a", noon_on_day(0)),
        ("", None, noon_on_day(0)),
        ("", "b", "junk"),
    ]
    raw_df = make_df(
        "feature_events", to_raw_rows(2 * [*invalid_rows, *uses("", ("a", 0), ("", 0))])
    )
    assert collect_sorted_rows(
        session_paths(bind_events(raw_df), heavy_rows=heavy_rows)
    ) == [
        ([""], 1, 1, 1, 0),
        (["", "a"], 1, 1, 1, 1),
        (["a"], 1, 1, 0, 1),
    ]
    assert session_paths(log(), heavy_rows=heavy_rows).isEmpty()


@pytest.mark.parametrize("heavy_rows", [HEAVY_USER_ROWS, 0], ids=["whole", "split"])
@pytest.mark.parametrize(("gap", "max_stops"), [(9000, 3), (2 * DAY, 4), (9000, 1)])
def test_sessions_and_paths_match_sequential_reference(gap, max_stops, heavy_rows):
    rng = random.Random(gap)
    elapsed = 0
    steps = []
    sessions = []
    for _ in range(1500):
        elapsed += rng.choice([0, 1, 4000, 4000, 9000, 9000, gap, gap + 1])
        steps.append((elapsed, rng.choice("aabc")))
    for ts, feature in sorted(steps):
        if not sessions or ts - sessions[-1][-1][0] > gap:
            sessions.append([])
        sessions[-1].append((ts, feature))
    path_counts = Counter()
    entries = Counter()
    exits = Counter()
    for session in sessions:
        visits = "".join(
            feature for feature, _ in groupby(feature for _, feature in session)
        )
        for length in range(1, min(max_stops, len(visits)) + 1):
            path_counts.update(
                visits[i : i + length] for i in range(len(visits) - length + 1)
            )
            entries[visits[:length]] += 1
            exits[visits[-length:]] += 1

    events = log(uses("u", *((feature, ts) for ts, feature in steps)))
    assert collect_sorted_rows(usage_sessions(events, gap)) == [
        (
            "u",
            noon_on_day(0, session[0][0]),
            noon_on_day(0, session[-1][0]),
            len(session),
            len({step[1] for step in session}),
        )
        for session in sessions
    ]
    assert collect_sorted_rows(
        session_paths(events, max_stops, gap, heavy_rows=heavy_rows)
    ) == [
        (list(path), path_counts[path], 1, entries[path], exits[path])
        for path in sorted(path_counts)
    ]


def test_workflow_funnel_requires_strict_order_within_inclusive_time_limit():
    events = log(
        uses("exact", ("search", 0), ("reporting", 1), ("export", 14 * DAY)),
        uses(
            "late",
            ("search", 0),
            ("reporting", 1),
            ("reporting", 2),
            ("export", 14 * DAY + 1),
        ),
        uses(
            "retry",
            ("search", 0),
            ("search", 5),
            ("reporting", DAY),
            ("export", 14 * DAY + 5),
        ),
        uses("tied", ("search", 0), ("reporting", 0), ("export", 1), ("search", 9)),
        uses("unstarted", ("reporting", 0), ("export", 1)),
    )
    assert collect_sorted_rows(workflow_funnel(events)) == [
        ("exact", 3, noon_on_day(0), noon_on_day(14)),
        ("late", 2, noon_on_day(0), noon_on_day(0, 1)),
        ("retry", 3, noon_on_day(0, 5), noon_on_day(14, 5)),
        ("tied", 1, noon_on_day(0), noon_on_day(0)),
    ]


@pytest.mark.parametrize("workflow", ["a", "abac"])
def test_workflow_funnel_matches_brute_force_reference(workflow):
    rng, rows, expected = random.Random(1), [], []
    for user_id in sorted(map(str, range(60))):
        steps = sorted(
            (rng.randrange(20) * 20_000, rng.choice("abc")) for _ in range(12)
        )
        rows += uses(user_id, *((feature, ts) for ts, feature in steps))
        matches = [
            (-length, sequence[0][0], sequence[-1][0])
            for length in range(1, len(workflow) + 1)
            for sequence in combinations(steps, length)
            if "".join(feature for _, feature in sequence) == workflow[:length]
            and len({ts for ts, _ in sequence}) == length
            and sequence[-1][0] - sequence[0][0] <= 200_000
        ]
        expected += [
            (user_id, -n, noon_on_day(0, start), noon_on_day(0, end))
            for n, start, end in sorted(matches)[:1]
        ]
    assert (
        collect_sorted_rows(workflow_funnel(log(rows), list(workflow), 200_000))
        == expected
    )
