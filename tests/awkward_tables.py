"""Small input tables with many edge cases and malformed records.

All data is synthetic, including the deliberately corrupted timestamps and CSV lines.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table
from tierwise.sources.tables import SCHEMAS

START = datetime(2023, 12, 4)

# The last two names sort one way as UTF-8 bytes and the other way as UTF-16 code units.
FEATURES = [
    "search",
    "export",
    "Search",
    "search ",
    "",
    "all",
    "null",
    'a,"b"\\',
    "ｓ",
    "📌",
]
USERS = [f"u{i}" for i in range(24)] + ["", " u1", "U1", "ｕ", "\U0001f600", "x" * 300]
USER_TYPES = [
    "trial",
    "trial",
    "trial",
    "paid",
    "enterprise",
    "Trial",
    "",
    "unknown",
    "all",
    None,
]
BAD_TIMES = [
    None,
    "",
    "junk",
    "2024-02-30 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 23:59:60",
    "2024-1-5 10:00:00",
    "2024-01-05T10:00:00",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "2024-01-05 10:00:00.5",
    "2024-01-05 10:00:0Z",
    "2099-01-05",
    "0000-01-01 00:00:00",
]
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05 10:00:00",
    "pending",
]
# Gaps between events at or adjacent to the session, week, dormancy and churn thresholds.
TIME_GAPS = [timedelta(seconds=s) for s in (0, 1, 1799, 1800, 1801)] + [
    timedelta(days=1)
] * 3
LONG_TIME_GAPS = [timedelta(days=d) for d in (6, 7, 13, 14, 15, 29, 30, 31)]
BAD_LINES = [
    "",
    " ",
    '"',
    'u1,"search,engagement,2024-01-05 10:00:00',
    'u1,sea"rch,engagement,2024-01-05 10:00:00',
    'u1,"search" ,engagement,2024-01-05 10:00:00',
    "u1;search;engagement;2024-01-05 10:00:00",
    "u1,search,engagement,2024-01-05 10:00:00,",
    '"user_id","feature","event_type","event_time"',
    '"user_id","user_type","signup_date"',
    "#u1,car\riage,\t,2024-01-05 10:00:00",
    ",,",
    ",,,",
    '"' + 'long "" ' * 3000,
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng, 170)
    accounts = _generate_accounts(rng)
    return {
        "feature_events": events,
        "app_users": accounts,
        "feature_catalog": [
            (name,) for name in [*FEATURES[:2], *FEATURES[4:], "never_used"]
        ],
        "event_batches": _generate_batches(
            rng, _generate_events(rng, 40) + events[:30]
        ),
        "user_updates": _generate_updates(rng, events),
        "event_csv_lines": _generate_csv_lines(rng, "feature_events", events),
        "user_csv_lines": _generate_csv_lines(rng, "app_users", accounts),
        "warehouse_events": [
            (
                _to_numeric_user_id(user),
                feature,
                event_type,
                _parse_timestamp(raw_time, rng.randrange(1_000_000)),
            )
            for user, feature, event_type, raw_time in events
        ],
        "warehouse_users": [
            (
                _to_numeric_user_id(user),
                rng.choice(
                    [None, START, START + timedelta(hours=5), START + timedelta(days=1)]
                ),
                rng.choice([None, START]),
            )
            for user, _, _ in accounts
        ],
        "events": [
            (_to_numeric_user_id(user), feature, _parse_timestamp(raw_time))
            for user, feature, _, raw_time in events
        ]
        + [
            (1, "search", datetime(2025, 1, 31, 23, 59, 59)),
            (1, "search", datetime(2025, 2, 1)),
        ],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _generate_events(rng: random.Random, num_sequences: int) -> list[tuple]:
    rows = []
    for _ in range(num_sequences):
        user = rng.choice(USERS)
        feature = rng.choice(FEATURES + FEATURES[:2] * 3)
        event_time = START + timedelta(
            days=rng.randrange(40), seconds=rng.choice([0, 43_200, 86_399])
        )
        for _ in range(rng.choice([1, 2, 3, 9, 10, 24, 25, 26, 40])):
            event_type = rng.choice(["engagement"] * 12 + ["ENGAGEMENT", None])
            rows += [(user, feature, event_type, str(event_time))] * rng.choice(
                [1] * 60 + [12]
            )
            event_time += rng.choice(
                LONG_TIME_GAPS if rng.random() < 0.15 else TIME_GAPS
            )
    # Add a bot active around the clock, and a user near the power-user threshold at the log's end.
    max_event_time = max(datetime.fromisoformat(row[3]) for row in rows)
    rows += [
        ("robot", "export", None, str(START + timedelta(hours=5 * n)))
        for n in range(120)
    ]
    rows += [
        ("keen", "search", None, str(max_event_time - timedelta(days=n)))
        for n in range(13, 36)
    ]
    # Cover the hours skipped and repeated by DST transitions in the test session's time zone.
    for time_of_day in ["01:45:00", "02:10:00", "02:40:00", "03:20:00"]:
        for dst_date in ["2024-03-10", "2023-11-05"]:
            rows.append(("u1", "search", "engagement", f"{dst_date} {time_of_day}"))
    rows += [("u2", "export", "engagement", raw_time) for raw_time in BAD_TIMES]
    # These events are invalid, so they must not advance the log's latest event time.
    rows += [
        (*pair, None, "2031-01-01 00:00:00")
        for pair in [(None, "search"), ("u3", None)]
    ]
    rows += [(None, None, None, None)] * 2
    rng.shuffle(rows)
    return rows


def _generate_signup_date(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(BAD_DATES)
    return str((START + timedelta(days=rng.randrange(-10, 35))).date())


def _generate_accounts(rng: random.Random) -> list[tuple]:
    rows = []
    for user in [*USERS[3:], "no_uses", None]:
        signup_date = _generate_signup_date(rng)
        for _ in range(rng.choice([1, 1, 2, 3])):
            rows.append(
                (
                    user,
                    rng.choice(USER_TYPES),
                    rng.choice([signup_date, _generate_signup_date(rng)]),
                )
            )
    return rows + rows[:3]


def _generate_batches(rng: random.Random, events: list[tuple]) -> list[tuple]:
    rows = []
    for batch_index, batch_id in enumerate([50, -3, 2**40, 7, 8]):
        exported_at = datetime(2024, 9, 1, 2, 30) + timedelta(days=batch_index // 2)
        batch = [
            (batch_id, n, exported_at, *row)
            for n, row in enumerate(events[batch_index::5], 1)
        ]
        rows += batch + batch[: rng.choice([0, 10, len(batch)])]
    return rows


def _generate_updates(rng: random.Random, events: list[tuple]) -> list[tuple]:
    """Generate user updates effective exactly at event times, often tied with another update."""
    user_timestamps = [
        (user, _parse_timestamp(raw_time))
        for user, *_, raw_time in events
        if user is not None and _parse_timestamp(raw_time)
    ]
    sampled = [*rng.sample(user_timestamps, 40), ("only_in_feed", START)]
    sampled += sampled[:15]
    rows = [
        (
            update_id,
            user,
            rng.choice(USER_TYPES),
            _generate_signup_date(rng),
            effective_at,
        )
        for update_id, (user, effective_at) in zip(
            rng.sample(range(-50, 50), len(sampled)), sampled
        )
    ]
    return rows + rows[:5]


def _generate_csv_lines(
    rng: random.Random, table: str, rows: list[tuple]
) -> list[tuple]:
    header = ",".join(SCHEMAS[table].names)
    file_names = [
        "plain.csv",
        "_2024/01 a+b%41=c.csv",
        "événements.csv",
        "",
        "выгрузка_" * 40,
    ]
    lines = [("header_only.csv", 1, header)]
    for file_index, file_name in enumerate(file_names):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=file_index % 2).writerows(
            rows[file_index :: len(file_names)]
        )
        body = [line for line in buffer.getvalue().split("\r\n") if "\n" not in line]
        body += [header, *BAD_LINES]
        rng.shuffle(body)
        lines += [
            (file_name, line_no, line)
            for line_no, line in enumerate([header, *body], 1)
        ]
    return lines


def _to_numeric_user_id(user: str | None) -> int | None:
    return 2**40 + USERS.index(user) if user in USERS else None


def _parse_timestamp(text: str | None, microsecond: int = 0) -> datetime | None:
    if text in BAD_TIMES:
        return None
    return datetime.fromisoformat(text).replace(microsecond=microsecond)
