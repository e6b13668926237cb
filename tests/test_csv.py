"""Tests for ingesting CSV exports. The malformed lines are synthetic."""

import csv
import io
import itertools
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, collect_sorted_rows
from tierwise.sources import csv_files
from tierwise.sources.archive import export_names, restore_exports, with_file_name

HEADER = "user_id,feature,event_type,event_time"
EVENT_TIME = "2024-03-10 02:30:00"


def parse_csv_record(line):
    """Parse one RFC 4180 record character by character, returning None if its quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char if char != '"' else ""
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else [field or None for field in fields]


def parse_user_lines(lines):
    validated_df = csv_files.validate_user_lines(
        make_df("line_text string", [(line,) for line in lines])
    )
    return {
        row.line_text: [row.user_id, row.user_type, row.signup_date]
        for row in validated_df.collect()
        if row.reason != "malformed"
    }


def test_parsing_matches_strict_reference_for_all_short_lines():
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"', repeat=n)
    ]
    records = {line: parse_csv_record(line) for line in lines}
    assert parse_user_lines(lines) == {
        line: fields for line, fields in records.items() if fields and len(fields) == 3
    }


@settings(max_examples=10)
@given(
    st.lists(
        st.tuples(*[st.text(' ,"\\#;\t\x00aé\U0001f4cc\ufeff\uffff')] * 3), min_size=20
    )
)
def test_arbitrary_text_round_trips_through_csv(records):
    expected = {}
    for record, quoting in itertools.product(
        records, [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    ):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        expected[buffer.getvalue()] = [field or None for field in record]
    assert parse_user_lines(expected) == expected


def test_load_stores_valid_lines_and_quarantines_invalid_lines_with_reason(
    store, tmp_path
):
    invalid_lines = {
        f'u,"search,engagement,{EVENT_TIME}': "malformed",
        "u,search,engagement": "malformed",
        f"u,search,engagement,{EVENT_TIME},extra": "malformed",
        '"",,engagement,junk': "missing_user",
        "u,,engagement,junk": "missing_feature",
        "u,search,engagement,": "bad_time",
    }
    valid_lines = [
        f"u,null,,{EVENT_TIME}",
        f"u,null,,{EVENT_TIME}",
        f'" u","a,""b""\\",click,"{EVENT_TIME}"',
    ]
    text = (
        "\ufeff"
        + "\r\n".join([HEADER, *invalid_lines, "", HEADER])
        + "\n"
        + "\n".join(valid_lines)
    )
    (tmp_path / "events.csv").write_text(text, encoding="utf-8", newline="")

    with store.commit() as commit:
        csv_files.load_events(commit, str(tmp_path / "events.csv"))

    time_and_date = (datetime(2024, 3, 10, 2, 30), date(2024, 3, 10))
    assert collect_sorted_rows(
        store.read(csv_files.EVENTS), *csv_files.EVENT_COLUMNS
    ) == [
        (" u", 'a,"b"\\', "click", *time_and_date),
        ("u", "null", None, *time_and_date),
        ("u", "null", None, *time_and_date),
    ]
    quarantine_df = store.read(csv_files.EVENT_QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "line_text", "reason") == sorted(
        invalid_lines.items()
    )


def test_rerun_overwrites_previous_load(store, tmp_path):
    csv_path = tmp_path / "users.csv"
    for lines in (
        ["a,trial,2024-01-01", "broken"],
        ["b,paid,soon", "b,,2024-05-01", ",x,"],
    ):
        csv_path.write_text("\n".join(lines))
        with store.commit() as commit:
            csv_files.load_users(commit, str(csv_path))
    assert collect_sorted_rows(store.read(csv_files.USERS)) == [
        ("b", None, date(2024, 5, 1))
    ]
    assert collect_sorted_rows(store.read(csv_files.USER_QUARANTINE), "reason") == [
        ("missing_user",)
    ]


def test_restoring_archive_preserves_lines_and_file_names(spark, tmp_path):
    file_names = ["plain.csv", "_a b+c%41/d=é.csv", "", "выгрузка_" * 40]
    texts = ["a\rb", "", "c\r", " "]
    lines = [
        (name, line_no, text)
        for name in file_names
        for line_no, text in enumerate(texts, 1)
    ]
    archive_df = make_df("event_csv_lines", lines)
    restore_exports(archive_df, str(tmp_path))
    restored_df = csv_files.read_lines(spark.read, str(tmp_path))
    assert collect_sorted_rows(
        with_file_name(restored_df, export_names(archive_df))
    ) == sorted((name, text) for name, _, text in lines)
