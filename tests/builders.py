"""Builders for small test inputs. All users, features and timestamps are synthetic."""

from datetime import date, datetime, time, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.sources.tables import SCHEMAS

MONDAY = date(2021, 1, 4)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def noon_on_day(offset: int, seconds: int = 0) -> datetime:
    return datetime.combine(day(offset), time(12)) + timedelta(seconds=seconds)


def make_daily_events(user: str, feature: str, uses: dict[int, int]) -> list[tuple]:
    """Build events at noon. ``uses`` maps each day offset from `MONDAY` to an event count."""
    return [
        (user, feature, noon_on_day(offset))
        for offset, count in uses.items()
        for _ in range(count)
    ]


def make_weekly_events(user: str, feature: str, *uses: int) -> list[tuple]:
    """Build events on consecutive Mondays. ``uses`` gives the event count for each week."""
    return make_daily_events(
        user, feature, {7 * week: count for week, count in enumerate(uses)}
    )


def make_events_across_weeks(
    user: str, feature: str, uses: int, weeks: int
) -> list[tuple]:
    """Build ``uses`` events: one per week, with the remainder in the first week."""
    return make_weekly_events(user, feature, uses - weeks + 1, *[1] * (weeks - 1))


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(table_or_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame using a named input table's schema or a DDL schema string."""
    schema = (
        SCHEMAS[table_or_ddl]
        if table_or_ddl in SCHEMAS
        else StructType.fromDDL(table_or_ddl)
    )
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def log(*event_groups: list[tuple]) -> DataFrame:
    rows = [row for group in event_groups for row in group]
    return make_df("user_id string, feature string, event_time timestamp_ntz", rows)


def accounts(*rows: tuple) -> DataFrame:
    return make_df("user_id string, user_type string, signup_date date", list(rows))


def catalog(*features: str) -> DataFrame:
    return make_df("feature_catalog", [(feature,) for feature in features])


def to_raw_rows(uses: list[tuple]) -> list[tuple]:
    """Convert events to raw event log rows, in which every column is a string."""
    return [
        (user, feature, "engagement", str(event_time))
        for user, feature, event_time in uses
    ]


def to_batch_rows(batch_id: int, uses: list[tuple]) -> list[tuple]:
    """Convert events to the rows of a single export batch."""
    exported_at = noon_on_day(100 + batch_id)
    return [
        (batch_id, row_number, exported_at, *row)
        for row_number, row in enumerate(to_raw_rows(uses), 1)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
