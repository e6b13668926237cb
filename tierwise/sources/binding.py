"""Map source event and user tables to the canonical schemas.

Operators support only two input schemas:

* the usage log: ``user_id``, ``feature`` and a timezone-naive ``event_time``, all non-null;
* the user table: ``user_id``, ``user_type`` and ``signup_date``, one row per user.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from tierwise.functions.dates import to_event_date
from tierwise.functions.parsing import (
    with_pushdown_barrier,
    parse_date,
    parse_time,
    to_local_time,
)
from tierwise.sources.tables import SCHEMAS, SchemaError, require_columns

# The documented event type and account types, plus the fallback segment for users of unknown type.
ENGAGEMENT = "engagement"
TRIAL = "trial"
PAID = "paid"
ENTERPRISE = "enterprise"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class EventMapping:
    """Column mapping from a source event table to the usage log schema.

    If ``keep_type`` is set, only rows with that ``event_type`` count as usage events. ``zone`` is
    the time zone used to convert a timezone-aware timestamp column to local time.
    """

    user: str = "user_id"
    feature: str = "feature"
    time: str = "event_time"
    event_type: str = "event_type"
    keep_type: str | None = None
    zone: str = "UTC"


@dataclass(frozen=True)
class UserMapping:
    """Column mapping from a source user table to the canonical user schema.

    ``type_rule`` derives the account type from the ``user_type`` column, for tables that do not
    store the type explicitly.
    """

    user: str = "user_id"
    user_type: str = "user_type"
    signup: str = "signup_date"
    type_rule: Callable[[Column], Column] | None = None
    zone: str = "UTC"


def trial_until_activated(activated_at: Column) -> Column:
    """Return the account type as a ``type_rule``: trial if never activated, otherwise null."""
    return when(activated_at.isNull(), TRIAL)


LOG_EVENT_MAPPING = EventMapping()
LOG_USER_MAPPING = UserMapping()
WAREHOUSE_EVENT_MAPPING = EventMapping(
    feature="event_name", time="occurred_at", keep_type=ENGAGEMENT
)
WAREHOUSE_USER_MAPPING = UserMapping(
    user_type="activated_at", signup="created_at", type_rule=trial_until_activated
)


def filter_event_type(
    df: DataFrame, value: str = ENGAGEMENT, column: str = "event_type"
) -> DataFrame:
    """Return the rows whose event type exactly matches ``value``."""
    require_columns(df, [column], "The event table")
    return df.filter(col(column) == value)


def bind_events(
    df: DataFrame, mapping: EventMapping = LOG_EVENT_MAPPING, carry: Sequence[str] = ()
) -> DataFrame:
    """Map a batch or streaming DataFrame to the usage log schema.

    Rows without a user, feature or valid timestamp are dropped. Events have no ID, so identical
    rows are not deduplicated and count as separate events. ``carry`` lists passthrough columns.
    """
    require_columns(
        df, [mapping.user, mapping.feature, mapping.time], "The event table"
    )
    if mapping.keep_type is not None:
        df = filter_event_type(df, mapping.keep_type, mapping.event_type)
    event_time = _to_timezone_naive(df, mapping.time, parse_time, mapping.zone)
    if isinstance(df.select(mapping.time).schema[0].dataType, StringType):
        event_time = with_pushdown_barrier(event_time)
    events = df.select(
        col(mapping.user).alias("user_id"),
        col(mapping.feature).alias("feature"),
        event_time.alias("event_time"),
        *carry,
    )
    return events.filter(
        "user_id IS NOT NULL AND feature IS NOT NULL AND event_time IS NOT NULL"
    )


def bind_users(df: DataFrame, mapping: UserMapping = LOG_USER_MAPPING) -> DataFrame:
    """Map ``df`` to the canonical user schema and deduplicate by user to prevent join fan-out.

    Keeps the row with the earliest signup date, breaking ties by ascending user type. Null and
    invalid values sort last.
    """
    require_columns(
        df, [mapping.user, mapping.user_type, mapping.signup], "The user table"
    )
    user_type = col(mapping.user_type)
    accounts = df.select(
        col(mapping.user).alias("user_id"),
        (mapping.type_rule(user_type) if mapping.type_rule else user_type).alias(
            "user_type"
        ),
        to_event_date(
            _to_timezone_naive(df, mapping.signup, parse_date, mapping.zone)
        ).alias("signup_date"),
    )
    sort_key = struct(
        isnull("signup_date"), "signup_date", isnull("user_type"), "user_type"
    )
    return (
        accounts.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(sort_key).alias("account"))
        .select("user_id", "account.user_type", "account.signup_date")
    )


def bind_updates(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse the dates and timestamps in a change feed of full account records."""
    require_columns(df, SCHEMAS["user_updates"].names, "The update feed")
    return df.select(
        "update_id",
        "user_id",
        "user_type",
        to_event_date(_to_timezone_naive(df, "signup_date", parse_date, zone)).alias(
            "signup_date"
        ),
        _to_timezone_naive(df, "updated_at", parse_time, zone).alias("updated_at"),
    )


def _to_timezone_naive(
    df: DataFrame, column: str, parser: Callable[[str], Column], zone: str
) -> Column:
    dtype = df.select(column).schema[0].dataType
    if isinstance(dtype, StringType):
        return parser(column)
    if isinstance(dtype, TimestampType):
        return to_local_time(column, zone)
    if isinstance(dtype, TimestampNTZType | DateType):
        return col(column).cast("timestamp_ntz")
    raise SchemaError(
        f"Column {column} must hold text, dates or times, not {dtype.simpleString()}"
    )
