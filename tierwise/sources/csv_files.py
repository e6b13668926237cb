"""Ingest event and user CSV exports, quarantining invalid lines.

Each line is one record, so an unbalanced quote affects only that line and large files remain
splittable across tasks. Spark's CSV reader silently repairs stray quotes, so files are read as text
and only well-formed lines are parsed into the schema's fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierwise.functions.dates import to_event_date, month_start
from tierwise.functions.parsing import with_pushdown_barrier, parse_time
from tierwise.sources.binding import bind_users
from tierwise.sources.store import Commit, Table
from tierwise.sources.tables import SCHEMAS

EVENT_COLUMNS = ("user_id", "feature", "event_type", "event_time", "event_date")

EVENTS = Table(
    "events",
    "user_id string, feature string, event_type string, event_time timestamp_ntz, "
    "event_date date, source_file string, month_start date",
    partition_by="month_start",
)
USERS = Table("users", "user_id string, user_type string, signup_date date")
EVENT_QUARANTINE = Table(
    "event_quarantine", "source_file string, reason string, line_text string"
)
USER_QUARANTINE = Table("user_quarantine", EVENT_QUARANTINE.columns)

# An RFC 4180 field: quoted, with inner quotes doubled, or free of quotes and commas. The possessive
# quantifiers keep matching linear on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read LF- or CRLF-terminated lines under ``path`` as ``source_file`` and ``line_text``."""
    raw_df = reader.schema("value string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return raw_df.select(
        col("_metadata.file_path").alias("source_file"),
        stripped_line.alias("line_text"),
    )


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """Add the typed event fields and a rejection ``reason``, which is null for valid lines."""
    reason = _reject_reason().when(isnull("feature"), "missing_feature")
    return (
        _parse_records(lines, SCHEMAS["feature_events"])
        .withColumn("event_time", parse_time("event_time"))
        .withColumn(
            "reason",
            with_pushdown_barrier(reason.when(isnull("event_time"), "bad_time")),
        )
    )


def validate_user_lines(lines: DataFrame) -> DataFrame:
    """Add the account fields and a rejection ``reason``, which is null for valid lines."""
    records = _parse_records(lines, SCHEMAS["app_users"])
    return records.withColumn("reason", with_pushdown_barrier(_reject_reason()))


def materialize_validated_lines(commit: Commit, validated_df: DataFrame) -> DataFrame:
    """Materialize validated lines for reuse by the target and quarantine tables.

    Only rejected lines retain their raw text.
    """
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    return commit.hold(validated_df.withColumn("line_text", rejected_text))


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated_df.filter(col("reason").isNotNull())


def select_valid_events(validated_df: DataFrame) -> DataFrame:
    """Return the events that passed validation, adding ``event_date`` and ``month_start``."""
    return validated_df.filter(isnull("reason")).withColumns(
        {
            "event_date": to_event_date("event_time"),
            "month_start": month_start("event_time"),
        }
    )


def select_valid_users(validated_df: DataFrame) -> DataFrame:
    """Return deduplicated users from the lines that passed validation."""
    return bind_users(validated_df.filter(isnull("reason")))


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read valid, typed events from a directory of CSV files without writing any tables."""
    return select_valid_events(
        validate_event_lines(read_lines(spark.read, path))
    ).select(*EVENT_COLUMNS)


def read_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read valid, typed user records from a directory of CSV files without writing any tables."""
    return select_valid_users(validate_user_lines(read_lines(spark.read, path)))


def load_events(commit: Commit, path: str) -> DataFrame:
    """Overwrite the event table and its quarantine table from the CSV files under ``path``."""
    validated_df = materialize_validated_lines(
        commit, validate_event_lines(read_lines(commit.spark.read, path))
    )
    commit.replace(EVENT_QUARANTINE, rejected(validated_df))
    return commit.replace(EVENTS, select_valid_events(validated_df))


def load_users(commit: Commit, path: str) -> DataFrame:
    """Overwrite the user table and its quarantine table from the CSV files under ``path``."""
    validated_df = materialize_validated_lines(
        commit, validate_user_lines(read_lines(commit.spark.read, path))
    )
    commit.replace(USER_QUARANTINE, rejected(validated_df))
    return commit.replace(USERS, select_valid_users(validated_df))


def reject_report(event_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Return rejected lines from both archived exports, with file name, line number and reason."""
    columns = ["file_name", "line_no", "reason", "line_text"]
    events = rejected(validate_event_lines(event_lines))
    users = rejected(validate_user_lines(user_lines))
    return events.select(lit("events").alias("source_name"), *columns).unionByName(
        users.select(lit("users").alias("source_name"), *columns)
    )


def _reject_reason() -> Column:
    return when(~col("well_formed"), "malformed").when(
        isnull("user_id"), "missing_user"
    )


def _parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Skip empty lines and headers; add ``well_formed`` and a column for each schema field."""
    line, num_fields = col("line_text"), len(schema)
    # Fast path: most lines have no quotes, and splitting is several times cheaper than the regex.
    tokens = when(~line.contains('"'), split(line, ",", num_fields + 1)).when(
        line.rlike(r"\A" + ",".join([_FIELD_PATTERN] * num_fields) + r"\z"),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    fields = {
        name: _unquote(get("tokens", index)) for index, name in enumerate(schema.names)
    }
    return (
        lines.filter(~line.isin("", ",".join(schema.names)))
        .withColumn("tokens", tokens)
        .withColumns(
            {"well_formed": array_size("tokens").eqNullSafe(num_fields), **fields}
        )
        .drop("tokens")
    )


def _unquote(token: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unescaped = replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
    return (
        when(token.isin("", '""'), None)
        .when(token.startswith('"'), unescaped)
        .otherwise(token)
    )
