"""Input readers and output store helpers shared across jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tierwise.functions.dates import date_literal, to_event_date
from tierwise.functions.parsing import parse_time
from tierwise.functions.tiers import TierRules
from tierwise.session import new_work_folder, estimate_partitions
from tierwise.settings import Source, resolve_settings
from tierwise.sources.binding import (
    LOG_EVENT_MAPPING,
    bind_events,
    bind_updates,
    bind_users,
    filter_event_type,
)
from tierwise.sources.store import TableStore
from tierwise.sources.tables import SCHEMAS, read_table, stream_table


def get_tier_rules(source: Source) -> TierRules:
    """Return the configured tier rules."""
    return resolve_settings(source).rules


def as_of(source: Source) -> date | None:
    """Return the configured as-of date, if any."""
    return resolve_settings(source).as_of


def read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema, ignoring configured mappings and filters."""
    return read_table(spark, resolve_settings(source).data_dir, name)


def event_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read the configured event table without filtering."""
    settings = resolve_settings(source)
    return spark.read.parquet(f"{settings.data_dir}/{settings.event_table}.parquet")


def user_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read the configured user table, or return an empty DataFrame if none is configured."""
    settings = resolve_settings(source)
    if settings.user_table is not None:
        return spark.read.parquet(f"{settings.data_dir}/{settings.user_table}.parquet")
    mapping = settings.users
    null_string = lit(None).cast("string")
    empty_users = (
        read_usage_log(spark, source)
        .select(col("user_id").alias(mapping.user))
        .limit(0)
    )
    return empty_users.withColumns(
        {mapping.user_type: null_string, mapping.signup: null_string}
    )


def read_usage_log(spark: SparkSession, source: Source) -> DataFrame:
    """Read usage events, applying the configured mapping and as-of date."""
    events = bind_events(event_table(spark, source), resolve_settings(source).events)
    return _filter_as_of(events, col("event_time"), source)


def estimate_log_partitions(spark: SparkSession, source: Source) -> int:
    """Estimate the log's partition count from Parquet row counts, without scanning any columns."""
    return estimate_partitions(event_table(spark, source))


def read_usage_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Read usage events as a stream, applying the configured mapping and as-of date."""
    settings = resolve_settings(source)
    use_declared_schema = (
        settings.event_table in SCHEMAS and settings.events == LOG_EVENT_MAPPING
    )
    schema = None if use_declared_schema else event_table(spark, source).schema
    raw_events = stream_table(spark, settings.data_dir, settings.event_table, schema)
    return _filter_as_of(
        bind_events(raw_events, settings.events), col("event_time"), source
    )


def event_batches(
    spark: SparkSession, source: Source, streamed: bool = False
) -> DataFrame:
    """Read ``event_batches``, applying the configured event type and as-of filters."""
    settings = resolve_settings(source)
    events = (stream_table if streamed else read_table)(
        spark, settings.data_dir, "event_batches"
    )
    if settings.events.keep_type is not None:
        events = filter_event_type(events, settings.events.keep_type)
    return _filter_as_of(events, parse_time("event_time"), source)


def read_user_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Read user accounts, with one row per user."""
    return bind_users(user_table(spark, source), resolve_settings(source).users)


def user_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Read account changes from ``user_updates``, up to the as-of date if one is set."""
    updates = bind_updates(read_raw_table(spark, source, "user_updates"))
    return _filter_as_of(updates, col("updated_at"), source)


def feature_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feature names from the catalog."""
    return read_raw_table(spark, source, "feature_catalog").select("feature")


def open_store(spark: SparkSession, out_dir: str | None, purpose: str) -> TableStore:
    """Open the table store at ``out_dir``, or create one under the shared work directory."""
    return TableStore(spark, out_dir or new_work_folder(spark, purpose))


def _filter_as_of(df: DataFrame, timestamp_col: Column, source: Source) -> DataFrame:
    """Drop rows dated after the as-of date, if set. Rows with null timestamps are kept."""
    if as_of(source) is None:
        return df
    return df.filter(
        coalesce(to_event_date(timestamp_col) <= date_literal(as_of(source)), lit(True))
    )
