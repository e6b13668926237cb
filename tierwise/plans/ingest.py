"""Ingestion jobs and data quality checks for CSV exports and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tierwise import publishing
from tierwise.operators import quality
from tierwise.operators.funnel import REACH_COLUMNS
from tierwise.plans.inputs import (
    feature_catalog,
    open_store,
    read_raw_table,
    get_tier_rules,
    read_usage_log,
)
from tierwise.session import new_work_folder
from tierwise.settings import Source
from tierwise.sources import binding, csv_files
from tierwise.sources.archive import restore_exports


def read_events_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Parse valid events from the CSV export into typed columns without writing a table."""
    return csv_files.read_events_csv(
        spark, _restore_csv_export(spark, source, "event_csv_lines")
    )


def read_users_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Parse users from the CSV export into typed columns without writing a table."""
    return csv_files.read_users_csv(
        spark, _restore_csv_export(spark, source, "user_csv_lines")
    )


def load_events_csv(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the event CSV files into a typed table and quarantine invalid lines."""
    store = open_store(spark, out_dir, "events")
    with store.commit() as commit:
        csv_files.load_events(
            commit, _restore_csv_export(spark, source, "event_csv_lines")
        )
    return store.read(csv_files.EVENTS).select(*csv_files.EVENT_COLUMNS)


def load_users_csv(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the user CSV files into a typed table with one row per user."""
    store = open_store(spark, out_dir, "users")
    with store.commit() as commit:
        csv_files.load_users(
            commit, _restore_csv_export(spark, source, "user_csv_lines")
        )
    return store.read(csv_files.USERS)


def csv_reject_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected CSV line with its source location and rejection reason."""
    rejects = csv_files.reject_report(
        read_raw_table(spark, source, "event_csv_lines"),
        read_raw_table(spark, source, "user_csv_lines"),
    )
    store = open_store(spark, out_dir, "rejects")
    with store.commit() as commit:
        commit.replace("quarantine", rejects)
    return store.read("quarantine")


def csv_adoption_run(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish tiers and the funnel from both CSV exports, and return key funnel metrics."""
    funnel = publishing.run_from_csv(
        _restore_csv_export(spark, source, "event_csv_lines"),
        _restore_csv_export(spark, source, "user_csv_lines"),
        open_store(spark, out_dir, "csv-adoption"),
        rules=get_tier_rules(source),
    )
    return funnel.select(
        "feature",
        *REACH_COLUMNS,
        "pct_to_power_user",
        "trial_to_power_pct",
        "power_user_rank",
    )


def engagement_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the warehouse's engagement events in their source schema."""
    return binding.filter_event_type(read_raw_table(spark, source, "warehouse_events"))


def bind_events(spark: SparkSession, source: Source) -> DataFrame:
    """Map the warehouse event table to the usage log schema."""
    raw_events = read_raw_table(spark, source, "warehouse_events")
    return binding.bind_events(raw_events, binding.WAREHOUSE_EVENT_MAPPING)


def bind_users(spark: SparkSession, source: Source) -> DataFrame:
    """Map the warehouse user table to the user account schema."""
    raw_users = read_raw_table(spark, source, "warehouse_users")
    return binding.bind_users(raw_users, binding.WAREHOUSE_USER_MAPPING)


def warehouse_adoption_run(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish tiers and the funnel from the warehouse tables, and return key funnel metrics."""
    funnel = publishing.run_from_warehouse(
        read_raw_table(spark, source, "warehouse_events"),
        read_raw_table(spark, source, "warehouse_users"),
        open_store(spark, out_dir, "warehouse-adoption"),
        rules=get_tier_rules(source),
    )
    return funnel.select(
        "feature",
        *REACH_COLUMNS,
        "pct_to_power_user",
        "trial_users_total",
        "trial_to_power_pct",
        "power_user_rank",
    )


def event_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the event and user rows that fail each documented data quality rule."""
    return quality.event_quality_audit(
        read_raw_table(spark, source, "feature_events"),
        read_raw_table(spark, source, "app_users"),
        feature_catalog(spark, source),
    )


def batch_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each nightly batch for redelivered, missing, invalid and late-arriving rows."""
    return quality.batch_delivery_audit(read_raw_table(spark, source, "event_batches"))


def automated_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Detect likely bot accounts whose round-the-clock activity inflates report averages."""
    return quality.automated_accounts(read_usage_log(spark, source))


def _restore_csv_export(spark: SparkSession, source: Source, archive_table: str) -> str:
    """Restore an archived export to CSV files under the shared work directory."""
    export_dir = new_work_folder(spark, archive_table)
    restore_exports(read_raw_table(spark, source, archive_table), export_dir)
    return export_dir
