"""Schemas and batch and streaming readers for the input tables.

Each table is stored in the data directory as ``NAME.parquet``, either a single file or a directory.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierwise.files import SharedPath

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000

_TEXT = StringType()
_NUMBER = LongType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_EVENT_FIELDS = {
    "user_id": _TEXT,
    "feature": _TEXT,
    "event_type": _TEXT,
    "event_time": _TEXT,
}
_ACCOUNT_FIELDS = {"user_id": _TEXT, "user_type": _TEXT, "signup_date": _TEXT}
_LINE_FIELDS = {"file_name": _TEXT, "line_no": _NUMBER, "line_text": _TEXT}

SCHEMAS = {
    "feature_events": _build_schema(**_EVENT_FIELDS),
    "app_users": _build_schema(**_ACCOUNT_FIELDS),
    "feature_catalog": _build_schema(feature=_TEXT),
    "event_batches": _build_schema(
        batch_id=_NUMBER, row_no=_NUMBER, exported_at=_TIME, **_EVENT_FIELDS
    ),
    "user_updates": _build_schema(
        update_id=_NUMBER, **_ACCOUNT_FIELDS, updated_at=_TIME
    ),
    "event_csv_lines": _build_schema(**_LINE_FIELDS),
    "user_csv_lines": _build_schema(**_LINE_FIELDS),
    "warehouse_events": _build_schema(
        user_id=_NUMBER, event_name=_TEXT, event_type=_TEXT, occurred_at=_TIME
    ),
    "events": _build_schema(user_id=_NUMBER, event_type=_TEXT, ts=_TIME),
    "warehouse_users": _build_schema(
        user_id=_NUMBER, created_at=_TIME, activated_at=_TIME
    ),
}


class SchemaError(ValueError):
    """A required input column is missing or has an incompatible type."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Fail fast if required columns are missing, listing the missing and available columns."""
    available_cols = {name.lower() for name in df.columns}
    missing_cols = [
        name for name in required_cols if name.lower() not in available_cols
    ]
    if missing_cols:
        raise SchemaError(
            f"{table_name} has no column {', '.join(missing_cols)}; it has {', '.join(df.columns)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and check that it has every column in its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, SCHEMAS[name].names, name)
    return df


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, even with an old modification time."""
    # By default Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    layout: StructType | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing files and any added later.

    ``layout`` supplies the schema for a table that is not declared in `SCHEMAS`.
    """
    path = f"{data_dir}/{name}.parquet"
    layout = SCHEMAS[name] if layout is None else layout
    if SharedPath(spark, path).is_file():
        # A file stream accepts a single file only as a glob pattern, so wrap the name in braces.
        path = f"{data_dir}/{{{name}.parquet}}"
    else:
        # Use a batch read to discover partition columns, which the stream's schema must include.
        layout = spark.read.schema(layout).parquet(path).schema
    return (
        create_file_stream_reader(spark, files_per_batch).schema(layout).parquet(path)
    )
