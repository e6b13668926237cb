"""Compare a job's output with its reference SQL, run in DuckDB over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tierwise.plans import prepend_shared_ctes

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}

# These columns accumulate floating-point error and get a tolerance. All others must match exactly.
UNROUNDED_COLUMNS = {"conversion_probability", "expected_users"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(files)).create_view(path.stem)
    return conn


def run_query(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(prepend_shared_ctes(query)).fetchall()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, ignoring row order. Return the row count."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(statement)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.order("ALL").fetchall()
        actual_rows = conn.from_arrow(result_df.toArrow()).order("ALL").fetchall()
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            for column, a, b in zip(result_df.columns, actual_row, expected_row):
                is_close = column in UNROUNDED_COLUMNS and math.isclose(
                    a, b, rel_tol=1e-9, abs_tol=1e-12
                )
                assert (
                    a == b or is_close
                ), f"{column} differs: {actual_row} != {expected_row}"
    return len(actual_rows)
