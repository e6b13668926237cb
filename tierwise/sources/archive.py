"""CSV exports archived as one row per line, with ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    url_decode,
)

from tierwise.functions import ColumnOrName


def restore_exports(lines: DataFrame, out_dir: str) -> None:
    """Append archived lines to ``out_dir`` as CSV text.

    Each export becomes a partition directory of part files, written without a shuffle so that a
    large export is not forced through a single task. Lines end in CRLF, per RFC 4180.
    """
    (
        lines.select(_export_key(), "line_no", "line_text")
        .sortWithinPartitions("export", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("export")
        .text(out_dir, lineSep="\r\n")
    )


def export_names(lines: DataFrame) -> DataFrame:
    """Return each distinct archived ``file_name`` with its ``export`` partition key."""
    return lines.select("file_name").distinct().select(_export_key(), "file_name")


def with_file_name(df: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Replace the ``source_file`` URI with a ``file_name`` column.

    Uses the original name from `export_names`, falling back to the URI's basename.
    """
    export_key = regexp_extract(_decode_uri("source_file"), r"/export=(\w+)/[^/]+\z", 1)
    basename = substring_index(_decode_uri("source_file"), "/", -1)
    return (
        df.withColumn("export", export_key)
        .join(name_lookup, "export", "left")
        .withColumn("file_name", coalesce("file_name", basename))
        .select("file_name", *df.drop("source_file").columns)
    )


def _export_key() -> Column:
    """Hash the file name so that any name yields a valid directory name on any file system."""
    return sha2("file_name", 256).alias("export")


def _decode_uri(uri: ColumnOrName) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))
