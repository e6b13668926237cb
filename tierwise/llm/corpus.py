"""Helpers for reading corpus tables and deduplicating documents by id."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from tierwise.session import checkpoint
from tierwise.sources.tables import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}
# Broadcast threshold. With a few numeric columns, the hash table stays well under 100 MB.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus folder and validate its required columns."""
    return read_validated_parquet(spark, f"{data_dir}/{name}.parquet", name)


def read_validated_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table and check that it has the columns required for corpus table ``name``."""
    add_package_to_worker_path(spark)
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_COLUMNS[name], name)
    return df


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's package root to the workers' ``PYTHONPATH``. They need access to it."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept. The
    ids are checked first, so the text is shuffled only if there are duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.select("doc_id").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = struct("*")
    max_row = max_by(row, struct(text_or_empty(), to_json(row)))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and non-null ``text``, deduplicated by id."""
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return deduplicate_by_doc_id(texts)


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Checkpoint a narrow numeric lookup table and add a join hint based on its row count.

    Tables of up to ``BROADCAST_ROWS`` rows are broadcast to avoid shuffling the document text.
    Larger ones use a shuffle hash join, which shuffles both sides but avoids sorting the text.
    """
    lookup = checkpoint(lookup)
    return lookup.hint(
        "broadcast" if lookup.count() <= BROADCAST_ROWS else "shuffle_hash"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id`` and drop those in ``excluded``, preserving all columns."""
    excluded_ids = materialize_lookup(
        excluded.select(col("doc_id").alias("dropped_id"))
    )
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["dropped_id"], "left_anti"
    )
