"""Data skew handling for the few operators that work at event level.

One service account can produce a third of a log. Its rows must be spread across tasks, but doing
so costs extra shuffles. Skewed keys are therefore detected and handled separately, while all other
keys use the standard plan. Both paths are exact; the split only affects how work is distributed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tierwise.session import get_shuffle_partitions

# A key with up to this many rows is never worth splitting.
SKEW_THRESHOLD_ROWS = 100_000


def detect_skewed_keys(
    key_counts: DataFrame,
    keys: Sequence[str],
    size: str,
    threshold: int,
    limit: int | None = None,
) -> Column | None:
    """Return a predicate for the largest keys above ``threshold`` rows, or None if there are none.

    ``key_counts`` has one row per key, with its row count in the column named by ``size``. By
    default, at most one 8-byte hash per shuffle partition is collected, so an omitted key is no
    larger than the threshold or an average partition. ``limit`` overrides the number of hashes.
    """
    key_hash = xxhash64(*keys)
    skewed_hashes = (
        key_counts.filter(col(size) > threshold)
        .orderBy(desc(size))
        .select(key_hash)
        .take(limit or get_shuffle_partitions(key_counts))
    )
    return key_hash.isin([row[0] for row in skewed_hashes]) if skewed_hashes else None


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], is_skewed: Column | None
) -> DataFrame:
    """Inner join, salting skewed keys to spread their rows, even duplicates, across all tasks."""
    if is_skewed is None:
        return df.join(lookup, list(keys))
    num_salts = 4 * get_shuffle_partitions(df)
    # Use a deterministic salt rather than a random one so it is stable across task retries.
    salt = pmod(F.hash(*df.columns, spark_partition_id()), lit(num_salts))
    salt_values = sequence(lit(0), when(is_skewed, num_salts - 1).otherwise(0))
    return (
        df.withColumn("salt", when(is_skewed, salt).otherwise(0))
        .join(lookup.withColumn("salt", explode(salt_values)), [*keys, "salt"])
        .drop("salt")
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Repeat each row ``count_col`` times, in chunks across tasks, with a 1-based ``copy``."""
    chunk_starts = sequence(
        lit(1).cast("long"), col(count_col), lit(chunk).cast("long")
    )
    chunks = df.withColumn("chunk_start", explode(chunk_starts))
    copy_numbers = sequence(
        "chunk_start", least(col("chunk_start") + (chunk - 1), count_col)
    )
    return (
        chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
        .withColumn("copy", explode(copy_numbers))
        .drop("chunk_start")
    )
