"""Find exact duplicates using deterministic block ids, which are safe from hash collisions.

Texts are split into fixed-size blocks, which are sorted to give each distinct block a unique
integer id (the ``name`` column). Adjacent pairs of ids are then assigned ids the same way, level by
level, until each document has a single id (Karp, Miller and Rosenberg, 1972). Hashes are used only
for partitioning. The text is shuffled once; later levels shuffle only the ids of longer documents.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    length,
    lit,
    pmod,
    rank,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tierwise.llm.corpus import get_document_texts, exclude_documents
from tierwise.session import (
    checkpoint,
    scratch_folder,
    get_shuffle_partitions,
    materialize_to_parquet,
)

BLOCK_BYTES = 4096
# Number of hash buckets to sort values within. Results are correct even with a single bucket.
BUCKETS = 1 << 31
# Buckets with fewer rows than this are not worth salting.
HOT_BUCKET_ROWS = 100


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")


def exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = BUCKETS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Texts are duplicates if they are identical after :func:`collapse_whitespace`, and the smallest
    id in each group is kept. Null and empty texts are treated as equal. Rows with a null id are
    skipped, and duplicate ids are counted once.
    """
    content_ids = assign_content_ids(docs, block_bytes, buckets)
    # Checkpoint first so that Spark can split skewed partitions in the join below.
    duplicate_groups = checkpoint(
        content_ids.groupBy("level", "name")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return content_ids.join(duplicate_groups, ["level", "name"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping the smallest id in each group and preserving all columns."""
    return exclude_documents(docs, exact_duplicates(docs).filter(~col("kept")))


def assign_content_ids(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = BUCKETS
) -> DataFrame:
    """Assign each ``doc_id`` a (``level``, ``name``) key that uniquely identifies its content."""
    values = _split_into_blocks(get_document_texts(docs), block_bytes)
    level_dfs = []
    with scratch_folder(docs.sparkSession, "name-pairs") as temp_dir:
        for level in count():
            value_ids = _assign_value_ids(values, buckets)
            resolved_docs = value_ids.filter("last = 0")
            level_dfs.append(
                resolved_docs.select("doc_id", lit(level).alias("level"), "name")
            )
            values = materialize_to_parquet(
                _pair_adjacent_ids(value_ids.filter("last > 0")), temp_dir
            )
            if values.isEmpty():
                return reduce(DataFrame.union, level_dfs)


def _split_into_blocks(texts: DataFrame, size: int) -> DataFrame:
    """Return one row per block, with its index and the index of its document's last block."""
    normalized = texts.select(
        "doc_id", collapse_whitespace(col("text")).cast("binary").alias("data")
    )
    last_idx = greatest(ceil(length("data") / size) - 1, lit(0)).cast("int")
    exploded = normalized.select(
        "*", explode(sequence(lit(0), last_idx)).alias("place")
    )
    block = col("data").substr(col("place") * size + 1, lit(size))
    return exploded.select(
        "doc_id", "place", last_idx.alias("last"), block.alias("value")
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's values, padding an unpaired last id with null."""
    pair_cols = [
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    return value_ids.groupBy(
        "doc_id",
        shiftright("place", 1).alias("place"),
        shiftright("last", 1).alias("last"),
    ).agg(struct(*pair_cols).alias("value"))


def _assign_value_ids(values: DataFrame, buckets: int) -> DataFrame:
    """Replace each value with an id derived from its hash bucket and its dense rank in that bucket.

    Hot buckets, such as that of a text with millions of duplicates, are salted to avoid skew. One
    representative per value and salt is then ranked again to make ranks consistent across salts.
    """
    num_partitions = get_shuffle_partitions(values)
    values = values.withColumn("bucket", pmod(xxhash64("value"), lit(buckets)))
    # Any bucket outside the ``num_partitions`` largest has fewer rows than an average partition.
    large_buckets = (
        values.groupBy("bucket").count().filter(col("count") >= HOT_BUCKET_ROWS)
    )
    is_hot = col("bucket").isin(
        [
            row.bucket
            for row in large_buckets.orderBy(desc("count"))
            .limit(num_partitions)
            .collect()
        ]
    )
    salt = when(
        is_hot, pmod(xxhash64("doc_id", "place"), lit(num_partitions))
    ).otherwise(0)
    salted_window = Window.partitionBy("bucket", "salt").orderBy("value")
    is_representative = is_hot & (
        row_number().over(salted_window) == rank().over(salted_window)
    )
    ranked = checkpoint(
        values.withColumn("salt", salt)
        .withColumn("rank", dense_rank().over(salted_window))
        .withColumn("value", when(is_representative, col("value")))
    )
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    rank_mapping = ranked.filter(col("value").isNotNull()).select(
        "bucket", "salt", "rank", dense_rank().over(bucket_window).alias("agreed_rank")
    )

    def with_value_id(df: DataFrame, rank_col: str) -> DataFrame:
        value_id = col(rank_col).cast("long") * buckets + col("bucket")
        return df.select("doc_id", "place", "last", value_id.alias("name"))

    hot_rows = ranked.filter(is_hot).join(rank_mapping, ["bucket", "salt", "rank"])
    return with_value_id(ranked.filter(~is_hot), "rank").union(
        with_value_id(hot_rows, "agreed_rank")
    )
