"""Predefined jobs that each run one operator with default settings on a corpus directory.

Several jobs output digests instead of text so that runs are cheap to compare. For jobs with exact
results, ``sql/<job>.sql`` is a reference implementation in plain DuckDB SQL, not designed to scale.
"""

import hashlib
import warnings
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    sha2,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tierwise.llm import quality
from tierwise.llm.arrays import split_record_batches
from tierwise.llm.chat_template import parse_turns, unescape
from tierwise.llm.corpus import read_table, get_document_texts
from tierwise.llm.decontamination import check_corpus_contamination
from tierwise.llm.exact_dedup import exact_duplicates, collapse_whitespace
from tierwise.llm.html_text import extract_main_text
from tierwise.llm.line_dedup import dedup_lines
from tierwise.llm.near_dedup import near_duplicates
from tierwise.llm.packing import tokenize_and_split, pack_pieces
from tierwise.llm.pseudonyms import pseudonymise
from tierwise.llm.sharding import assign_shards
from tierwise.session import checkpoint

# Spark redacts a config value from its logs if the key contains "secret".
KEY_SETTING = "spark.tierwise.pseudonyms.secret"
EXAMPLE_KEY = "an example key that protects nothing"
# Maximum number of extra words allowed within a benchmark window for a near match.
NEAR_MATCH_SLOP = 2
FOLDS = 5

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = tokenize_and_split(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its normalized text."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(collapse_whitespace(col("text")), 256).alias("text_sha256")
    return exact_duplicates(docs).join(
        get_document_texts(docs).select("doc_id", digest), "doc_id"
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the remaining text."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select("doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum.

    Shards are balanced by ``bytes``. With this strategy, adding a shard may reassign any document,
    so ``grown_shard`` cannot be predicted and is always null.
    """
    docs = read_table(spark, data_dir, "documents")
    checksums = get_document_texts(docs).select(
        "doc_id", crc32("text").alias("text_crc32")
    )
    assignments = assign_shards(docs).join(checksums, "doc_id")
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set. Rows with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(~held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    features = checkpoint(
        quality.extract_document_features(read_table(spark, data_dir, "documents"))
    )
    model = quality.fit_quality_model(features, training_labels(spark, data_dir))
    score = model.score(col("statistics")).alias("score")
    scored = features.select("doc_id", held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key configured in ``KEY_SETTING``."""
    key = spark.conf.get(KEY_SETTING, EXAMPLE_KEY)
    if key == EXAMPLE_KEY:
        warnings.warn(
            f"{KEY_SETTING} is not set; anyone can undo these pseudonyms.", stacklevel=2
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key.encode()).withColumn(
        "n_replaced", size("spans").cast("long")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and its number of matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return check_corpus_contamination(docs, benchmark, slop=NEAR_MATCH_SLOP).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def conversation_digests(sections: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows and hash its turns and loss-masked text.

    ``sections`` is the output of `format_sections`. Hashing is sequential, so all sections of a
    long conversation are shuffled to one partition and streamed in order. Other conversations are
    processed without a shuffle.
    """

    def digest_conversation(conv_id: int | None, conv_windows: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
        )
        for window in conv_windows:
            for role, text in islice(
                parse_turns(window["text"]), window["repeated_turns"], None
            ):
                turns_hash.update(f"{role}\n{text}\n".encode())
                totals["n_turns"] += 1
            for span in window["loss_spans"]:
                text = unescape(window["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                totals["loss_chars"] += len(text)
            totals["formatted_chars"] += len(window["text"])
            totals["n_windows"] += 1
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {"conv_id": conv_id} | totals | digests

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            window
            for batch in split_record_batches(batches)
            for window in batch.to_pylist()
        )
        digests = (
            digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, 1024)):
            yield pa.RecordBatch.from_pylist(chunk, _CONVERSATION_DIGEST_SCHEMA)

    repartitioned = sections.where(~col("whole")).repartition("conv_id")
    ordered_sections = sections.where("whole").union(
        repartitioned.sortWithinPartitions("conv_id", "section")
    )
    windows = ordered_sections.select("conv_id", inline("windows"))
    return windows.mapInArrow(
        digest_partition, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )


def sql_statement(job: Callable[..., DataFrame]) -> str | None:
    """Return a job's reference DuckDB SQL, if any. It queries views named after the input tables."""
    sql_file = resources.files(__package__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
