"""Remove lines that recur across documents, such as menus, notices and licence lines.

Lines are counted by hash, so the text is shuffled only once, to join with the line indices to drop.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from tierwise.llm.arrays import concat_ranges, split_record_batches
from tierwise.llm.corpus import deduplicate_by_doc_id, text_or_empty
from tierwise.session import checkpoint

MIN_DOCUMENTS = 2
MIN_CHARS = 10


def dedup_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns one row per document with ``doc_id``, the deduplicated ``text``, ``n_lines``,
    ``n_dropped`` and ``original`` (the input row as a struct).

    Texts are split on line feeds. Each line is normalised to a key by trimming ASCII whitespace and
    lower-casing A-Z. If a key has at least ``min_chars`` characters and occurs in at least
    ``min_documents`` documents, its lines are kept only in the one with the smallest ``doc_id``.
    Repeats within one document do not count.

    A null or empty text is treated as one empty line. Rows with a null id are skipped, and
    duplicate ids count once.
    """
    unique_docs = deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("original")
    )
    text = text_or_empty("original.text")
    lines_to_drop = _find_recurring_lines(
        unique_docs.select("doc_id", text.alias("text")), min_documents, min_chars
    )
    doc_lines = unique_docs.join(
        lines_to_drop.hint("shuffle_hash"), "doc_id", "left"
    ).select(
        "doc_id",
        "original",
        split(text, "\n").alias("lines"),
        coalesce("dropped", array().cast("array<int>")).alias("dropped"),
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return doc_lines.select(
        "doc_id",
        array_join(
            transform(retained_indices, lambda index: col("lines")[index]), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        "original",
    )


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Apply :func:`dedup_lines` to each document's text, preserving all input columns.

    A document whose lines are all dropped is kept with an empty text. If an ``n_chars`` column
    exists, it is updated for modified texts. Other rows, including null texts, are unchanged.
    """
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("original"))
    return dedup_lines(docs, min_documents, min_chars).select(inline(array(row)))


def _find_recurring_lines(
    texts: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return the indices of the lines to drop, for each document that has any."""

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
            keys = pc.ascii_trim_whitespace(lines.flatten())
            hashes = map(xxh3_128_digest, keys.cast(pa.binary()).to_pylist())
            hashed_lines = pa.table(
                {
                    "doc_id": batch["doc_id"].take(pc.list_parent_indices(lines)),
                    "key": pa.array(hashes, pa.binary()),
                    "at": concat_ranges(0, lines.value_lengths().to_numpy()).astype(
                        np.int32
                    ),
                }
            ).filter(pc.greater_equal(pc.utf8_length(keys), min_chars))
            grouped_lines = hashed_lines.group_by(["doc_id", "key"], use_threads=False)
            yield from grouped_lines.aggregate([("at", "list")]).to_batches()

    schema = "doc_id long, key binary, at_list array<int>"
    line_keys = checkpoint(texts.mapInArrow(explode_keys, schema))
    # Checkpoint first so that Spark can split the join below when a very common line skews it.
    recurring_keys = checkpoint(
        line_keys.groupBy("key")
        .agg(count("*").alias("documents"), F.min("doc_id").alias("owner"))
        .filter(col("documents") >= min_documents)
    )
    return (
        line_keys.join(recurring_keys, "key")
        .filter(col("doc_id") != col("owner"))
        .groupBy("doc_id")
        .agg(flatten(collect_list("at_list")).alias("dropped"))
    )
