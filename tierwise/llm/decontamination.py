"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is partitioned by document: each *segment* holds the postings for a few megabytes of text.
This lets it be built and searched without a shuffle, and keeps posting lists short even for the
most frequent terms. Words are compared as strings, never by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    octet_length,
    sort_array,
    when,
)

from tierwise.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    split_record_batches,
)
from tierwise.llm.corpus import text_or_empty, get_document_texts, exclude_documents
from tierwise.llm.words import Words
from tierwise.session import checkpoint, scratch_folder

WINDOW_WORDS = 10
SEGMENT_BYTES = 4 << 20
# Benchmark text is processed in blocks of this size to bound the size of each broadcast.
BLOCK_BYTES = 8 << 20
# Number of candidate positions a task checks per batch.
_CANDIDATE_BATCH_SIZE = 1 << 18

_INDEX_SCHEMA = (
    "doc_ids array<long>, doc_words array<long>, "
    "terms array<string>, term_counts array<int>, positions binary"
)
_MATCHES_SCHEMA = "doc_id long, item_id string, start long, end long, exact boolean"
# Each segment is one large row, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write an inverted index of ``docs`` to a new Parquet directory and return the stored index.

    Word positions are consecutive across the documents of a segment. ``positions`` stores them as
    little-endian 32-bit integers, grouped by term and ascending within each term. Null texts are
    treated as empty, rows with a null id are skipped, and duplicate ids are indexed once.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches, segment_bytes):
            words = Words.of(batch["text"])
            encoded = words.spelled().dictionary_encode()
            term_ids = encoded.indices.to_numpy().astype(np.int64)
            postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
            arrays = {
                "doc_ids": batch["doc_id"],
                "doc_words": np.diff(words.bounds),
                "terms": encoded.dictionary,
                "term_counts": np.bincount(term_ids).astype(np.int32),
            }
            row = {
                key: pa.ListArray.from_arrays([0, len(arr)], arr)
                for key, arr in arrays.items()
            }
            yield pa.record_batch(
                row | {"positions": [postings.astype("<u4").tobytes()]}
            )

    get_document_texts(docs).mapInArrow(build_segments, _INDEX_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)
    return docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(path)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return benchmark window matches as ``doc_id``, ``item_id``, ``start``, ``end`` and ``exact``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. An
    exact match is a phrase match. A near match has the same words in order, with up to ``slop``
    other words in between. Spans are zero-based word offsets into the document, with an exclusive
    end. Overlapping matches of the same item may be merged into one span.

    Item ids are returned as strings. Rows that share an id belong to the same item, items with a
    null id are still searched for, and items with no words never match.
    """
    spark = index.sparkSession
    match_dfs = [spark.createDataFrame([], _MATCHES_SCHEMA).limit(0)]
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        windows_bc = spark.sparkContext.broadcast(_Windows.of(items, window))

        def search_segments(
            batches: Iterator[pa.RecordBatch], windows_bc=windows_bc
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from _IndexSegment(batch, row).search(windows_bc.value, slop)

        match_dfs.append(checkpoint(index.mapInArrow(search_segments, _MATCHES_SCHEMA)))
        windows_bc.unpersist()
    return reduce(DataFrame.union, match_dfs)


def compute_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids`` and ``near_item_ids`` for each indexed document.

    ``n_hit`` is the number of words covered by exact matches. ``item_ids`` lists their non-null
    item ids in lexicographic order, and ``near_item_ids`` lists the items with only near matches.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_exact = col("exact")
    item_id = col("item_id")
    prev_end = F.max(when(is_exact, col("end"))).over(preceding_rows)
    new_hits = when(
        is_exact, greatest(col("end") - greatest("start", prev_end), lit(0))
    )
    hits = (
        matches.withColumn("fresh", new_hits)
        .groupBy("doc_id")
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(collect_set(when(is_exact, item_id))).alias("exactly"),
            sort_array(collect_set(item_id)).alias("at_all"),
        )
    )
    word_counts = index.select(inline(arrays_zip("doc_ids", "doc_words"))).toDF(
        "doc_id", "n_words"
    )
    empty_array = array().cast("array<string>")
    return word_counts.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("exactly", empty_array).alias("item_ids"),
        coalesce(array_except("at_all", "exactly"), empty_array).alias("near_item_ids"),
    )


def check_corpus_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Run :func:`compute_contamination` for ``docs`` using a temporary index."""
    with scratch_folder(docs.sparkSession, "postings") as temp_dir:
        index = write_index(docs, temp_dir)
        return checkpoint(
            compute_contamination(index, find_matches(index, benchmark, window, slop))
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark window, preserving all columns."""
    return exclude_documents(
        docs, check_corpus_contamination(docs, benchmark, window).filter("n_hit > 0")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield blocks of (id, text) pairs, each holding at most ``max_bytes`` or a single item."""
    text = text_or_empty()
    items = benchmark.select(
        col("item_id").cast("string"), text, octet_length(text) + 1
    )
    block, buffered_bytes = [], 0
    for item_id, item_text, item_bytes in items.toLocalIterator():
        if block and buffered_bytes + item_bytes > max_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append((item_id, item_text))
        buffered_bytes += item_bytes
    if block:
        yield block


@dataclass(frozen=True)
class _Windows:
    """A dictionary-encoded block of benchmark items, with each window's item, offset and length.

    Windows are deduplicated within each item. Otherwise the number of matches between a repetitive
    item and a repetitive document would grow with the product of their lengths.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    item: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, str]], window_size: int) -> "_Windows":
        item_ids, texts = (pa.array(column, pa.string()) for column in zip(*items))
        words = Words.of(texts)
        encoded = words.spelled().dictionary_encode()
        word_counts = np.diff(words.bounds)
        window_counts = np.maximum(word_counts - window_size + 1, word_counts > 0)
        item_idx = np.repeat(np.arange(len(items)), window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        lengths = np.minimum(word_counts, window_size)[item_idx]
        codes = encoded.indices.to_numpy()
        dedup_keys = item_ids.dictionary_encode(
            null_encoding="encode"
        ).indices.to_numpy()[item_idx]
        for offset in range(window_size):
            word_codes = np.where(
                offset < lengths, codes.take(starts + offset, mode="clip") + 1, 0
            )
            dedup_keys = np.unique_inverse(
                dedup_keys.astype(np.int64) << 32 | word_codes
            ).inverse_indices
        unique_idx = np.sort(np.unique(dedup_keys, return_index=True)[1])
        return cls(
            item_ids,
            encoded.dictionary,
            codes,
            item_idx[unique_idx],
            starts[unique_idx],
            lengths[unique_idx],
        )


class _IndexSegment:
    """A single index row, decoded for searching."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.doc_ids = batch["doc_ids"][row].values
        self.terms = batch["terms"][row].values
        self.doc_bounds = lengths_to_offsets(batch["doc_words"][row].values.to_numpy())
        self.counts = batch["term_counts"][row].values.to_numpy()
        self.heads = lengths_to_offsets(self.counts)
        self.positions = np.frombuffer(batch["positions"][row].as_py(), "<u4").astype(
            np.int64
        )
        term_ids = np.repeat(np.arange(len(self.counts)), self.counts)
        self.postings = np.append(
            term_ids << 32 | self.positions, np.iinfo(np.int64).max
        )

    def search(self, windows: _Windows, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield the matches of all ``windows`` in this segment."""
        term_ids = (
            pc.index_in(windows.vocabulary, self.terms)
            .fill_null(-1)
            .to_numpy()[windows.codes]
        )
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        has_all_terms = (
            missing_cumsum[windows.first + windows.length]
            == missing_cumsum[windows.first]
        )
        for length in np.unique(windows.length[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (windows.length == length))
            for chunk in chunk_by_size(
                windows.length[candidates], _CANDIDATE_BATCH_SIZE
            ):
                window_idx = candidates[chunk]
                phrases = term_ids[
                    windows.first[window_idx, None] + np.arange(length)
                ].astype(np.int64)
                for phrase_idx, start in self._intersect(phrases, slop):
                    phrase_idx, start, end = self._in_order(
                        phrases, phrase_idx, start, slop
                    )
                    for is_exact in (True, False):
                        mask = (end - start == length) == is_exact
                        if mask.any():
                            item_idx = windows.item[window_idx[phrase_idx[mask]]]
                            yield self._spans(
                                windows.item_ids,
                                item_idx,
                                start[mask],
                                end[mask],
                                is_exact,
                            )

    def _next(self, term_ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``position``, or a value past the end if none."""
        posting_idx = np.searchsorted(
            self.postings, (term_ids << 32) + np.maximum(position, 0)
        )
        return self.postings[posting_idx] - (term_ids << 32)

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Intersect postings within ``slop``, rarest term first; yield phrase indices and starts."""
        offsets = np.argsort(self.counts[phrases], axis=1, kind="stable")
        terms_by_freq = np.take_along_axis(phrases, offsets, axis=1)
        posting_counts = self.counts[terms_by_freq[:, 0]]
        for chunk in chunk_by_size(posting_counts, _CANDIDATE_BATCH_SIZE):
            phrase_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), posting_counts[chunk]
            )
            rarest_positions = self.positions[
                concat_ranges(
                    self.heads[terms_by_freq[chunk, 0]], posting_counts[chunk]
                )
            ]
            start = rarest_positions - offsets[phrase_idx, 0]
            for rank in range(1, phrases.shape[1]):
                expected_pos = start + offsets[phrase_idx, rank]
                matched = (
                    self._next(terms_by_freq[phrase_idx, rank], expected_pos - slop)
                    <= expected_pos + slop
                )
                phrase_idx = phrase_idx[matched]
                start = start[matched]
            yield phrase_idx, start

    def _in_order(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the shortest in-order match from each start and the ``slop`` positions before it.

        Matches that cross a document boundary are discarded.
        """
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        end = start
        for offset in range(phrases.shape[1]):
            next_pos = self._next(phrases[phrase_idx, offset], end)
            matched = next_pos <= start + offset + (slop if offset else 0)
            phrase_idx = phrase_idx[matched]
            start = start[matched]
            end = next_pos[matched] + 1
        within_doc = (
            end <= self.doc_bounds[np.searchsorted(self.doc_bounds, start, "right")]
        )
        return phrase_idx[within_doc], start[within_doc], end[within_doc]

    def _spans(
        self,
        item_ids: pa.Array,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        is_exact: bool,
    ) -> pa.RecordBatch:
        """Merge each item's overlapping matches and convert them to document-relative spans."""
        order = np.lexsort((start, item_idx))
        item_idx = item_idx[order]
        start = start[order]
        end = end[order]
        max_end = np.maximum.accumulate(item_idx << 32 | end)
        first_idx = np.flatnonzero(
            np.append(True, (item_idx << 32 | start)[1:] >= max_end[:-1])
        )
        doc_idx = np.searchsorted(self.doc_bounds, start[first_idx], "right") - 1
        return pa.record_batch(
            {
                "doc_id": self.doc_ids.take(doc_idx),
                "item_id": item_ids.take(item_idx[first_idx]),
                "start": start[first_idx] - self.doc_bounds[doc_idx],
                "end": np.maximum.reduceat(end, first_idx) - self.doc_bounds[doc_idx],
                "exact": np.full(len(first_idx), is_exact),
            }
        )
