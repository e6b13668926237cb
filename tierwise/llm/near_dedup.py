"""Detect near-duplicates using ProbMinHash over frequency-weighted word shingles.

1. Compute a signature per document. Documents with identical shingles share one representative.
2. Split signatures into LSH bands. Documents that share a band, and whose full signatures are close
   enough for them to be similar, are connected into candidate components.
3. Compute exact text similarity within each candidate component. Documents that are similar,
   directly or transitively, form a duplicate class.

Boilerplate shared by many distinct documents fills a bucket with non-duplicates. Instead of being
compared pairwise, the members of such a bucket are regrouped by their rarest shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    first,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tierwise.llm import probminhash
from tierwise.llm.arrays import offsets_to_row_indices, row_sums, split_record_batches
from tierwise.llm.components import connected_components
from tierwise.llm.corpus import (
    materialize_lookup,
    get_document_texts,
    exclude_documents,
)
from tierwise.llm.linking import CELL_LOAD, MatchFn, find_spanning_edges
from tierwise.llm.words import Bags, Words, shingle_hashes
from tierwise.session import checkpoint

# Maximum fraction of pairs at the threshold that a band configuration may miss.
_MAX_FALSE_NEGATIVE_RATE = 0.01
# Standard deviations by which signatures may underestimate similarity and still pass the prefilter.
_PREFILTER_MARGIN = 4.5
# Lets a pair exactly at the threshold pass despite floating-point rounding.
_FLOAT_TOLERANCE = 1e-9
# Bytes of text per additional unit of cell load.
_BYTES_PER_LOAD = 8192


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair of similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``. By
    default that is 6 in 100,000 at the threshold, and 3 in 10 million at 0.85. A lower threshold
    needs more or shorter bands; configurations that miss too many pairs raise ``ValueError``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive."
            )
        false_negative_rate = (1 - self.threshold**self.band_rows) ** self.bands
        if false_negative_rate > _MAX_FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"These bands miss {false_negative_rate:.1%} of the pairs at the threshold; "
                "use more or shorter ones."
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, texts: pa.Array) -> Bags:
        """Return each text's weighted shingles. A text with no words is hashed as one shingle."""
        words = Words.of(texts)
        hashes, offsets = shingle_hashes(
            words.hashes(), words.bounds, self.shingle_words
        )
        for row in np.flatnonzero(np.diff(words.bounds) == 0):
            hashes[offsets[row]] = xxh3_64_intdigest(texts[row].as_py().encode())
        return Bags.of(hashes, offsets)

    def screen(self, signatures: pa.Array) -> MatchFn:
        """Build a prefilter that checks whether signatures agree in enough registers to match."""
        matrix = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.registers
        )
        expected_matches = self.registers * self.threshold
        min_matches = expected_matches - _PREFILTER_MARGIN * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda member, candidates: (matrix[candidates] == matrix[member]).sum(
                axis=1
            )
            >= min_matches
        )

    def verify(self, texts: pa.Array) -> MatchFn:
        """Build a matcher that checks whether exact text similarity reaches the threshold."""
        bags = self.shingles(texts)
        min_similarity = self.threshold - _FLOAT_TOLERANCE
        may_match = probminhash.similarity_upper_bounds(bags) >= min_similarity

        def match_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
            is_match = may_match[member, candidates]
            for index in np.flatnonzero(is_match):
                is_match[index] = (
                    probminhash.probability_jaccard_similarity(
                        bags, member, candidates[index]
                    )
                    >= min_similarity
                )
            return is_match

        return match_candidates


def near_duplicates(
    docs: DataFrame, likeness: Likeness = Likeness(), cell_load: int = CELL_LOAD
) -> DataFrame:
    """Cluster documents into classes of near-duplicates.

    Returns one row per document with ``doc_id``, ``class_id`` (the smallest id in its class) and
    ``kept``.

    A text with fewer words than a shingle matches only texts with the same words. A text with no
    words matches only exact duplicates, and null is treated as empty. Rows with a null id are
    skipped, and duplicate ids count once. ``cell_load`` bounds task memory and does not affect the
    result.
    """
    texts = get_document_texts(docs)
    signatures = checkpoint(_compute_document_signatures(texts, likeness))
    representatives = checkpoint(
        signatures.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), first("signature").alias("payload")
        )
    )
    bucket_members = _find_candidate_buckets(representatives, likeness)
    regroup = partial(_group_by_rare_shingles, texts, likeness)
    candidate_edges = find_spanning_edges(
        bucket_members, representatives, likeness.screen, cell_load, regroup
    )
    candidate_components = connected_components(candidate_edges).join(
        bucket_members.select("doc_id", "centrality").distinct(), "doc_id"
    )
    candidates = checkpoint(
        texts.join(materialize_lookup(candidate_components), "doc_id").select(
            col("component").alias("group"),
            "doc_id",
            "centrality",
            (1 + octet_length("text") / _BYTES_PER_LOAD).alias("load"),
            col("text").alias("payload"),
        )
    )
    members = candidates.drop("payload")
    payloads = candidates.select("doc_id", "payload")
    verified_edges = find_spanning_edges(
        members, payloads, likeness.verify, cell_load, regroup
    )
    classes = representatives.join(
        connected_components(verified_edges), "doc_id", "left"
    ).select("fingerprint", coalesce("component", "doc_id").alias("class_id"))
    return signatures.join(classes, "fingerprint").select(
        "doc_id", "class_id", (col("doc_id") == col("class_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate class, with all its columns."""
    return exclude_documents(docs, near_duplicates(docs, likeness).filter(~col("kept")))


def _compute_document_signatures(texts: DataFrame, likeness: Likeness) -> DataFrame:
    """Compute each document's signature and a 128-bit fingerprint of its weighted shingles."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            bags = likeness.shingles(batch["text"])
            signatures = probminhash.compute_signatures(bags, likeness.registers)
            rows = range(len(bags))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": [
                        xxh3_128_digest(b"".join(bags.row(row))) for row in rows
                    ],
                    "signature": [signatures[row].tobytes() for row in rows],
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures, "doc_id long, fingerprint binary, signature binary"
    )


def _find_candidate_buckets(signatures: DataFrame, likeness: Likeness) -> DataFrame:
    """Return the members of every LSH bucket that contains more than one document.

    A document's centrality is the total size of these buckets, because the source of many
    near-duplicates shares nearly all its bands with them.
    """
    band_rows = likeness.band_rows
    band_keys = [
        xxhash64(lit(band), substring("payload", band * band_rows + 1, band_rows))
        for band in range(likeness.bands)
    ]
    bucket_members = signatures.select(
        "doc_id", explode(array(*band_keys)).alias("group")
    )
    # Checkpoint first so that Spark can split the join below when a very large bucket skews it.
    shared_buckets = checkpoint(
        bucket_members.groupBy("group").count().filter("count > 1")
    )
    buckets_by_doc = checkpoint(
        bucket_members.join(shared_buckets.hint("shuffle_hash"), "group")
        .groupBy("doc_id")
        .agg(F.sum("count").alias("centrality"), collect_set("group").alias("groups"))
    )
    return buckets_by_doc.select(
        explode("groups").alias("group"), "doc_id", "centrality", lit(1.0).alias("load")
    )


def _group_by_rare_shingles(
    texts: DataFrame, likeness: Likeness, members: DataFrame
) -> DataFrame:
    """Regroup documents by their rarest shingles (prefix filtering), keeping similar pairs together.

    Consider the rarest shingle that two documents share. The fraction of each document's weight
    that is shared cannot exceed its weight on that shingle and all more frequent ones, and these
    two fractions give an upper bound on the similarity. Documents are linked on a shingle only if
    the bound reaches the threshold, which never happens for boilerplate in otherwise different
    texts. Documents with no links are omitted.

    Centrality is recomputed as the number of incoming links. Among texts that each extend the same
    template, the most central is the one that adds least, and its whole group is similar to it.
    """
    min_similarity = likeness.threshold - _FLOAT_TOLERANCE

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            bags = likeness.shingles(batch["text"])
            row_indices = offsets_to_row_indices(bags.bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "shingle": bags.elements.view(np.int64),
                    "share": bags.counts
                    / row_sums(bags.counts, bags.bounds)[row_indices],
                }
            )

    members = materialize_lookup(members)
    member_texts = checkpoint(texts.join(members, "doc_id", "semi"))
    shingles = member_texts.mapInArrow(
        explode_shingles, "doc_id long, shingle long, share double"
    )
    shared_shingles = checkpoint(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    rare_shingles = checkpoint(
        shingles.join(shared_shingles, "shingle")
        .select(
            "doc_id", "shingle", F.sum("share").over(frequency_window).alias("share")
        )
        .filter(col("share") >= min_similarity)
    )
    max_shares = checkpoint(
        rare_shingles.groupBy("shingle").agg(
            F.max(struct("share", "doc_id")).alias("best")
        )
    )
    upper_bound = 1 / (1 / col("share") + 1 / col("best.share") - 1)
    edges = checkpoint(
        rare_shingles.join(max_shares, "shingle")
        .filter(upper_bound >= min_similarity)
        .select("doc_id", col("best.doc_id").alias("linked_id"))
        .distinct()
    )
    in_degrees = edges.groupBy("linked_id").count().toDF("doc_id", "centrality")
    groups = (
        connected_components(edges)
        .join(in_degrees, "doc_id", "left")
        .fillna(0, "centrality")
    )
    return checkpoint(
        groups.withColumnRenamed("component", "group").join(
            members.drop("centrality"), "doc_id"
        )
    )
