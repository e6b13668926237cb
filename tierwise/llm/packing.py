"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer than
the context window are split. Pieces are placed, longest first, in the open window with the least
remaining capacity that fits them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tierwise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    split_record_batches,
)
from tierwise.llm.corpus import get_document_texts
from tierwise.llm.tokens import ENCODE_BYTES, TOKEN_ID, broadcast_encoder
from tierwise.session import checkpoint

CONTEXT_LENGTH = 1024
# Number of pieces packed together by one task. Larger pools barely reduce padding further.
POOL_PIECES = 32_768


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity in a segment tree.

    Each node stores the maximum capacity in its subtree, so lookup and insertion both take time
    logarithmic in the window length, regardless of how many windows are open.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        """Index a window by its remaining capacity."""
        self._by_room[capacity].append(window_id)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length``; return its id and capacity, or None if none fits."""
        tree, node = self._most_room, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._by_room[capacity].pop()
        if not self._by_room[capacity]:
            self._set_leaf(capacity, 0)
        return window_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def pack_best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Pack pieces by best fit in the given order, and return their window ids and offsets."""
    open_windows, num_windows = OpenWindows(window), 0
    window_ids, offsets = [], []
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"A piece of {length} tokens does not suit a window of {window}."
            )
        window_id, capacity = open_windows.take_tightest(length) or (
            num_windows,
            window,
        )
        num_windows += window_id == num_windows
        if capacity > length:
            open_windows.add(window_id, capacity - length)
        window_ids.append(window_id)
        offsets.append(window - capacity)
    return window_ids, offsets


def tokenize_and_split(
    docs: DataFrame,
    window: int = CONTEXT_LENGTH,
    vocabulary: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full windows and a remainder.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields only ``eos_id``. Rows with
    a null id are skipped, and duplicate ids count once.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches, ENCODE_BYTES):
            token_ids, offsets = encoder.value.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // window)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(0, piece_counts) * window
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(
                        np.insert(token_ids, offsets[1:], eos_id),
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return get_document_texts(docs).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    A piece is keyed by ``doc_id`` and ``start``, and has a ``length``. Only these columns are
    hash-partitioned into pools of about ``pool_pieces``, each packed by one task; the other columns
    are joined back. Ties in length are broken by ``doc_id`` and ``start``, so the result does not
    depend on the input partitioning. Sequence ids are unique but not consecutive.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    key_columns = ["doc_id", "start"]
    num_pools = max(1, -(-pieces.count() // pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), *((name, "ascending") for name in key_columns)]
        )
        window_ids, offsets = pack_best_fit(pool["length"].to_pylist(), window)
        sequence_ids = (
            np.array(window_ids, np.int64) * num_pools + pool["pool"][0].as_py()
        )
        assigned = pool.select(key_columns).append_column("sequence_id", [sequence_ids])
        return assigned.append_column("offset", [offsets])

    pool_id = pmod(xxhash64(*key_columns), lit(num_pools)).cast("int")
    assignments = (
        pieces.select(
            *(col(name).cast("long") for name in key_columns),
            "length",
            pool_id.alias("pool"),
        )
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(
            pack_pool, "doc_id long, start long, sequence_id long, offset long"
        )
    )
    return pieces.join(assignments.hint("shuffle_hash"), key_columns)


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with padded ``input_ids`` and per-piece ``doc_ids`` and ``lengths``.

    The lengths give a trainer the attention boundaries and the start of the padding.
    """

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_bytes, byte_offsets = flatten_bytes(batch["ids"])
            row_offsets = np.arange(len(batch) + 1) * window
            padded = np.full(row_offsets[-1], pad_id, np.int32)
            padded[
                concat_ranges(
                    row_offsets[:-1], np.diff(byte_offsets) // TOKEN_ID.itemsize
                )
            ] = token_bytes.view(TOKEN_ID)
            input_ids = pa.ListArray.from_arrays(row_offsets.astype(np.int32), padded)
            yield batch.drop_columns("ids").append_column("input_ids", input_ids)

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    ).mapInArrow(
        pad_sequences,
        "sequence_id long, doc_ids array<long>, lengths array<long>, input_ids array<int>",
    )
