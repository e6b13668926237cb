"""Assign documents to shards of nearly equal byte size using Karmarkar-Karp differencing.

Identical texts form a group that is never split, so duplicates cannot leak across shards.
"""

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from tierwise.llm.corpus import get_document_texts
from tierwise.session import checkpoint, get_shuffle_partitions

NUM_SHARDS = 24
# Per-document overhead for the length prefix.
HEADER_BYTES = 8
# Target number of groups per pool. Each pool is balanced by a single task.
POOL_GROUPS = 32_768
# A group is heavy if fewer than this many groups of its size would fill a pool's share of a shard.
_LIGHT_PER_SHARD = 8


def partition_karmarkar_karp(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return the shard index of each item, given the shards' existing ``loads``.

    Each item starts as its own partial partition, and the loads form one more. The two partial
    partitions with the largest spread are merged, pairing the largest subset of one with the
    smallest of the other, until one is left. A partition lists only its non-empty subsets, largest
    first, as (sum, lowest member) pairs; members below ``len(loads)`` represent the shards.
    """
    shards = len(loads)
    parents = list(range(shards + len(sizes)))

    def to_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == shards else 0) - subsets[0][
            0
        ], subsets

    heap = [
        to_heap_entry([(size, member)]) for member, size in enumerate(sizes, shards)
    ]
    heap.append(to_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[1]
        right = heapq.heappop(heap)[1]
        subsets = left[: shards - len(right)] + right[: shards - len(left)]
        for (size, member), (right_size, right_member) in zip(
            left[shards - len(right) :], reversed(right)
        ):
            parents[max(member, right_member)] = min(member, right_member)
            subsets.append((size + right_size, min(member, right_member)))
        heapq.heappush(heap, to_heap_entry(subsets))
    for member in range(shards, len(parents)):
        parents[member] = parents[parents[member]]
    return parents[shards:]


def assign_shards(
    docs: DataFrame, shards: int = NUM_SHARDS, pool_groups: int = POOL_GROUPS
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``shard`` and zero-based ``slot`` in the shard.

    The size is the text's UTF-8 length plus ``HEADER_BYTES``. Null and empty texts form one group.
    A group larger than the average shard gets a dedicated shard, and the other groups are spread
    evenly over the rest. Rows with a null id are skipped, and duplicate ids count once.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    doc_sizes = checkpoint(
        get_document_texts(docs).select(
            "doc_id",
            unhex(sha2("text", 256)).alias("group"),
            (octet_length("text").cast("long") + HEADER_BYTES).alias("size"),
        )
    )
    groups = checkpoint(doc_sizes.groupBy("group").agg(F.sum("size").alias("bytes")))
    group_shards = _balance_shards(
        groups, shards, max(pool_groups, 4 * _LIGHT_PER_SHARD * shards)
    )
    doc_shards = checkpoint(
        doc_sizes.join(group_shards, "group").select("doc_id", "size", "shard")
    )
    return _assign_slots(
        doc_shards, stripes=max(64, doc_shards.count() // (shards * 1_000_000))
    )


def write_shards(docs: DataFrame, path: str, shards: int = NUM_SHARDS) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` to a new Parquet directory, partitioned by shard."""
    slots = assign_shards(docs, shards).drop("size")
    sharded = get_document_texts(docs).join(slots.hint("shuffle_hash"), "doc_id")
    partitioned = sharded.repartitionByRange(
        get_shuffle_partitions(sharded), "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _balance_shards(groups: DataFrame, shards: int, pool_groups: int) -> DataFrame:
    """Assign a ``shard`` to each group, loading at most one pool of groups per task.

    The few groups too heavy to balance within a pool are assigned first, recursively. Each pool of
    the remaining groups then starts from its share of the resulting loads and compensates for it.
    """
    num_groups, total_bytes = groups.agg(count("*"), F.sum("bytes")).first()
    num_pools = max(1, -(-num_groups // pool_groups))
    heavy_assignments, loads = None, [0] * shards
    if num_pools > 1:
        is_heavy = col("bytes") > total_bytes / (num_pools * shards * _LIGHT_PER_SHARD)
        heavy_assignments = _balance_shards(
            groups.filter(is_heavy), shards, pool_groups
        )
        groups = groups.filter(~is_heavy)
        for shard, load in heavy_assignments.groupBy("shard").sum("bytes").collect():
            loads[shard] = load

    def balance_pool(pool: pa.Table) -> pa.Table:
        pool = pool.drop_columns("pool").sort_by("group")
        sizes = pool["bytes"].to_pylist()
        share = sum(sizes) / (total_bytes - sum(loads))
        shard_ids = partition_karmarkar_karp(sizes, [load * share for load in loads])
        return pool.append_column("shard", pa.array(shard_ids, pa.int32()))

    assignments = checkpoint(
        groups.withColumn("pool", pmod(xxhash64("group"), lit(num_pools)).cast("int"))
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(balance_pool, "group binary, bytes long, shard int")
    )
    return (
        assignments
        if heavy_assignments is None
        else assignments.union(heavy_assignments)
    )


def _assign_slots(docs: DataFrame, stripes: int) -> DataFrame:
    """Number each shard's documents by hash bucket (stripe), so no task sorts a whole shard."""
    docs = docs.withColumn("stripe", pmod(xxhash64("doc_id"), lit(stripes)))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stripe"))
    counts = docs.groupBy("shard", "stripe").count()
    offsets = counts.select(
        "shard", "stripe", (running_count - col("count")).alias("first_slot")
    )
    row_index = (
        row_number().over(Window.partitionBy("shard", "stripe").orderBy("doc_id")) - 1
    )
    return docs.join(offsets, ["shard", "stripe"]).select(
        "doc_id", "size", "shard", (col("first_slot") + row_index).alias("slot")
    )
