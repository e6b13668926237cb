"""Tests that packing and sharding are lossless and meet their utilisation and balance guarantees."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, stored, token_ids
from tierwise.llm import jobs
from tierwise.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tierwise.llm.sharding import assign_shards, partition_karmarkar_karp, write_shards


@given(st.lists(st.integers(1, 16)), st.integers(16, 33))
def test_best_fit_assigns_each_piece_to_tightest_window(lengths, window):
    remaining_capacity = []
    for length, window_index, offset in zip(lengths, *pack_best_fit(lengths, window)):
        candidates = [capacity for capacity in remaining_capacity if capacity >= length]
        if not candidates:
            remaining_capacity.append(window)
        assert (
            remaining_capacity[window_index]
            == window - offset
            == min(candidates, default=window)
        )
        remaining_capacity[window_index] -= length


def test_rejects_piece_longer_than_window():
    with pytest.raises(ValueError, match="does not suit"):
        pack_best_fit([9], 8)


def test_sample_corpus_is_packed_losslessly_with_high_utilisation(spark, medium_dir):
    texts = stored(medium_dir, "documents", "doc_id")
    expected = []
    for doc_id, ids in (
        (doc_id, [*token_ids(text), 0]) for doc_id, text in texts.items()
    ):
        for start in range(0, len(ids), 1024):
            piece = np.array(ids[start : start + 1024], "<u4")
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    pieces = collect_sorted_rows(jobs.packed_pieces(spark, medium_dir))
    assert [piece[:5] for piece in pieces] == sorted(expected)
    sequence_lengths = Counter()
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 1024
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_documents_round_trip_when_packed_in_multiple_pools():
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        " a" * 15,
        " a" * 16,
        *(generate_text(n, n % 17) for n in range(100)),
    ]

    def pack(docs):
        return pack_pieces(
            tokenize_and_split(docs, window=16), window=16, pool_pieces=40
        )

    packed_df = pack(corpus(texts))
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(corpus(texts).repartition(5))
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 16, -1).collect()
    }
    restored = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        piece_tokens = sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
        restored[piece.doc_id] += piece_tokens
    assert restored == {
        doc_id: [*token_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert all(
        row.input_ids.count(-1) == 16 - sum(row.lengths) for row in sequences.values()
    )


def compute_shard_loads(sizes, assignments, initial_loads):
    loads = list(initial_loads)
    for size, shard in zip(sizes, assignments, strict=True):
        loads[shard] += size
    return loads


@pytest.mark.parametrize("shards", [1, 2, 3, 7])
def test_karmarkar_karp_matches_reference(shards):
    rng = random.Random(shards)
    for count in range(1, 40):
        sizes = [rng.randrange(10**9) for _ in range(count)]
        partitions = [[size] + [0] * (shards - 1) for size in sizes]
        while len(partitions) > 1:
            partitions.sort(key=lambda sums: max(sums) - min(sums))
            ascending, descending = sorted(partitions.pop()), sorted(
                partitions.pop(), reverse=True
            )
            partitions.append([a + b for a, b in zip(ascending, descending)])
        initial_loads = [0] * shards
        assert sorted(
            compute_shard_loads(
                sizes, partition_karmarkar_karp(sizes, initial_loads), initial_loads
            )
        ) == sorted(partitions[0])


def test_karmarkar_karp_accounts_for_initial_loads():
    sizes, initial_loads = [5, 4, 3], [0, 20, 2]
    assert compute_shard_loads(
        sizes, partition_karmarkar_karp(sizes, initial_loads), initial_loads
    ) == [0 + 5 + 3, 20, 2 + 4]


def validate_and_get_shard_loads(assignments, texts):
    """Validate sizes, slots and co-location of duplicates, then return sorted shard sizes in bytes."""
    slots = defaultdict(list)
    loads = Counter()
    shards_by_text = defaultdict(set)
    for row in assignments:
        assert row.size == len((texts[row.doc_id] or "").encode()) + 8
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size
        shards_by_text[texts[row.doc_id] or ""].add(row.shard)
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(loads[shard] for shard in range(len(loads)))


def test_sample_corpus_is_sharded_evenly(spark, large_dir):
    texts = stored(large_dir, "documents", "doc_id")
    assignments = jobs.shard_assignments(spark, large_dir).collect()
    loads = validate_and_get_shard_loads(assignments, texts)
    assert len(loads) == 24
    assert loads[-1] - loads[0] < 100
    assert all(
        row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in assignments
    )


def test_multiple_pools_balance_skewed_groups_and_isolate_oversized_group():
    short_texts = [generate_text(n, 1 + n % 40) for n in range(2000)]
    texts = [
        *short_texts,
        *["huge " * 40] * 1000,
        "x" * 50_000,
        "y" * 30_000,
        *EDGE_CASE_TEXTS[:-1],
    ]
    assignments = assign_shards(corpus(texts), shards=5, pool_groups=200).collect()
    *other_loads, max_load = validate_and_get_shard_loads(
        assignments, dict(enumerate(texts))
    )
    assert max_load == 208_000
    assert other_loads[-1] - other_loads[0] < 0.002 * other_loads[0]


def test_written_shards_contain_all_documents(spark, tmp_path):
    texts = [generate_text(n, n) for n in range(30)]
    write_shards(corpus(texts), f"{tmp_path}/shards", shards=3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(written_df, "doc_id", "text") == list(enumerate(texts))
    assert collect_sorted_rows(written_df.select("shard").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_token_ids_are_not_passed_to_packing_udf():
    packed_df = pack_pieces(tokenize_and_split(corpus(["a b", "c"])))
    plan = packed_df._jdf.queryExecution().executedPlan().toString().splitlines()
    (udf_node,) = (line for line in plan if "FlatMapGroupsInArrow" in line)
    assert "length#" in udf_node and "ids#" not in udf_node
