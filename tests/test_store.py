"""Tests for TableStore reads, writes and atomic commits."""

import re

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df, collect_sorted_rows
from tierwise import TableStore
from tierwise.sources import store as store_module
from tierwise.sources.store import ConcurrentWriteError, Table, UnknownTableError

TABLE_SCHEMA = "name string, value bigint"
KEYED_TABLE = Table("keyed", TABLE_SCHEMA, key=("name",))
BUCKETED_TABLE = Table("bucketed", TABLE_SCHEMA, key=("name",), bucket_by=("name",))
UNKEYED_TABLE = Table("plain", TABLE_SCHEMA, partition_by="value")


def upsert(store, *rows):
    with store.commit() as commit:
        commit.upsert(KEYED_TABLE, make_df(TABLE_SCHEMA, list(rows)))


def test_declared_table_reads_empty_and_unknown_table_raises(store):
    assert store.read(KEYED_TABLE).dtypes == [("name", "string"), ("value", "bigint")]
    assert store.read(KEYED_TABLE).isEmpty()
    with pytest.raises(UnknownTableError, match="No table other"):
        store.read("other")


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, store):
    upsert(store, ("a", 1), ("a", 2), ("b", 1))
    upsert(store, ("a", 3), ("c", 1))
    upsert(store, ("c", 2), ("c", 3))
    upsert(store)
    reopened_store = TableStore(spark, store.root)
    assert collect_sorted_rows(reopened_store.read("keyed")) == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
        ("c", 3),
    ]


def test_append_accumulates_rows_and_replace_overwrites_them(store):
    for rows in ([("a", 1)], [], [("a", 1), ("b", None)]):
        with store.commit() as commit:
            commit.append(UNKEYED_TABLE, make_df(TABLE_SCHEMA, rows))
    assert collect_sorted_rows(store.read(UNKEYED_TABLE)) == [
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]
    with store.commit() as commit:
        commit.replace(UNKEYED_TABLE, make_df(TABLE_SCHEMA, [("z", 9)]))
    assert collect_sorted_rows(store.read(UNKEYED_TABLE)) == [("z", 9)]


def test_interrupt_before_commit_rolls_back_tables_and_marks(store):
    upsert(store, ("a", 1))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.upsert(KEYED_TABLE, make_df(TABLE_SCHEMA, [("a", 2)]))
        commit.marks["done"] = True
        assert collect_sorted_rows(commit.read(KEYED_TABLE)) == [("a", 2)]
        assert collect_sorted_rows(store.read(KEYED_TABLE)) == [("a", 1)]
        raise KeyboardInterrupt
    upsert(store, ("b", 1))
    assert collect_sorted_rows(store.read(KEYED_TABLE)) == [("a", 1), ("b", 1)]
    assert store.snapshot().marks == {}


def test_upserts_are_compacted_without_breaking_existing_readers(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    upsert(store, ("a", 1), ("b", 1))
    snapshot_df = store.read(KEYED_TABLE)
    upsert(store, ("a", 2))
    upsert(store, ("c", 3))
    assert len(store.folders()["keyed"]) == 1
    assert collect_sorted_rows(store.read(KEYED_TABLE)) == [
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1)]


def test_concurrent_write_conflict_rolls_back_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.commit() as commit:
        commit.upsert(KEYED_TABLE, make_df(TABLE_SCHEMA, [("slow", 1)]))
        upsert(TableStore(spark, store.root), ("fast", 1))
    assert collect_sorted_rows(store.read(KEYED_TABLE)) == [("fast", 1)]


def test_rejects_append_to_keyed_table_and_upsert_to_unkeyed_table(store):
    with store.commit() as commit:
        with pytest.raises(ValueError, match="has a key"):
            commit.append(KEYED_TABLE, make_df(TABLE_SCHEMA, []))
        with pytest.raises(ValueError, match="has no key"):
            commit.upsert(UNKEYED_TABLE, make_df(TABLE_SCHEMA, []))


def numbered(spark, num_rows, value=0):
    return (
        spark.range(num_rows)
        .select(col("id").cast("string"), lit(value))
        .toDF("name", "value")
    )


def test_lookup_prunes_buckets_and_avoids_shuffling_the_table(spark, store):
    with store.commit() as commit:
        commit.replace(BUCKETED_TABLE, numbered(spark, 500))
        commit.upsert(BUCKETED_TABLE, numbered(spark, 100, value=1))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        with store.commit() as commit:
            single_key_df = commit.lookup(
                BUCKETED_TABLE, make_df("name bigint", [(42,), (42,)])
            )
            plan = single_key_df._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in plan[: plan.index("FileScan")]
            assert collect_sorted_rows(single_key_df) == [("42", 1)]
            relation = (
                single_key_df._jdf.queryExecution()
                .optimizedPlan()
                .collectLeaves()
                .head()
                .relation()
            )
            assert (
                len(
                    {
                        re.search(r"bucket=\d+", path)[0]
                        for path in relation.inputFiles()
                    }
                )
                == 1
            )
            all_keys_df = commit.lookup(BUCKETED_TABLE, numbered(spark, 600))
            assert collect_sorted_rows(all_keys_df) == sorted(
                (str(n), int(n < 100)) for n in range(500)
            )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not spark.catalog.listTables(pattern="tierwise_*")


def test_repeated_appends_are_compacted_without_rewriting_other_partitions(store):
    with store.commit() as commit:
        commit.append(UNKEYED_TABLE, make_df(TABLE_SCHEMA, [("untouched", 1)]))
    [untouched_dir] = store.folders()["plain"]
    for i in range(50):
        with store.commit() as commit:
            commit.append(UNKEYED_TABLE, make_df(TABLE_SCHEMA, [(str(i), 2)]))
        assert untouched_dir in store.folders()["plain"]
        assert len(store.folders()["plain"]) <= store_module.MAX_LAYERS + 1
    assert collect_sorted_rows(store.snapshot().read(UNKEYED_TABLE, [2])) == sorted(
        (str(n), 2) for n in range(50)
    )


def test_small_upserts_are_compacted_without_rewriting_base_layer(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 3)
    monkeypatch.setattr(store_module, "SMALL_BYTES", 0)
    with store.commit() as commit:
        commit.replace(BUCKETED_TABLE, numbered(spark, 50_000))
    base_dirs = set(store.folders()["bucketed"])
    for value in range(1, 7):
        with store.commit() as commit:
            commit.upsert(BUCKETED_TABLE, numbered(spark, 100 - value, value))
    assert base_dirs < set(store.folders()["bucketed"])
    assert len(store.folders()["bucketed"]) <= 3 * len(base_dirs)
    counts = dict(store.read(BUCKETED_TABLE).groupBy("value").count().collect())
    assert counts == {0: 49_901, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 94}


def test_store_supports_special_characters_in_path(spark, tmp_path):
    with TableStore(spark, tmp_path / "it's 100% é").commit() as commit:
        commit.upsert(BUCKETED_TABLE, numbered(spark, 3))
        assert commit.lookup(BUCKETED_TABLE).count() == 3
