"""Parquet table store with atomic multi-table commits.

Overwriting a Parquet directory in place exposes partial results to readers and loses the old data
if the job fails. Here every write goes to a new directory, a *layer*, and becomes visible only when
a small commit file references its partitions::

    <root>/<table>/layer=<id>/<partition>/part-*.parquet
    <root>/_commits/<number>.json

A failure before the commit leaves an orphaned directory that is never read. Files are immutable,
and a store supports one writer at a time. Partitioning and bucketing are native to Spark: an
incremental update reads only the affected partitions and joins bucketed tables without shuffling
them.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tierwise.files import SharedPath
from tierwise.session import get_shuffle_partitions, estimate_partitions

# Partitions with more layers than this are compacted to limit read amplification.
MAX_LAYERS = 16
# Directories up to this size are always eligible for compaction.
SMALL_BYTES = 32 << 20

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    If ``columns`` declares a DDL schema, the table reads as empty until it is first written.
    ``key`` lists the non-null columns that upserts match on. A table is either partitioned by the
    date or integer column ``partition_by``, or hash-bucketed by the columns ``bucket_by``. In a
    keyed table, these columns must be part of the key.
    """

    name: str
    columns: str | None = None
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()


class UnknownTableError(LookupError):
    """No table with the given name has been committed."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of the failed commit's writes are visible."""


class Snapshot:
    """A store's tables and job progress metadata as of one commit."""

    def __init__(self, spark: SparkSession, root: str, state: dict[str, Any]) -> None:
        self.spark = spark
        self.root = root
        self.state = state

    def __contains__(self, table: Table | str) -> bool:
        return _as_table(table).name in self.state["tables"]

    @property
    def marks(self) -> dict[str, Any]:
        """Small JSON metadata values committed with the tables, such as the last applied batch."""
        return self.state["marks"]

    def read(
        self, table: Table | str, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partition values.

        For a keyed table, return each key's rows from the latest layer that contains it.
        """
        table = _as_table(table)
        partition_dirs = self._stacks(table, partitions).values()
        base_dirs = [dirs[0] for dirs in partition_dirs]
        delta_dirs = [name for dirs in partition_dirs for name in dirs[1:]]
        if not delta_dirs or not (key := self.state["tables"][table.name]["key"]):
            return self._scan(table, base_dirs + delta_dirs).drop("layer")
        base_df = self._scan(table, base_dirs).drop("layer")
        delta_df = self._scan(table, delta_dirs)
        if table.bucket_by:
            delta_df = delta_df.repartition(self._buckets(table), *key)
        return _get_latest_records(delta_df, key).unionByName(
            base_df.join(delta_df.select(key), key, "anti")
        )

    def _stacks(
        self, table: Table, values: Iterable[object] | None = None
    ) -> dict[str, list[str]]:
        """Map the given partitions (all by default) to their directories, oldest first."""
        partition_dirs = (
            self.state["tables"][table.name]["partitions"] if table in self else {}
        )
        if values is None:
            return partition_dirs
        names = (_NULL_PARTITION if value is None else str(value) for value in values)
        return {name: partition_dirs[name] for name in names if name in partition_dirs}

    def _buckets(self, table: Table) -> int:
        return self.state["tables"][table.name]["buckets"]

    def _schema(self, table: Table) -> StructType:
        """Return the table schema with a trailing ``layer`` column for each row's source layer."""
        if table in self:
            schema = StructType.fromJson(self.state["tables"][table.name]["schema"])
        elif table.columns is not None:
            schema = StructType.fromDDL(table.columns)
        else:
            known_tables = ", ".join(self.state["tables"]) or "none"
            raise UnknownTableError(
                f"No table {table.name} in {self.root}; it has {known_tables}"
            )
        return schema.add("layer", "string").toNullable()

    def _scan(self, table: Table, dirs: list[str]) -> DataFrame:
        schema = self._schema(table)
        if not dirs:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*[f"{self.root}/{name}" for name in dirs]).select(
            schema.names
        )


class Commit(Snapshot):
    """A transaction whose writes are published atomically. Its reads see its own pending writes.

    Each write returns the written rows, read back from storage, so that downstream steps can reuse
    them without recomputation.
    """

    def __init__(
        self, snapshot: Snapshot, cleanup: ExitStack, own_layers: list[str]
    ) -> None:
        super().__init__(snapshot.spark, snapshot.root, copy.deepcopy(snapshot.state))
        self.state["version"] += 1
        self._cleanup = cleanup
        self._own_layers = own_layers
        self._new_buckets: int | None = None

    def size_for(self, rows: DataFrame, *tables: Table) -> int:
        """Set the bucket count for tables created in this commit from the size of ``rows``.

        Returns the bucket count of ``tables``. Data repartitioned to that count on the bucket
        columns is written without another shuffle. An existing table is rebucketed first if the
        input needs more than twice its current bucket count.
        """
        self._new_buckets = estimate_partitions(rows)
        existing_tables = [table for table in tables if table in self]
        if self._new_buckets > get_shuffle_partitions(rows):
            for table in existing_tables:
                if self._new_buckets > 2 * self._buckets(table):
                    self.replace(table, self.read(table))
        return max(map(self._buckets, existing_tables), default=self._new_buckets)

    def lookup(self, table: Table, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a bucketed table, optionally semi-joined to ``keys_df`` on the bucket columns.

        Only the buckets that ``keys_df`` hashes to are read. They are not shuffled, either here or
        by a later join or aggregation on those columns. The result is valid until the commit ends.
        """
        if table not in self:
            return self.read(table)
        metadata = self.state["tables"][table.name]
        join_cols = list(table.bucket_by)
        if keys_df is None:
            rows = self._scan_buckets(table, self._stacks(table))
        else:
            # Cast keys to the stored types so that they hash to the correct buckets.
            schema = self._schema(table)
            keys_df = keys_df.select(
                [col(name).cast(schema[name].dataType) for name in join_cols]
            )
            buckets = (
                keys_df.select(_bucket_id(join_cols, metadata["buckets"]))
                .distinct()
                .collect()
            )
            stored_df = self._scan_buckets(
                table, self._stacks(table, [row[0] for row in buckets])
            )
            distinct_keys_df = keys_df.distinct().repartition(
                metadata["buckets"], *join_cols
            )
            rows = stored_df.join(
                distinct_keys_df.hint("shuffle_hash"), join_cols, "semi"
            ).select(stored_df.columns)
        return _get_latest_records(rows, table.key) if table.key else rows.drop("layer")

    def replace(self, table: Table | str, rows: DataFrame) -> DataFrame:
        """Overwrite the table, using the bucket count from `size_for` or the session default."""
        table = _as_table(table)
        self.state["tables"].pop(table.name, None)
        return self._write(table, rows)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table without a key."""
        if table.key:
            raise ValueError(f"{table.name} has a key; upsert into it instead")
        written_df = self._write(table, rows)
        self.compact(table, beyond=MAX_LAYERS)
        return written_df

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, replacing all rows with matching keys. Other keys are not rewritten."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        written_df = self._write(table, rows)
        self.compact(table, beyond=MAX_LAYERS)
        return written_df

    def compact(self, table: Table, beyond: int = 1) -> None:
        """Merge the newest layers of each partition that has more than ``beyond`` layers.

        Merging stops at a large directory more than twice the size of all newer ones combined. Most
        of a table is therefore rewritten only as it grows, and cost scales with the increment size.
        """
        dirs_to_merge = []
        for dirs in self._stacks(table).values():
            if len(dirs) > beyond:
                sizes = [
                    SharedPath(self.spark, f"{self.root}/{name}").size()
                    for name in dirs
                ]
                merge_start = min(len(dirs), MAX_LAYERS) - 1
                while merge_start and sizes[merge_start - 1] <= max(
                    SMALL_BYTES, 2 * sum(sizes[merge_start:])
                ):
                    merge_start -= 1
                if len(dirs) - merge_start > 1:
                    dirs_to_merge += dirs[merge_start:]
                    del dirs[merge_start:]
        if dirs_to_merge:
            rows = self._scan(table, dirs_to_merge)
            rows = (
                _get_latest_records(rows, table.key)
                if table.key
                else rows.drop("layer")
            )
            self._write(table, rows.hint("rebalance"))

    def pin(self, **settings: object) -> None:
        """Record the settings that stored data depends on, and raise if they have changed."""
        for name, value in settings.items():
            stored_value = self.marks.setdefault(name, repr(value))
            if stored_value != repr(value):
                raise ValueError(
                    f"{self.root} was built with {name}={stored_value}, not {value!r}"
                )

    def hold(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` for reuse across writes until the commit ends."""
        self._cleanup.callback(rows.unpersist)
        return rows.persist()

    def _write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new layer and register it with the affected partitions."""
        if table.columns is not None:
            schema = StructType.fromDDL(table.columns)
            rows = rows.select(
                [col(field.name).cast(field.dataType) for field in schema]
            )
        buckets = self._new_buckets or get_shuffle_partitions(rows)
        metadata = self.state["tables"].setdefault(
            table.name, {"buckets": buckets, "partitions": {}}
        )
        metadata |= {"key": list(table.key), "schema": rows.schema.jsonValue()}
        sequence_id = f"{self.state['version']:010d}-{len(self._own_layers):010d}"
        layer = f"{table.name}/layer={sequence_id}-{uuid.uuid4().hex[:12]}"
        self._own_layers.append(layer)
        path = f"{self.root}/{layer}"
        if table.bucket_by:
            (
                rows.repartition(metadata["buckets"], *table.bucket_by)
                .withColumn("bucket", _bucket_id(table.bucket_by, metadata["buckets"]))
                .write.partitionBy("bucket")
                .bucketBy(metadata["buckets"], *table.bucket_by)
                .saveAsTable(self._temporary_name(), "parquet", path=path)
            )
        elif table.partition_by:
            # Without rebalancing, every task would write a small file to every partition.
            rows.hint("rebalance", table.partition_by).write.parquet(
                path, None, table.partition_by
            )
        else:
            rows.write.parquet(path)

        new_dirs = {"": layer}
        if table.bucket_by or table.partition_by:
            names = (
                name for name in SharedPath(self.spark, path).names() if "=" in name
            )
            new_dirs = {name.partition("=")[2]: f"{layer}/{name}" for name in names}
        for partition, directory in new_dirs.items():
            metadata["partitions"].setdefault(partition, []).append(directory)
        return self._scan(table, list(new_dirs.values())).drop("layer")

    def _scan_buckets(
        self, table: Table, bucket_dirs: dict[str, list[str]]
    ) -> DataFrame:
        """Read directories via a catalog table, the only way for Spark to recognise bucketing."""
        if not bucket_dirs:
            return self._scan(table, [])
        temp_table = self._temporary_name()
        schema = self._schema(table)
        self.spark.sql(
            f"CREATE TABLE {temp_table} ({schema.toDDL()}, bucket int) USING parquet "
            f"PARTITIONED BY (layer, bucket) CLUSTERED BY ({', '.join(table.bucket_by)}) "
            f"INTO {self.state['tables'][table.name]['buckets']} BUCKETS LOCATION {{folder}}",
            folder=f"{self.root}/{table.name}",
        )
        partitions = (
            f"PARTITION (layer = '{directory.split('/')[1].partition('=')[2]}', bucket = {bucket})"
            for bucket, dirs in bucket_dirs.items()
            for directory in dirs
        )
        self.spark.sql(f"ALTER TABLE {temp_table} ADD {' '.join(partitions)}")
        return self.spark.table(temp_table).select(schema.names)

    def _temporary_name(self) -> str:
        """Generate a name for an external table dropped when the commit ends. Its files remain."""
        name = f"tierwise_{uuid.uuid4().hex}"
        self._cleanup.callback(self.spark.sql, f"DROP TABLE IF EXISTS {name}")
        return name


class TableStore:
    """A job's output directory, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, str(root)).qualified()
        self._state = {"version": 0, "tables": {}, "marks": {}}
        self._own_layers: list[str] = []

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Reads from one snapshot are consistent across tables."""
        # Versions are contiguous, so exponential search finds the latest without listing files.
        version, step = self._state["version"], 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._state["version"]:
            self._state = json.loads(self._commit_file(version).read())
        return Snapshot(self.spark, self.root, self._state)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    def path(self, name: str) -> SharedPath:
        """Return the path of a file or directory under the store root."""
        return SharedPath(self.spark, f"{self.root}/{name}")

    def folders(self) -> dict[str, list[str]]:
        """Return each table's current data directories, oldest first."""
        return {
            name: sorted(
                f"{self.root}/{path}"
                for path in chain(*metadata["partitions"].values())
            )
            for name, metadata in self.snapshot().state["tables"].items()
        }

    def purge(self, *tables: Table) -> list[str]:
        """Delete this instance's unreferenced layers in ``tables``; return those of other writers.

        A layer is unreferenced once all its partitions are superseded, or if its commit was never
        published. This may delete files that readers of earlier snapshots still need.
        """
        snapshot = self.snapshot()
        other_writer_layers = []
        for table in tables:
            active_layers = {
                path.split("/")[1] for path in chain(*snapshot._stacks(table).values())
            }
            for name in self.path(table.name).names():
                if name.startswith("layer=") and name not in active_layers:
                    if (layer := f"{table.name}/{name}") in self._own_layers:
                        self.path(layer).remove()
                    else:
                        other_writer_layers.append(f"{self.root}/{layer}")
        return other_writer_layers

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes and publish them atomically if the block exits without an error."""
        with ExitStack() as cleanup:
            commit = Commit(self.snapshot(), cleanup, self._own_layers)
            yield commit
            self._publish(commit.state)

    def _publish(self, state: dict[str, Any]) -> None:
        staging_file = self.path(f"_commits/draft-{uuid.uuid4().hex}")
        staging_file.create(json.dumps(state).encode())
        if not staging_file.publish_as(self._commit_file(state["version"])):
            raise ConcurrentWriteError(
                f"Commit {state['version']} in {self.root} is taken"
            )
        self._state = state

    def _commit_file(self, version: int) -> SharedPath:
        return self.path(f"_commits/{version:010d}.json")


def _bucket_id(columns: Sequence[str], buckets: int) -> Column:
    """Compute the bucket ID that Spark assigns to a row."""
    return pmod(F.hash(*columns), lit(buckets))


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    is_newest = col("layer") == F.max("layer").over(Window.partitionBy(*key))
    return (
        df.withColumn("is_newest", is_newest)
        .filter("is_newest")
        .drop("layer", "is_newest")
    )


def _as_table(table: Table | str) -> Table:
    return Table(table) if isinstance(table, str) else table
