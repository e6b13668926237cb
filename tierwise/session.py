"""Spark session setup and shared storage for intermediate results."""

import math
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierwise.files import SharedPath

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default codegen cache is too small to reuse generated classes across increments.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lifetime state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Grouping and sorting this many events needs a few hundred megabytes per task.
ROWS_PER_TASK = 1_000_000

# Stop jobs that share a session from saving and restoring each other's temporary config overrides.
_PLANNING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("tierwise")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierwise-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tierwise/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a temporary working directory that is deleted on exit."""
    path = new_work_folder(spark, purpose)
    try:
        yield path
    finally:
        SharedPath(spark, path).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    Operators call this on aggregates they read twice, so the usage log is scanned only once.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def partitioned_checkpoint(rows: DataFrame) -> DataFrame:
    """Create a `checkpoint` that preserves the partitioning of ``rows``.

    Downstream joins, aggregations and writes on the partition columns then avoid a shuffle. Spark
    loses the output partitioning of adaptive plans, so adaptive query execution (AQE) is disabled
    during planning. ``rows`` must already have a suitable number of partitions.
    """
    # Spark also loses partitioning on a column aliased to its own name, but not on a renamed one.
    renamed_df = rows.toDF(*[f"{name}_" for name in rows.columns])
    conf = rows.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    with _PLANNING_LOCK:
        original_value = conf.get(aqe_key)
        conf.set(aqe_key, "false")
        try:
            renamed_df._jdf.queryExecution().executedPlan()
        finally:
            conf.set(aqe_key, original_value)
    return checkpoint(renamed_df).toDF(*rows.columns)


def materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table under ``folder`` and read it back.

    Iterative jobs use this instead of `checkpoint`, which propagates Spark's size estimate. Each
    join multiplies that estimate, and after a dozen iterations the number itself no longer fits in
    memory.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame) -> int:
    """Count ``rows`` and return a partition count no lower than the session's shuffle partitions.

    Spark coalesces small shuffle partitions but does not split large ones for aggregations or
    windows. With a fixed partition count, per-task memory would grow with the input.
    """
    return max(get_shuffle_partitions(rows), math.ceil(rows.count() / ROWS_PER_TASK))
