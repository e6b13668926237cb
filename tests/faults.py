"""Fault injection helpers that interrupt a job at commit time or simulate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession

from tierwise import TableStore


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_at_commit(number: int = 1, after: bool = False) -> Iterator[None]:
    """Raise `Stopped` once the given commit (1-based) has written its files.

    The failure occurs just before the commit is published, or just after if ``after`` is true.
    """
    original_publish = TableStore._publish
    commit_counter = count(1)

    def publish_with_failure(store, state):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_publish(store, state)
        if should_fail:
            raise Stopped

    with patch.object(TableStore, "_publish", publish_with_failure):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss after every checkpoint and every Parquet write."""

    def patch_with_loss(cls: type, method_name: str):
        original_method = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            result = original_method(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return patch.object(cls, method_name, wrapper)

    with patch_with_loss(type(spark.range(0)), "checkpoint"), patch_with_loss(
        DataFrameWriter, "parquet"
    ):
        yield
