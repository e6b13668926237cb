"""Test that intermediate results are written to storage shared by all executors."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tests.builders import collect_sorted_rows
from tierwise.session import new_work_folder, partitioned_checkpoint, get_shared_folder


def make_stub_session(master, checkpoint_dir):
    """Return a mock SparkSession, since the cluster addresses in these tests are not real."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_folders_are_unique_and_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared/")
    first = new_work_folder(session, "tiers")
    second = new_work_folder(session, "tiers")
    assert first.startswith("hdfs:///shared/tierwise/tiers-")
    assert first != second
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.invalid", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, None))


def test_local_mode_falls_back_to_temp_dir():
    session = make_stub_session("local[2]", None)
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_partitioned_checkpoint_preserves_partitioning_and_leaves_aqe_enabled(spark):
    keys = spark.range(6).select((col("id") % 2).alias("key")).repartition(3, "key")
    counts = (
        partitioned_checkpoint(keys.select(col("key").alias("key")))
        .groupBy("key")
        .count()
    )
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(counts) == [(0, 3), (1, 3)]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
