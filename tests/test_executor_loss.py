"""Tests that job results stay correct after repeated loss of shuffle output and cached blocks."""

import pytest
from pyspark.sql.functions import lit, reflect

from tests.comparison import assert_matches_sql
from tests.faults import simulate_executor_loss, losing_executors
from tierwise.plans import get_jobs, get_sql_statement
from tierwise.session import checkpoint


def test_executor_loss_triggers_recomputation_unless_checkpointed(spark):
    def make_uuid_df():
        return spark.range(2).select(reflect(lit("java.util.UUID"), lit("randomUUID")))

    dfs = [
        make_uuid_df().repartition(2),
        make_uuid_df().persist(),
        checkpoint(make_uuid_df().repartition(2)),
    ]
    rows_before = [set(df.collect()) for df in dfs]
    assert [set(df.collect()) for df in dfs] == rows_before
    simulate_executor_loss(spark)
    unchanged = [set(df.collect()) == rows for df, rows in zip(dfs, rows_before)]
    dfs[1].unpersist()
    assert unchanged == [False, False, True]


@pytest.mark.parametrize(
    "name",
    ["tier_classification", "usage_sessions", "merge_daily_counts", "upsert_users"],
)
def test_job_tolerates_executor_loss_after_each_materialization(spark, small_dir, name):
    with losing_executors(spark):
        result = get_jobs()[name](spark, small_dir)
    assert_matches_sql(result, get_sql_statement(get_jobs()[name]), small_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result, get_sql_statement(get_jobs()[name]), small_dir)
