"""Test physical plans for column pruning, scan and shuffle counts, and single-task bottlenecks."""

import re

import pytest

from tierwise.plans import TOPICS, get_jobs

BATCH_TOPICS = [topic for topic in TOPICS if topic not in ("live", "measures")]
BATCH_JOBS = [name for topic in BATCH_TOPICS for name in get_jobs(topic)]


@pytest.fixture
def plan_of(spark, awkward_dir, monkeypatch):
    """Yield a function that returns the physical plans of a job's checkpoints, writes and result.

    Automatic broadcast joins are disabled for the duration of the test.
    """
    plans = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def get_plan(name):
        record_plan(get_jobs()[name](spark, awkward_dir))
        return "\n".join(plans)

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_plan(df))))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield get_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_global_window(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Python|InPandas|CartesianProduct|Broadcast", plan)
    # Only the partial results of a global aggregation may be shuffled to a single partition.
    for child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\], functions=\[partial_", child)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("first_use_summary", 2),
        ("weekly_usage", 2),
        ("weekly_trend", 2),
        ("daily_rolling_usage", 2),
        ("tier_classification", 6),
        ("adoption_funnel", 4),
    ],
)
def test_core_report_scans_events_once_and_aggregates_before_shuffle(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    [scan] = re.findall(
        r"FileScan parquet \[user_id#\d+,feature#\d+,event_time#\d+\].*", plan
    )
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(feature)]" in scan
    first_stage = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "partial_sum" in first_stage
    assert first_stage.count("as timestamp_ntz") == 1
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "Expand" not in plan


def test_top_users_applies_map_side_limit_before_shuffle_by_feature(plan_of):
    map_side_limit = (
        r"Exchange hashpartitioning\(feature#\d+, 8\).*\n.*WindowGroupLimit.*Partial"
    )
    assert re.search(map_side_limit, plan_of("top_users_per_feature"))


def test_session_paths_reuse_partitioning_for_non_skewed_users(plan_of):
    plan = plan_of("session_paths")
    sort_plan, count_plan = plan.split("AdaptiveSparkPlan", 1)
    assert sort_plan.count("Exchange") == 1
    non_skewed_plan = count_plan[: count_plan.index("Scan ExistingRDD")]
    [shuffle_keys] = re.findall(
        r"Exchange hashpartitioning\((.*), 8\)", non_skewed_plan
    )
    assert re.fullmatch(r"path#\d+", shuffle_keys)


def test_nightly_run_preserves_pair_and_account_bucketing(plan_of):
    plan = plan_of("nightly_adoption_run")
    # Counting weeks is the only operation per user-feature pair that requires a shuffle.
    assert not re.search(
        r"Exchange hashpartitioning\(user_id#\d+, feature#\d+,( \S+,)? 8\)", plan
    )
    write_plans = re.findall(r"AS bucket#\d+\]\n((?:.*\n)*?).*Scan ExistingRDD", plan)
    assert len(write_plans) == 6
    assert not any("Exchange" in write_plan for write_plan in write_plans)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("usage_sessions", 1),
        ("session_paths", 1),
        ("workflow_funnel", 1),
        ("usage_by_segment_at_time", 1),
        ("churn_risk_model", 1),
        ("publish_reports", 1),
        ("use_number", 2),
        ("approx_usage_percentiles", 2),
    ],
)
def test_plan_has_no_redundant_event_scans(plan_of, name, scans):
    plan = plan_of(name)
    assert (
        len(re.findall(r"FileScan parquet \[user_id#\d+,feature#\d+,event_time#", plan))
        == scans
    )
