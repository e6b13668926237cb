"""Low-cost approximate metrics with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import estimates
from tierwise.plans.inputs import (
    feature_catalog,
    open_store,
    get_tier_rules,
    read_usage_log,
)
from tierwise.settings import Source


def approx_active_users(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate weekly, monthly and all-time users per feature from persisted daily sketches."""
    store = open_store(spark, out_dir, "user-sketches")
    with store.commit() as commit:
        commit.replace(
            "daily_sketches",
            estimates.daily_user_sketches(read_usage_log(spark, source)),
        )
    return estimates.approx_active_users(store.read("daily_sketches"))


def approx_usage_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of lifetime usage and time between events, for threshold tuning."""
    return estimates.approx_usage_percentiles(read_usage_log(spark, source))


def approx_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of features."""
    events = read_usage_log(spark, source)
    catalog = feature_catalog(spark, source)
    return estimates.approx_audience_overlap(events, catalog)


def sampled_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate power-user conversion from a deterministic 10% sample of users."""
    events = read_usage_log(spark, source)
    catalog = feature_catalog(spark, source)
    return estimates.sampled_funnel(events, catalog, rules=get_tier_rules(source))
