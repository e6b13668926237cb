"""Models fitted on the usage log: scoring, clustering, recommendations, forecasts and effects."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.models import (
    activation,
    churn,
    forecast,
    personas,
    propensity,
    recommendations,
)
from tierwise.operators import progression
from tierwise.plans.inputs import (
    as_of,
    feature_catalog,
    open_store,
    get_tier_rules,
    read_usage_log,
    read_user_accounts,
)
from tierwise.settings import Source


def tier_mix_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project each feature's tier distribution twelve months ahead from monthly transitions."""
    events = read_usage_log(spark, source)
    return progression.tier_mix_projection(
        events, rules=get_tier_rules(source), as_of=as_of(source)
    )


def power_user_propensity(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability of being a power user by day 90 from the first 14 days of usage."""
    store = open_store(spark, out_dir, "propensity")
    return propensity.power_user_propensity(
        read_usage_log(spark, source), store, rules=get_tier_rules(source)
    )


def churn_risk_model(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that an active user stops using a feature for 30 days."""
    return churn.churn_risk(
        read_usage_log(spark, source), open_store(spark, out_dir, "churn")
    )


def usage_personas(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Cluster users into five personas by their usage distribution across features."""
    events = read_usage_log(spark, source)
    catalog = feature_catalog(spark, source)
    return personas.usage_personas(
        events, catalog, open_store(spark, out_dir, "personas")
    )


def next_feature_recommendations(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Recommend three unused features per user, evaluated against the last 60 days."""
    events = read_usage_log(spark, source)
    catalog = feature_catalog(spark, source)
    store = open_store(spark, out_dir, "suggestions")
    return recommendations.next_feature_recommendations(events, catalog, store)


def feature_usage_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast daily usage per feature four weeks ahead, backtested on the last four weeks."""
    events = read_usage_log(spark, source)
    catalog = feature_catalog(spark, source)
    return forecast.feature_usage_forecast(events, catalog)


def activation_effect_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the causal effect of using a feature during the trial on later active days."""
    events = read_usage_log(spark, source)
    users = read_user_accounts(spark, source)
    return activation.activation_effect_estimate(events, users)
