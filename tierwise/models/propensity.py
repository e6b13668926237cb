"""Predict power-user conversion from a user's first two weeks with a feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, log1p, when

from tierwise.functions.dates import days_between, week_start
from tierwise.functions.measures import sum_if
from tierwise.functions.series import USER_FEATURE_KEY, user_feature_window
from tierwise.functions.tiers import DEFAULT_TIER_RULES, Tier, TierRules, tier_rank
from tierwise.models.classifier import (
    fit_classifier,
    load_model,
    save_model,
    with_score,
)
from tierwise.operators.activity import daily_series
from tierwise.operators.timeline import with_as_of
from tierwise.sources.store import TableStore

# Day offsets are relative to a user-feature pair's first use (day 0).
LAST_OBSERVED_DAY = 13
OUTCOME_DAY = 90
MIN_TRAINING_AGE_DAYS = 180

INPUT_COLUMNS = (
    "log_uses",
    "log_days",
    "log_later_uses",
    "log_later_days",
    "log_peak",
    "staying_power",
)


def build_propensity_inputs(
    usage: DataFrame, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Return each pair's ``age``, model inputs and ``label`` (null before the outcome day)."""
    day, uses = col("day"), col("daily_uses")
    in_observation_window = day <= LAST_OBSERVED_DAY
    in_outcome_window = day <= OUTCOME_DAY
    in_second_half = in_observation_window & (day > LAST_OBSERVED_DAY // 2)
    pairs = (
        daily_series(usage)
        .withColumn(
            "day",
            days_between(F.min("event_date").over(user_feature_window()), "event_date"),
        )
        .groupBy(*USER_FEATURE_KEY)
        .agg(
            F.min("event_date").alias("first_use_date"),
            F.max("event_date").alias("last_use_date"),
            sum_if(in_observation_window, uses).alias("early_uses"),
            log1p(sum_if(in_observation_window, uses)).alias("log_uses"),
            log1p(count_if(in_observation_window)).alias("log_days"),
            log1p(sum_if(in_second_half, uses)).alias("log_later_uses"),
            log1p(count_if(in_second_half)).alias("log_later_days"),
            log1p(F.max(when(in_observation_window, uses))).alias("log_peak"),
            (F.max(when(in_observation_window, day)) / LAST_OBSERVED_DAY).alias(
                "staying_power"
            ),
            sum_if(in_outcome_window, uses).alias("outcome_uses"),
            count_distinct(when(in_outcome_window, week_start("event_date"))).alias(
                "outcome_weeks"
            ),
        )
    )
    converted = (
        tier_rank("outcome_uses", "outcome_weeks", rules) == Tier.POWER_USER.value
    )
    return (
        with_as_of(pairs, "last_use_date")
        .withColumn("age", days_between("first_use_date", "as_of"))
        .withColumn("label", when(col("age") >= OUTCOME_DAY, converted.cast("long")))
        .select(*USER_FEATURE_KEY, "age", "early_uses", "label", *INPUT_COLUMNS)
    )


def power_user_propensity(
    usage: DataFrame, store: TableStore, rules: TierRules = DEFAULT_TIER_RULES
) -> DataFrame:
    """Train on older user-feature pairs, save the model to ``store``, and score the newer pairs."""
    pairs = build_propensity_inputs(usage, rules)
    training_pairs = pairs.filter(col("age") >= MIN_TRAINING_AGE_DAYS)
    scoring_pairs = pairs.filter(
        col("age").between(LAST_OBSERVED_DAY, MIN_TRAINING_AGE_DAYS - 1)
    )
    save_model(store, fit_classifier(training_pairs, INPUT_COLUMNS, "label"))
    return with_score(scoring_pairs, load_model(store)).select(
        *USER_FEATURE_KEY, "early_uses", "label", "score"
    )
