"""Forecast each feature's daily usage as a weekly level multiplied by day-of-week seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    median,
    sequence,
    try_divide,
    when,
)

from tierwise.functions.dates import day_in_cycle, shift_date, days_between
from tierwise.functions.measures import default_if_missing
from tierwise.operators.activity import normalize_usage
from tierwise.operators.timeline import fill_calendar, with_as_of, zero_if_idle
from tierwise.session import checkpoint

# Weekly exponential decay factors, applied over the full history. The weekday profile changes more
# slowly than the level, so it also decays more slowly.
LEVEL_DECAY, PROFILE_DECAY = 0.6, 0.95
# A week whose product-wide traffic deviates this much from the centred rolling median, e.g. during
# holidays or an outage, is treated as an outlier and down-weighted in the level.
MEDIAN_WINDOW_WEEKS = 11
UNUSUAL_DEVIATION, UNUSUAL_WEIGHT = 0.25, 0.1
# Pseudo-count of uses that smooths each feature's weekday profile towards the product-wide one.
PROFILE_PRIOR_USES = 30


def feature_usage_forecast(
    usage: DataFrame, catalog: DataFrame, horizon_days: int = 28, holdout_days: int = 28
) -> DataFrame:
    """Return predicted and actual uses of each catalog feature for ``horizon_days`` after a cutoff.

    The cutoff is ``holdout_days`` before the end of the log, and the forecast uses no later data.
    ``actual_uses`` is null beyond the end of the log.
    """
    series = checkpoint(_build_daily_series(usage, catalog, horizon_days, holdout_days))
    history = series.filter(col("weeks_back") >= 0)
    by_feature = Window.partitionBy("feature")
    by_weekday = Window.partitionBy("feature", "weekday")
    past_uses = when(col("weeks_back") >= 0, col("uses")).otherwise(0)
    weight = col("weight")
    weekly_level = (
        7 * F.sum(past_uses * weight).over(by_feature) / F.sum(weight).over(by_feature)
    )
    prior = PROFILE_PRIOR_USES * default_if_missing("product_share", 1 / 7)
    decayed_uses = F.sum(when(col("weeks_back") >= 0, col("faded_uses")).otherwise(0))
    share = (decayed_uses.over(by_weekday) + prior) / (
        decayed_uses.over(by_feature) + PROFILE_PRIOR_USES
    )
    return (
        series.join(_compute_week_weights(history), "weeks_back", "left")
        .join(_compute_product_seasonality(history), "weekday", "left")
        .withColumn("predicted_uses", weekly_level * share)
        .filter(col("weeks_back") < 0)
        .select(
            "feature",
            "event_date",
            when(col("event_date") <= col("as_of"), col("uses")).alias("actual_uses"),
            "predicted_uses",
        )
    )


def _build_daily_series(
    usage: DataFrame, catalog: DataFrame, horizon_days: int, holdout_days: int
) -> DataFrame:
    """Return zero-filled uses per feature and date over the full history and forecast horizon."""
    uses = F.sum("daily_uses").alias("uses")
    totals = normalize_usage(usage).groupBy("feature", "event_date").agg(uses)
    cutoff = shift_date("as_of", -holdout_days)
    horizon_end = shift_date(cutoff, horizon_days)
    launched = (
        with_as_of(totals, "event_date")
        .join(catalog, "feature", "semi")
        .withColumn("launch", F.min("event_date").over(Window.partitionBy("feature")))
        .filter((col("launch") <= cutoff) & (col("event_date") <= horizon_end))
    )
    return (
        fill_calendar(launched, ["feature"], "event_date", 1, horizon_end)
        .select(
            "feature",
            "event_date",
            "as_of",
            zero_if_idle("uses").alias("uses"),
            day_in_cycle("event_date", 1).alias("weekday"),
            floor(days_between("event_date", cutoff) / 7).alias("weeks_back"),
        )
        .withColumn("faded_uses", col("uses") * F.pow(PROFILE_DECAY, "weeks_back"))
    )


def _compute_week_weights(history: DataFrame) -> DataFrame:
    weekly_traffic = history.groupBy("weeks_back").agg(F.sum("uses").alias("traffic"))
    window_weeks = sequence(
        *(col("weeks_back") + sign * MEDIAN_WINDOW_WEEKS for sign in (-1, 1))
    )
    medians = (
        weekly_traffic.withColumn("weeks_back", explode(window_weeks))
        .groupBy("weeks_back")
        .agg(median("traffic").alias("typical"))
    )
    is_outlier = (
        F.abs(col("traffic") - col("typical")) > col("typical") * UNUSUAL_DEVIATION
    )
    weight = F.pow(LEVEL_DECAY, "weeks_back") * when(
        is_outlier, UNUSUAL_WEIGHT
    ).otherwise(1.0)
    return weekly_traffic.join(medians, "weeks_back").select(
        "weeks_back", weight.alias("weight")
    )


def _compute_product_seasonality(history: DataFrame) -> DataFrame:
    weekday_traffic = history.groupBy("weekday").agg(
        F.sum("faded_uses").alias("traffic")
    )
    share = try_divide("traffic", weekday_traffic.agg(F.sum("traffic")).scalar())
    return weekday_traffic.select("weekday", share.alias("product_share"))
