"""Estimate the causal effect of using a feature during the trial on later engagement.

Highly engaged users try more features and also stay longer, which confounds a naive comparison.
Here a feature's early users are compared only with trial accounts that signed up in the same
quarter and had similar usage of the *other* features (coarsened exact matching; Iacus, King and
Porro, Political Analysis 20(1), 2012). Unobserved confounders are not adjusted for, so an estimate
is a reason to run an experiment, not a substitute for one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from tierwise.functions.dates import days_between
from tierwise.functions.measures import default_if_missing, sum_if
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.operators.activity import daily_counts
from tierwise.operators.onboarding import TRIAL_DAYS, is_during_trial, trial_accounts
from tierwise.operators.timeline import get_log_date_range
from tierwise.session import checkpoint

# The normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96


def activation_effect_estimate(
    usage: DataFrame,
    users: DataFrame,
    trial_days: int = TRIAL_DAYS,
    outcome_days: int = 60,
) -> DataFrame:
    """Estimate the extra post-trial active days attributable to using each feature in the trial.

    The outcome is the number of active days in the ``outcome_days`` after the trial, for accounts
    whose trial and outcome period are fully covered by the log. ``naive_difference`` compares all
    ``early_users`` with all ``other_users``. ``adjusted_effect`` is the mean effect on the
    ``matched_users``, with its standard error and 95% interval; it is null without a match.
    """
    accounts, exposures = _build_trial_cohort(usage, users, trial_days, outcome_days)
    account_stratum = _stratum(col("trial_uses"), col("trial_features"))
    leave_one_out_stratum = _stratum(
        col("trial_uses") - col("uses"), col("trial_features") - 1
    )
    pool = _aggregate_moments(accounts, "pool", account_stratum)
    strata = (
        _aggregate_moments(exposures, "early", leave_one_out_stratum, "feature")
        .join(pool, "stratum", "left")
        .join(
            _aggregate_moments(exposures, "taken", account_stratum, "feature"),
            ["feature", "stratum"],
            "left",
        )
        .fillna(0)
    )
    # A stratum's controls are its accounts minus the feature's users. Subtracting the aggregates
    # avoids joining every account to every feature that it did not use.
    n, total, sum_squares = (
        col(f"pool_{m}") - col(f"taken_{m}") for m in ("n", "sum", "squares")
    )
    n_treated, is_matched = col("early_n"), n >= 2
    control_variance = _variance(n, total, sum_squares)
    treated_variance = when(n_treated < 2, control_variance).otherwise(
        _variance(n_treated, col("early_sum"), col("early_squares"))
    )
    gain = col("early_sum") - total / n * n_treated
    gain_variance = n_treated * treated_variance + n_treated**2 * control_variance / n
    feature_totals = strata.groupBy("feature").agg(
        F.sum(n_treated).alias("early_users"),
        F.sum("early_sum").alias("early_sum"),
        sum_if(is_matched, n_treated).alias("matched_users"),
        sum_if(is_matched, gain).alias("gain"),
        sum_if(is_matched, gain_variance).alias("gain_variance"),
    )
    n_untreated = pool.agg(F.sum("pool_n")).scalar() - col("early_users")
    untreated_sum = pool.agg(F.sum("pool_sum")).scalar() - col("early_sum")
    naive_diff = col("early_sum") / col("early_users") - try_divide(
        untreated_sum, n_untreated
    )
    effect = try_divide("gain", "matched_users")
    standard_error = try_divide(sqrt("gain_variance"), "matched_users")
    return feature_totals.select(
        "feature",
        "early_users",
        n_untreated.alias("other_users"),
        "matched_users",
        naive_diff.alias("naive_difference"),
        effect.alias("adjusted_effect"),
        standard_error.alias("standard_error"),
        (effect - Z_95 * standard_error).alias("effect_low"),
        (effect + Z_95 * standard_error).alias("effect_high"),
    )


def _build_trial_cohort(
    usage: DataFrame, users: DataFrame, trial_days: int, outcome_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fully observed trial accounts, and a row per account and feature used in trial."""
    daily_usage = checkpoint(daily_counts(usage))
    log_start, log_end = get_log_date_range(daily_usage)
    follow_up_days = trial_days + outcome_days
    trials = trial_accounts(users).filter(
        (col("signup_date") >= log_start)
        & (days_between("signup_date", log_end) >= follow_up_days - 1)
    )
    in_outcome_period = col("days_since_signup").between(trial_days, follow_up_days - 1)
    # Only the date matters outside the trial, and only the feature matters during it.
    activity = checkpoint(
        trials.join(daily_usage.repartition("user_id"), "user_id", "left")
        .withColumn("days_since_signup", days_between("signup_date", "event_date"))
        .groupBy(
            "user_id",
            trunc("signup_date", "quarter").alias("quarter"),
            when(is_during_trial(trial_days), col("feature")).alias("feature"),
        )
        .agg(
            F.sum(when(is_during_trial(trial_days), col("daily_uses"))).alias("uses"),
            count_distinct(when(in_outcome_period, col("event_date"))).alias("outcome"),
        )
    )
    accounts = activity.groupBy("user_id", "quarter").agg(
        default_if_missing(F.sum("uses")).alias("trial_uses"),
        count("feature").alias("trial_features"),
        F.sum("outcome").alias("outcome"),
    )
    return accounts, activity.select(*USER_FEATURE_KEY, "uses").dropna().join(
        accounts, "user_id"
    )


def _stratum(uses: Column, feature_count: Column) -> Column:
    """Stratify by signup quarter, feature count (capped at 4) and uses (0, 1-2, 3-6, 7-14...)."""
    return struct(
        "quarter",
        least(feature_count, lit(4)).alias("features"),
        floor(log2(uses + 1.5)).alias("use_band"),
    ).alias("stratum")


def _variance(n: Column, total: Column, sum_squares: Column) -> Column:
    return greatest((sum_squares - total / n * total) / (n - 1), lit(0.0))


def _aggregate_moments(df: DataFrame, prefix: str, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias(f"{prefix}_n"),
        F.sum("outcome").alias(f"{prefix}_sum"),
        F.sum(col("outcome") * col("outcome")).alias(f"{prefix}_squares"),
    )
