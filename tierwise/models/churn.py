"""Predict which active users will churn from a feature, based on recency and weekly trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    when,
)

from tierwise.functions.dates import shift_date, days_between
from tierwise.functions.measures import sum_if
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.models.classifier import (
    fit_classifier,
    load_model,
    save_model,
    with_score,
)
from tierwise.operators.activity import daily_counts
from tierwise.operators.retention import CHURN_DAYS
from tierwise.operators.timeline import get_log_date_range
from tierwise.session import checkpoint
from tierwise.sources.store import TableStore

# A user-feature pair is active if it has any usage in this many weeks ending on the cutoff.
ACTIVE_WEEKS = 4

INPUT_COLUMNS = (
    "idle_weeks",
    "log_idle",
    "log_user_idle",
    "log_missed_visits",
    "log_age",
    "log_uses",
    "log_days",
    "log_recent_days",
    *(f"log_week_{week}" for week in range(ACTIVE_WEEKS)),
)


def build_cutoff_snapshots(
    usage: DataFrame, earlier_cutoffs: int, holdout_days: int
) -> DataFrame:
    """Build point-in-time inputs and a ``churned`` label per active user-feature pair and cutoff.

    ``cutoff`` 0 is ``holdout_days`` before the end of the log, and each further cutoff is one churn
    period earlier. Labels for earlier cutoffs are therefore known by cutoff 0, and no input uses
    data from after its own cutoff. ``churned`` is null if the log ends before the churn period does.
    """
    days_ago = col("days_ago")
    uses = col("daily_uses")
    is_past = days_ago >= 0
    is_recent = days_ago.between(0, 7 * ACTIVE_WEEKS - 1)
    daily_usage = checkpoint(daily_counts(usage))
    _, log_end = get_log_date_range(daily_usage)
    days_observed = holdout_days + col("cutoff") * CHURN_DAYS
    cutoff_date = shift_date(log_end, -days_observed)
    active_pairs = (
        daily_usage.repartition("user_id")
        .withColumn("cutoff", explode(sequence(lit(0), lit(earlier_cutoffs))))
        .withColumn("days_ago", days_between("event_date", cutoff_date))
        .filter(days_ago >= -CHURN_DAYS)
        .groupBy(*USER_FEATURE_KEY, "cutoff")
        .agg(
            when(days_observed >= CHURN_DAYS, bool_and(is_past).cast("long")).alias(
                "churned"
            ),
            F.min(when(is_past, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("age"),
            count_if(is_past).alias("days"),
            log1p(sum_if(is_past, uses)).alias("log_uses"),
            log1p(count_if(is_recent)).alias("log_recent_days"),
            *[
                log1p(sum_if(floor(days_ago / 7) == week, uses)).alias(
                    f"log_week_{week}"
                )
                for week in range(ACTIVE_WEEKS)
            ],
        )
        .filter(col("idle_days") < 7 * ACTIVE_WEEKS)
    )
    idle_days = col("idle_days")
    # A week of inactivity is a stronger churn signal for a daily user than for a monthly one.
    visits_per_day = col("days") / (col("age") - idle_days + 7)
    return active_pairs.withColumns(
        {
            "idle_weeks": idle_days / 7,
            "log_idle": log1p(idle_days),
            "log_user_idle": log1p(
                F.min(idle_days).over(Window.partitionBy("user_id", "cutoff"))
            ),
            "log_missed_visits": log1p(idle_days * visits_per_day),
            "log_age": log1p("age"),
            "log_days": log1p("days"),
        }
    ).select(*USER_FEATURE_KEY, "cutoff", "idle_days", "churned", *INPUT_COLUMNS)


def churn_risk(
    usage: DataFrame,
    store: TableStore,
    earlier_cutoffs: int = 3,
    holdout_days: int = CHURN_DAYS,
) -> DataFrame:
    """Train on earlier cutoffs, save the model to ``store``, and score the latest cutoff.

    With no holdout, the scores reflect current risk and the outcome is not yet known.
    """
    snapshots = checkpoint(build_cutoff_snapshots(usage, earlier_cutoffs, holdout_days))
    save_model(
        store, fit_classifier(snapshots.filter("cutoff > 0"), INPUT_COLUMNS, "churned")
    )
    scored = with_score(snapshots.filter("cutoff = 0"), load_model(store))
    return scored.select(*USER_FEATURE_KEY, "idle_days", "churned", "score")
