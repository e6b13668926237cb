"""Data quality checks on the inputs: violations of the documented rules, and bot detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hour,
    isnull,
    least,
    lit,
    pmod,
    when,
)

from tierwise.functions.dates import to_event_date, days_between
from tierwise.functions.measures import default_if_missing, safe_percent, sum_if
from tierwise.functions.parsing import parse_date, parse_time
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.sources.binding import ENGAGEMENT, ENTERPRISE, PAID, TRIAL


def event_quality_audit(
    raw_events: DataFrame, raw_users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per data quality check, with its checked and failing row counts.

    The inputs are the raw tables, before binding drops or merges any rows.
    """
    row_counts = raw_events.groupBy(*raw_events.columns).agg(count("*").alias("rows"))
    return (
        _audit_events(raw_events, raw_users, catalog)
        .unionByName(
            _summarise_checks(row_counts, {"repeated_event": F.sum(col("rows") - 1)})
        )
        .unionByName(_audit_users(raw_users))
    )


def batch_delivery_audit(batches: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Count the duplicate, missing, invalid and late-arriving rows in each batch.

    An absent row counts as missing if a higher ``row_no`` was delivered. An event's delay is the
    number of days from its date to the batch's first export. The maximum delay shows how far back
    metrics can change.
    """
    has_keys = col("user_id").isNotNull() & col("feature").isNotNull()
    deduplicated_rows = batches.groupBy("batch_id", "row_no").agg(
        count("*").alias("copies"),
        F.min("exported_at").alias("exported_at"),
        F.min(when(has_keys, to_event_date(parse_time("event_time")))).alias(
            "use_date"
        ),
    )
    daily_counts = deduplicated_rows.groupBy("batch_id", "use_date").agg(
        F.min("exported_at").alias("exported_at"),
        F.sum("copies").alias("copies"),
        count("*").alias("rows"),
        count_if(col("row_no") >= 1).alias("numbered"),
        F.max("row_no").alias("highest"),
    )
    first_export = F.min("exported_at").over(Window.partitionBy("batch_id"))
    return (
        daily_counts.withColumn(
            "delay", days_between("use_date", to_event_date(first_export))
        )
        .groupBy("batch_id")
        .agg(
            F.min("exported_at").alias("exported_at"),
            F.sum("copies").alias("delivered_rows"),
            (F.sum("copies") - F.sum("rows")).alias("resent_rows"),
            (greatest(F.max("highest"), lit(0)) - F.sum("numbered")).alias(
                "missing_rows"
            ),
            sum_if(col("use_date").isNotNull(), "rows").alias("total_uses"),
            sum_if(isnull("use_date"), "rows").alias("unusable_rows"),
            sum_if(col("delay") > late_after_days, "rows").alias("late_uses"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def automated_accounts(
    events: DataFrame,
    min_uses: int = 100,
    night_hours: int = 8,
    min_night_pct: int = 20,
) -> DataFrame:
    """Detect accounts with round-the-clock activity, which indicates a bot or a shared user ID.

    Reports treat them like any other user, which can greatly inflate a feature's mean usage. Night
    is each account's least active window of ``night_hours``, regardless of time zone. Humans have
    almost no events in that window, so an account is flagged if it has at least ``min_uses`` events
    and at least ``min_night_pct`` percent of them fall within it.
    """
    hour_offsets = [pmod(col("hour") - start_hour, lit(24)) for start_hour in range(24)]
    window_totals = [sum_if(offset < night_hours, "count") for offset in hour_offsets]
    total_uses = col("total_uses")
    night_uses = col("night_uses")
    return (
        events.groupBy("user_id", hour("event_time").alias("hour"))
        .count()
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("total_uses"),
            least(*window_totals).alias("night_uses"),
        )
        .filter(
            (total_uses >= min_uses) & (night_uses * 100 >= total_uses * min_night_pct)
        )
        .withColumn("night_pct", safe_percent(night_uses, total_uses))
    )


def _audit_events(
    raw_events: DataFrame, raw_users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Run event checks, aggregating by pair, then feature, to avoid lookup joins on raw events."""
    user_feature_counts = raw_events.groupBy(*USER_FEATURE_KEY).agg(
        count("*").alias("rows"),
        count_if(parse_time("event_time").isNull()).alias("bad_time"),
        count_if(~col("event_type").eqNullSafe(ENGAGEMENT)).alias("other_event_type"),
    )
    row_checks = ["bad_time", "other_event_type"]
    feature_counts = (
        _flag_unmatched(user_feature_counts, raw_users, "user_id")
        .groupBy("feature")
        .agg(
            *[F.sum(name).alias(name) for name in ["rows", *row_checks]],
            sum_if(isnull("user_id"), "rows").alias("null_user"),
            sum_if(col("unlisted"), "rows").alias("no_account"),
        )
    )
    checks = {
        **{name: F.sum(name) for name in ["null_user", "no_account", *row_checks]},
        "null_feature": sum_if(isnull("feature"), "rows"),
        "unlisted_feature": sum_if(col("unlisted"), "rows"),
    }
    return _summarise_checks(
        _flag_unmatched(feature_counts, catalog, "feature"), checks
    )


def _audit_users(raw_users: DataFrame) -> DataFrame:
    is_invalid_type = isnull("user_type") | ~col("user_type").isin(
        TRIAL, PAID, ENTERPRISE
    )
    account_counts = raw_users.groupBy("user_id").agg(
        count("*").alias("rows"),
        count_if(is_invalid_type).alias("bad_types"),
        count_if(parse_date("signup_date").isNull()).alias("bad_dates"),
    )
    checks = {
        "account_null_id": sum_if(isnull("user_id"), "rows"),
        "account_repeated": sum_if(col("user_id").isNotNull(), col("rows") - 1),
        "account_bad_type": F.sum("bad_types"),
        "account_bad_date": F.sum("bad_dates"),
    }
    return _summarise_checks(account_counts, checks)


def _flag_unmatched(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Add an ``unlisted`` flag for rows whose non-null ``join_key`` has no match in ``lookup``."""
    lookup_keys = lookup.select(join_key, lit(True).alias("listed")).distinct()
    return df.join(lookup_keys, join_key, "left").withColumn(
        "unlisted", col(join_key).isNotNull() & isnull("listed")
    )


def _summarise_checks(group_counts: DataFrame, checks: dict[str, Column]) -> DataFrame:
    totals = group_counts.agg(
        default_if_missing(F.sum("rows")).alias("checked_rows"),
        *[
            default_if_missing(failure_count).alias(name)
            for name, failure_count in checks.items()
        ],
    )
    return totals.unpivot(
        "checked_rows", list(checks), "check_name", "failing_rows"
    ).select("check_name", "checked_rows", "failing_rows")
