"""Jobs that build the six core reports individually or publish them as a set."""

from collections.abc import Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierwise import publishing
from tierwise.operators import activity, funnel, rolling, tiers, trends
from tierwise.operators.funnel import REACH_COLUMNS
from tierwise.plans.inputs import (
    event_table,
    open_store,
    get_tier_rules,
    read_usage_log,
    read_user_accounts,
    user_table,
)
from tierwise.session import new_work_folder
from tierwise.settings import (
    Settings,
    SettingsError,
    Source,
    read_toml,
    resolve_settings,
)
from tierwise.sources.store import TableStore

EXAMPLE_RUNS = tuple(sorted(Path(__file__).with_name("runs").glob("*.toml")))


def first_use_summary(
    spark: SparkSession, source: Source, ordered: bool = False
) -> DataFrame:
    """Summarise first use, last use and total usage per user and feature."""
    return activity.first_use_summary(read_usage_log(spark, source), ordered=ordered)


def weekly_usage(
    spark: SparkSession, source: Source, ordered: bool = False
) -> DataFrame:
    """Count events per user, feature and active week, with a running total."""
    return trends.weekly_usage(read_usage_log(spark, source), ordered=ordered)


def weekly_trend(
    spark: SparkSession, source: Source, ordered: bool = False
) -> DataFrame:
    """Compute the usage delta, trend and growth streak per user, feature and active week."""
    return trends.weekly_trend(read_usage_log(spark, source), ordered=ordered)


def daily_rolling_usage(
    spark: SparkSession, source: Source, ordered: bool = False
) -> DataFrame:
    """Compute daily usage per user and feature, with rolling means over 3, 7 and 14 active days."""
    return rolling.daily_rolling_usage(read_usage_log(spark, source), ordered=ordered)


def tier_classification(
    spark: SparkSession, source: Source, ordered: bool = False
) -> DataFrame:
    """Return each user's tier per feature, with their latest trend and usage rank."""
    return tiers.tier_classification(
        read_usage_log(spark, source), get_tier_rules(source), ordered
    )


def adoption_funnel(
    spark: SparkSession, source: Source, ordered: bool = False
) -> DataFrame:
    """Compute the number of users reaching each tier and trial-user conversion, per feature."""
    events = read_usage_log(spark, source)
    users = read_user_accounts(spark, source)
    return funnel.adoption_funnel(
        events, users, ordered=ordered, rules=get_tier_rules(source)
    )


def publish_reports(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish all six reports, resuming any interrupted run, and return their control totals."""
    settings = resolve_settings(source)
    store = open_store(spark, out_dir, "reports")
    events = event_table(spark, source)
    users = user_table(spark, source)
    return publishing.publish_reports(
        events,
        users,
        store,
        settings.rules,
        settings.events,
        settings.users,
        settings.as_of,
    )


def configured_adoption_run(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    runs: Sequence[str | Path] = EXAMPLE_RUNS,
) -> DataFrame:
    """Publish tiers and the funnel for each settings file, and return key funnel metrics.

    Each run is named after its file, takes all its settings from it, and writes to a store of that
    name in ``out_dir``. Settings and columns of all runs are validated before the first one starts.
    """
    data_dir = resolve_settings(source).data_dir
    settings_by_run = {
        Path(path).stem: Settings.parse(data_dir, read_toml(path)) for path in runs
    }
    if not runs or len(settings_by_run) < len(runs):
        raise SettingsError("Give one or more settings files with different names")
    inputs = {
        name: (read_usage_log(spark, settings), read_user_accounts(spark, settings))
        for name, settings in settings_by_run.items()
    }
    out_dir = out_dir or new_work_folder(spark, "configured-runs")
    summary_columns = [
        "feature",
        "total_uses",
        *REACH_COLUMNS,
        "pct_to_power_user",
        "power_user_rank",
    ]
    funnels = []
    for name, settings in settings_by_run.items():
        store = TableStore(spark, f"{out_dir}/{name}")
        published_funnel = publishing.publish_configured(
            *inputs[name], store, settings.rules
        )
        funnels.append(
            published_funnel.select(lit(name).alias("run_name"), *summary_columns)
        )
    return reduce(DataFrame.union, funnels)
