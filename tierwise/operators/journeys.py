"""Cross-feature user journeys: sessionization, path analysis and ordered funnels.

These operators order each user's events by time, but a high-volume user's events are only sorted
one day at a time. Activity that spans midnight is merged afterwards, from a few rows per day.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    inline,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tierwise.functions.dates import to_event_date
from tierwise.functions.series import USER_FEATURE_KEY, cumulative_window
from tierwise.operators.skew import detect_skewed_keys
from tierwise.session import (
    ROWS_PER_TASK,
    checkpoint,
    partitioned_checkpoint,
    estimate_partitions,
)

# Users with up to this many events can be partitioned by user alone without causing skew.
HEAVY_USER_ROWS = ROWS_PER_TASK // 100
SESSION_GAP_SECONDS = 1800
WORKFLOW = ("search", "reporting", "export")
WORKFLOW_SECONDS = 14 * 86_400


def usage_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Sessionize each user's events across all features, splitting at gaps over ``gap_seconds``.

    Each day is sessionized independently. Only partial sessions within one gap of midnight can
    belong to a longer session, and they are merged using just their time spans. ``tasks`` is the
    number of partitions; if omitted, the events are counted first to estimate it.
    """
    gap = timedelta(seconds=gap_seconds)
    tasks = tasks or estimate_partitions(events)
    # Events in the same gap-sized tumbling window always belong to the same session.
    time_bucket = F.window("event_time", f"{gap_seconds} seconds")["start"]
    bucketed_events = (
        _repartition_by_user_and_day(events, tasks)
        .groupBy(*USER_FEATURE_KEY, "day", time_bucket)
        .agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            count("*").alias("uses"),
        )
    )
    partial_key = ["user_id", "day", "part_start"]
    session_key = ["user_id", "session_start"]
    partial_window = Window.partitionBy(*partial_key)
    session_aggs = {
        "session_end": F.max("end"),
        "session_uses": F.sum("uses"),
        "features_used": count("feature"),
    }
    is_interior = to_event_date(col("part_start") - gap) == to_event_date(
        col("session_end") + gap
    )
    partial_sessions = checkpoint(
        _with_run_start(
            bucketed_events, Window.partitionBy("user_id", "day"), gap, "part_start"
        )
        .groupBy(*partial_key, "feature")
        .agg(F.max("end").alias("end"), F.sum("uses").alias("uses"))
        .withColumns(
            {name: agg.over(partial_window) for name, agg in session_aggs.items()}
        )
        .withColumn("first_feature", F.min("feature").over(partial_window))
        # A partial session away from the day boundaries is complete, so keep only one of its rows.
        .filter(~is_interior | col("feature").eqNullSafe(col("first_feature")))
        .drop("first_feature")
    )
    boundary_rows = partial_sessions.filter(~is_interior).repartition(
        tasks, *partial_key
    )
    spans = boundary_rows.groupBy(*partial_key).agg(
        F.min("part_start").alias("start"), F.max("end").alias("end")
    )
    sessionized_spans = _with_run_start(
        spans.repartition(tasks, "user_id"),
        Window.partitionBy("user_id"),
        gap,
        "session_start",
    )
    boundary_sessions = (
        boundary_rows.join(sessionized_spans.drop("start", "end"), partial_key)
        .repartition(tasks, *session_key, "feature")
        .groupBy(*session_key, "feature")
        .agg(F.max("end").alias("end"), F.sum("uses").alias("uses"))
        .repartition(tasks, *session_key)
        .groupBy(*session_key)
        .agg(*[agg.alias(name) for name, agg in session_aggs.items()])
    )
    interior_sessions = partial_sessions.filter(is_interior).withColumnRenamed(
        "part_start", "session_start"
    )
    return interior_sessions.select(*session_key, *session_aggs).unionByName(
        boundary_sessions
    )


def _repartition_by_user_and_day(
    events: DataFrame, tasks: int, split: Column | bool = True
) -> DataFrame:
    """Repartition events by user and an added ``day`` column, null where ``split`` is false."""
    day = when(lit(split), to_event_date("event_time"))
    # A constant partition key would stop Spark from recognizing that a user's rows are co-located.
    partition_keys = ["user_id"] if split is False else ["user_id", day]
    return events.repartition(tasks, *partition_keys).withColumn("day", day)


def _with_run_start(
    spans: DataFrame, group: WindowSpec, gap: timedelta, output_col: str
) -> DataFrame:
    """Add the start time of each span's run. A new run begins after inactivity over ``gap``."""
    time_window = group.orderBy("start", "end")
    previous_end = F.max("end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked_spans = spans.withColumn(
        output_col, when(_exceeds_gap(previous_end, gap), col("start"))
    )
    return marked_spans.withColumn(
        output_col, F.max(output_col).over(cumulative_window(time_window))
    )


def _exceeds_gap(previous: Column, gap: timedelta) -> Column:
    return coalesce(col("start") - previous > gap, lit(True))


def session_paths(
    events: DataFrame,
    max_stops: int = 3,
    gap_seconds: int = SESSION_GAP_SECONDS,
    tasks: int | None = None,
    heavy_rows: int = HEAVY_USER_ROWS,
) -> DataFrame:
    """Count the occurrences of every path of up to ``max_stops`` stops within a session.

    A stop is a run of consecutive events for one feature; timestamp ties are broken by feature
    name. ``entries`` and ``exits`` count the occurrences that start and end a session, respectively.

    Events are first counted per user to detect skew. Most users are then shuffled once, by user,
    and their paths are counted within the partition. The largest users with over ``heavy_rows``
    events are also partitioned by day: paths in the middle of a day are resolved within that day,
    and only the first and last few stops of each day are merged across days. See `usage_sessions`
    for ``tasks``.
    """
    gap = timedelta(seconds=gap_seconds)
    tasks = tasks or estimate_partitions(events)
    # Any user left unsplit by this cap has less than a tenth of an average partition's events.
    event_counts = events.groupBy("user_id").count()
    max_skewed_keys = 10 * tasks
    is_skewed = detect_skewed_keys(
        event_counts, ["user_id"], "count", heavy_rows, max_skewed_keys
    )
    day_window = Window.partitionBy("user_id", "day")
    user_window = Window.partitionBy("user_id")
    day_order = day_window.orderBy("start", "feature")
    user_order = user_window.orderBy("start", "feature")
    stops = partitioned_checkpoint(
        _repartition_by_user_and_day(
            events, tasks, split=False if is_skewed is None else is_skewed
        )
        .select(*USER_FEATURE_KEY, col("event_time").alias("start"), "day")
        .distinct()
        .withColumn("day_end", F.max("start").over(day_window))
        .withColumns(_session_transition_flags(day_order, "start", gap))
        .filter("opens OR moves")
        .withColumn("before", row_number().over(day_order) - 1)
        .withColumn("after", F.max("before").over(day_window) - col("before"))
        .transform(_with_paths, day_order, max_stops)
    )
    unsplit_stops = stops.filter("day IS NULL")
    split_stops = stops.filter("day IS NOT NULL")
    is_interior = (col("before") > 0) & (col("after") >= max_stops)
    # A day's first stop may continue a session, or even the last stop, from an earlier day.
    corrected_flags = {
        name: when(col("before") == 0, flag).otherwise(col(name))
        for name, flag in _session_transition_flags(user_order, "day_end", gap).items()
    }
    boundary_stops = (
        split_stops.filter((col("before") <= max_stops) | ~is_interior)
        .repartition(tasks, "user_id")
        .withColumns(corrected_flags)
        .filter("opens OR moves")
        .transform(_with_paths, user_order, max_stops)
    )
    merged_stops = split_stops.filter(is_interior).unionByName(
        boundary_stops.filter(~is_interior)
    )
    return (
        _count_paths(unsplit_stops, "user_id", "day")
        .unionByName(_count_paths(merged_stops, "user_id"))
        .groupBy("path")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("user_count"),
            F.sum("entries").alias("entries"),
            F.sum("exits").alias("exits"),
        )
    )


def _count_paths(stops: DataFrame, *user_cols: str) -> DataFrame:
    """Count occurrences, entries and exits by path and ``user_cols``, then drop ``user_cols``."""
    return (
        stops.select(*user_cols, "opens", inline("routes"))
        .groupBy("path", *user_cols)
        .agg(
            count("*").alias("occurrences"),
            count_if("opens").alias("entries"),
            count_if("closes").alias("exits"),
        )
        .drop(*user_cols)
    )


def _session_transition_flags(
    in_time: WindowSpec, end_col: str, gap: timedelta
) -> dict[str, Column]:
    """Return flags for rows that start a session (``opens``) or change feature (``moves``)."""
    return {
        "opens": _exceeds_gap(lag(end_col).over(in_time), gap),
        "moves": col("feature") != lag("feature").over(in_time),
    }


def _with_paths(stops: DataFrame, in_time: WindowSpec, max_stops: int) -> DataFrame:
    """Add ``routes``: each ``path`` starting at the stop, and whether it ``closes`` the session."""
    features = array(
        [lead("feature", offset).over(in_time) for offset in range(max_stops)]
    )
    end_flags = array(
        [lead("opens", offset + 1, True).over(in_time) for offset in range(max_stops)]
    )
    max_length = coalesce(
        nullif(array_position("breaks", True), lit(0)), lit(max_stops)
    )

    def build_path(length: Column) -> Column:
        path = F.slice("features", 1, length)
        ends_session = element_at("breaks", length)
        return struct(path.alias("path"), ends_session.alias("closes"))

    return (
        stops.withColumns({"features": features, "breaks": end_flags})
        .withColumn(
            "routes", transform(sequence(lit(1), max_length.cast("int")), build_path)
        )
        .drop("features", "breaks")
    )


def workflow_funnel(
    events: DataFrame,
    steps: Sequence[str] = WORKFLOW,
    limit_seconds: int = WORKFLOW_SECONDS,
) -> DataFrame:
    """Count how many features in ``steps`` each user used in order within ``limit_seconds``.

    Each step must occur strictly after the previous one. The user's longest chain is reported, with
    ties broken by earliest start, then earliest end. Users without a first step are omitted.

    Chains are built backwards from the last step by prepending each event to the user's next chain.
    """
    if not steps:
        raise ValueError("A workflow needs at least one step")
    event_time = col("event_time")
    step_events = checkpoint(
        events.filter(col("feature").isin(*steps))
        .groupBy("user_id", "event_time")
        .agg(collect_set("feature").alias("features"))
    )

    def prepend_step(feature: str, tail: Column) -> Column:
        chain = coalesce(array_prepend(tail, event_time), array(event_time))
        return when(array_contains("features", feature), chain)

    chains = step_events.withColumn(
        "chain", prepend_step(steps[-1], F.slice(array(event_time), 1, 0))
    )
    for feature in reversed(steps[:-1]):
        extended_chain = prepend_step(feature, col("next")).alias("chain")
        chains = checkpoint(
            _with_next_chain(chains).select(*step_events.columns, extended_chain)
        )
    times_in_limit = F.filter(
        "chain", lambda ts: ts - event_time <= timedelta(seconds=limit_seconds)
    )
    sort_key = struct(
        (-size(times_in_limit)).alias("order"), times_in_limit.alias("times")
    )
    longest_chains = (
        chains.dropna(subset="chain")
        .groupBy("user_id")
        .agg(F.min(sort_key).alias("own"))
    )
    return longest_chains.select(
        "user_id",
        size("own.times").cast("long").alias("steps_reached"),
        element_at("own.times", 1).alias("started_at"),
        element_at("own.times", -1).alias("reached_at"),
    )


def _with_next_chain(chains: DataFrame) -> DataFrame:
    """Add ``next``: the user's earliest chain after each row, on the same day or a later one."""

    def get_next_chain(window: WindowSpec, order_col: str) -> Column:
        later_rows = window.orderBy(desc(order_col)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.min("chain").over(later_rows)

    dated_chains = chains.withColumn("day", to_event_date("event_time"))
    first_per_day = dated_chains.groupBy("user_id", "day").agg(
        F.min("chain").alias("chain")
    )
    later_day_chains = first_per_day.withColumn(
        "carried", get_next_chain(Window.partitionBy("user_id"), "day")
    )
    same_day_chain = get_next_chain(Window.partitionBy("user_id", "day"), "event_time")
    joined = dated_chains.join(later_day_chains.drop("chain"), ["user_id", "day"])
    return joined.withColumn("next", coalesce(same_day_chain, "carried"))
