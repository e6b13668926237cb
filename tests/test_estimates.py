"""Tests that approximate results stay within their error bounds."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import catalog, day, log, make_daily_events, collect_sorted_rows
from tests.comparison import run_query
from tierwise.operators import estimates
from tierwise.plans import estimates as jobs
from tierwise.plans.inputs import read_usage_log


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users_from_stored_sketches(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT feature, grain, min(if(grain = 'all', event_date, period)), count(*),
                  count(DISTINCT user_id)
           FROM uses u, (VALUES ('week', u.week_start), ('all', NULL),
                                ('month', date_trunc('month', u.event_date)::DATE)
                        ) periods (grain, period)
           GROUP BY feature, grain, period ORDER BY ALL""",
    )
    estimated = collect_sorted_rows(jobs.approx_active_users(spark, data_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    exact_counts = np.array([row[4] for row in exact])
    error = np.abs(np.array([row[4] for row in estimated]) - exact_counts)
    assert (error <= np.maximum(0.05 * exact_counts, 2)).all()


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT feature, 'total_uses', list(total_uses) FROM pair_counts GROUP BY 1
           UNION ALL
           SELECT feature, 'gap_seconds', list(gap) FROM (
               SELECT feature, date_diff('second', lag(event_time) OVER pair, event_time) AS gap
               FROM uses WINDOW pair AS (PARTITION BY user_id, feature ORDER BY event_time)
           ) WHERE gap IS NOT NULL GROUP BY 1 ORDER BY 1, 2""",
    )
    estimated = collect_sorted_rows(jobs.approx_usage_percentiles(spark, data_dir))
    for (*key, count, p50, p90, p99), (*exact_key, values) in zip(
        estimated, exact, strict=True
    ):
        values = np.array(values)
        assert (key, count) == (exact_key, len(values))
        for quantile, value in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            assert value in values
            assert (values < value).mean() <= quantile + 0.005
            assert (values <= value).mean() >= quantile - 0.005


def test_audience_overlap(spark, data_dir):
    audiences = run_query(
        data_dir,
        """SELECT feature, list(user_id) FROM pair_counts SEMI JOIN feature_catalog USING (feature)
           GROUP BY 1 ORDER BY 1""",
    )
    estimated = collect_sorted_rows(jobs.approx_audience_overlap(spark, data_dir))
    audience_pairs = combinations(audiences, 2)
    for row, ((a, users_a), (b, users_b)) in zip(
        estimated, audience_pairs, strict=True
    ):
        union_size = len({*users_a} | {*users_b})
        overlap_size = len({*users_a} & {*users_b})
        assert row[:2] == (a, b)
        assert row[2:] == pytest.approx(
            (union_size, overlap_size), abs=0.04 * union_size
        )
        assert 0 <= row[3] <= row[2]


def test_audience_overlap_when_cardinality_exceeds_sketch_size(spark):
    def make_audience_df(feature, start, end):
        return (
            spark.range(start, end).toDF("user_id").withColumn("feature", lit(feature))
        )

    usage = make_audience_df("a", 0, 300_000).union(
        make_audience_df("b", 200_000, 400_000)
    )
    [(_, _, union_size, overlap_size)] = collect_sorted_rows(
        estimates.approx_audience_overlap(usage, catalog("a", "b"))
    )
    assert (union_size, overlap_size) == pytest.approx((400_000, 100_000), abs=16_000)


def test_active_users_counts_empty_id_and_deduplicates_returning_users():
    events = log(
        make_daily_events("", "search", {0: 1, 1: 1}),
        make_daily_events("u", "search", {1: 2}),
    )
    users = estimates.approx_active_users(estimates.daily_user_sketches(events))
    assert ("search", "week", day(0), 4, 2) in collect_sorted_rows(users)


def test_sampled_funnel_counts_are_about_ten_percent_of_totals(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT feature, count(user_id), count(*) FILTER (adoption_tier = 'power_user')
           FROM feature_catalog LEFT JOIN pairs USING (feature) GROUP BY 1 ORDER BY 1""",
    )
    sampled = collect_sorted_rows(jobs.sampled_funnel(spark, data_dir))
    for (feature, *counts, rate), (exact_feature, *totals) in zip(
        sampled, exact, strict=True
    ):
        assert feature == exact_feature
        assert (rate is None) == (counts[0] == 0)
        for count, total in zip(counts, totals):
            assert count <= total
            assert abs(count - total / 10) <= 3 + 1.5 * total**0.5


def test_user_sampling_is_deterministic_and_keeps_all_events_per_user(spark, small_dir):
    def count_events_by_user(events):
        return set(collect_sorted_rows(events.groupBy("user_id").count()))

    events = read_usage_log(spark, small_dir)
    sample = count_events_by_user(estimates.sample_users(events, 0.3))
    assert set() < sample < count_events_by_user(events)
    assert sample == count_events_by_user(
        estimates.sample_users(events.repartition(5), 0.3)
    )
    assert sample != count_events_by_user(estimates.sample_users(events, 0.3, seed=1))
