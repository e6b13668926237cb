"""Test that models outperform simple baselines on holdout data without data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from tests.builders import (
    accounts,
    catalog,
    day,
    log,
    make_daily_events,
    collect_sorted_rows,
    make_weekly_events,
)
from tests.comparison import run_query
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.models import (
    activation,
    churn,
    forecast,
    personas,
    propensity,
    recommendations,
)
from tierwise.models.classifier import load_model, with_score
from tierwise.operators.sequence import attach_first_use
from tierwise.operators.timeline import filter_as_of
from tierwise.plans import predictions as jobs
from tierwise.plans.inputs import feature_catalog, read_usage_log


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    u_statistic = ranks[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def build_usage_matrix(data_dir):
    counts = run_query(
        data_dir,
        """SELECT user_id, feature, total_uses
           FROM pair_counts SEMI JOIN feature_catalog USING (feature)""",
    )
    return pd.DataFrame(counts).pivot(index=0, columns=1, values=2).fillna(0)


def get_untried_features(data_dir):
    """Return each user's untried features at the cutoff and the features first used after it.

    The cutoff is 60 days before the log ends. Untried features are sorted most popular first.
    """
    tried = defaultdict(set)
    tried_later = defaultdict(set)
    for user, feature, used_by_cutoff in run_query(
        data_dir,
        """SELECT user_id, feature, first_use_date <= as_of - 60
           FROM log_end, pair_counts SEMI JOIN feature_catalog USING (feature)""",
    ):
        (tried if used_by_cutoff else tried_later)[user].add(feature)
    user_counts = Counter(
        feature for features in tried.values() for feature in features
    )
    popular = sorted(user_counts, key=lambda feature: (-user_counts[feature], feature))
    return {
        user: [f for f in popular if f not in used] for user, used in tried.items()
    }, tried_later


def seasonal_naive_forecast(data_dir):
    """Return actual and baseline usage for each feature and holdout date.

    The baseline is the usage on the same weekday in the last week of the training period.
    """
    return run_query(
        data_dir,
        """SELECT feature, as_of - 28 + ahead::INT,
                  count(*) FILTER (event_date = as_of - 28 + ahead::INT),
                  count(*) FILTER (event_date = as_of - 34 + (ahead::INT - 1) % 7)
           FROM log_end, range(1, 29) days (ahead), uses SEMI JOIN feature_catalog USING (feature)
           GROUP BY 1, 2 HAVING bool_or(event_date <= as_of - 28) ORDER BY 1, 2""",
    )


def corrupt_holdout_period(events, days):
    """Reassign all events in the last ``days`` days to a single synthetic user-feature pair."""
    end_date = events.agg(F.max(col("event_time").cast("date"))).first()[0]
    in_holdout = datediff(lit(end_date), "event_time") < days
    return events.withColumns(
        {
            "user_id": when(in_holdout, "newcomer").otherwise(col("user_id")),
            "feature": when(in_holdout, "search").otherwise(col("feature")),
        }
    )


def test_propensity_scores_recent_pairs(spark, data_dir):
    expected = run_query(
        data_dir,
        """SELECT user_id, feature, count(*) FILTER (event_date - first_use_date <= 13),
                  if(max(as_of - first_use_date) < 90, NULL, (
                      count(*) FILTER (event_date - first_use_date <= 90) >= 25
                      AND count(DISTINCT week_start) FILTER (event_date - first_use_date <= 90) >= 5
                  )::INT)
           FROM log_end, uses JOIN pair_counts USING (user_id, feature)
           WHERE as_of - first_use_date BETWEEN 13 AND 179 GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    scored = collect_sorted_rows(jobs.power_user_propensity(spark, data_dir))
    assert [row[:4] for row in scored] == expected
    assert all(0 <= row[4] <= 1 for row in scored)


def test_propensity_outperforms_early_usage_baseline(spark, large_dir):
    scored = jobs.power_user_propensity(spark, large_dir).dropna()
    early_uses, label, score = np.array(
        collect_sorted_rows(scored, "early_uses", "label", "score")
    ).T
    assert compute_auc(score, label) > compute_auc(early_uses, label)
    assert ((score - label) ** 2).mean() < 0.75 * label.var()


def test_saved_propensity_model_ignores_events_after_day_13(spark, medium_dir, store):
    events = read_usage_log(spark, medium_dir)
    scores = set(
        collect_sorted_rows(
            propensity.power_user_propensity(events, store), *USER_FEATURE_KEY, "score"
        )
    )
    early_events = (
        attach_first_use(events)
        .where("days_since_first_use <= 13")
        .select(events.columns)
    )
    rescored = with_score(
        propensity.build_propensity_inputs(early_events), load_model(store)
    )
    assert scores <= set(collect_sorted_rows(rescored, *USER_FEATURE_KEY, "score"))


def test_churn_risk_scores_pairs_active_at_cutoff(spark, data_dir):
    expected = run_query(
        data_dir,
        """SELECT user_id, feature,
                  min(as_of - 30 - event_date) FILTER (event_date <= as_of - 30) AS idle_days,
                  bool_and(event_date <= as_of - 30)::INT
           FROM uses, log_end GROUP BY 1, 2 HAVING idle_days < 28 ORDER BY 1, 2""",
    )
    scored = collect_sorted_rows(jobs.churn_risk_model(spark, data_dir))
    assert [row[:4] for row in scored] == expected
    assert all(0 <= row[4] <= 1 for row in scored)


def test_churn_risk_outperforms_idle_days_baseline(spark, medium_dir):
    scored = jobs.churn_risk_model(spark, medium_dir)
    idle_days, churned, score = np.array(
        collect_sorted_rows(scored, "idle_days", "churned", "score")
    ).T
    assert compute_auc(score, churned) > compute_auc(idle_days, churned) + 0.05
    assert ((score - churned) ** 2).mean() < 0.9 * churned.var()


def test_churn_scores_ignore_events_after_cutoff(spark, small_dir, store):
    def compute_scores(events):
        scored = churn.churn_risk(events, store).collect()
        return {(row.user_id, row.feature): row.score for row in scored}

    events = read_usage_log(spark, small_dir)
    assert compute_scores(corrupt_holdout_period(events, 30)) == pytest.approx(
        compute_scores(events)
    )


def test_current_churn_scores_match_later_backtest(spark, small_dir, store):
    events = read_usage_log(spark, small_dir)
    [(cutoff,)] = run_query(small_dir, "SELECT as_of - 30 FROM log_end")
    current = collect_sorted_rows(
        churn.churn_risk(filter_as_of(events, cutoff), store, holdout_days=0)
    )
    backtest = collect_sorted_rows(churn.churn_risk(events, store))
    assert [row[:4] for row in current] == [(*row[:3], None) for row in backtest]
    assert [row[4] for row in current] == pytest.approx([row[4] for row in backtest])


def test_personas_are_converged_deterministic_and_persisted(spark, data_dir, store):
    usage = build_usage_matrix(data_dir)
    usage_shares = usage.div(usage.sum(axis=1), axis=0).to_numpy()
    events = read_usage_log(spark, data_dir)
    features = feature_catalog(spark, data_dir)
    assignments = collect_sorted_rows(personas.usage_personas(events, features, store))
    users, total_uses, persona, distance = map(np.array, zip(*assignments))

    centroids = np.array(
        [usage_shares[persona == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((usage_shares[:, None] - centroids) ** 2).sum(axis=2)
    assert dict(zip(users, total_uses)) == usage.sum(axis=1).to_dict()
    assert distance == pytest.approx(distances[np.arange(len(users)), persona])
    assert (distances.argmin(axis=1) == persona).mean() >= 0.99
    for cluster_id, size, mean_shares in store.read(personas.PROFILES).collect():
        assert size == (persona == cluster_id).sum()
        assert [mean_shares[feature] for feature in usage.columns] == pytest.approx(
            centroids[cluster_id]
        )
    rerun = personas.usage_personas(events.repartition(3), features, store)
    assert collect_sorted_rows(rerun, "user_id", "persona") == list(zip(users, persona))


def test_personas_have_lower_inertia_than_single_cluster(spark, medium_dir):
    usage = build_usage_matrix(medium_dir)
    usage_shares = usage.div(usage.sum(axis=1), axis=0).to_numpy()
    inertia = jobs.usage_personas(spark, medium_dir).agg(F.sum("distance")).first()[0]
    assert inertia < 0.6 * ((usage_shares - usage_shares.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("mixes", [1, 2, 5])
def test_rare_usage_mixes_get_distinct_personas(store, mixes):
    common = [make_weekly_events(f"u{n}", "search", 1 + n % 3) for n in range(200)]
    rare = [make_weekly_events(f"rare{n}", "search", 50) for n in range(1, mixes)]
    rare += [make_weekly_events(f"rare{n}", "export", n**3) for n in range(1, mixes)]
    assignments = personas.usage_personas(
        log(*common, *rare), catalog("search", "export"), store
    )
    assert {row.persona for row in assignments.collect()} == set(range(mixes))
    assert assignments.agg(F.max("distance")).first()[0] == pytest.approx(0)


def test_recommends_distinct_untried_features_per_user(spark, data_dir):
    untried, tried_later = get_untried_features(data_dir)
    recommended = collect_sorted_rows(
        jobs.next_feature_recommendations(spark, data_dir)
    )
    expected_ranks = [
        (user, n + 1) for user in sorted(untried) for n in range(len(untried[user][:3]))
    ]
    assert [row[:2] for row in recommended] == expected_ranks
    assert len({(user, feature) for user, _, feature, _ in recommended}) == len(
        recommended
    )
    for user, _, feature, hit in recommended:
        assert feature in untried[user]
        assert hit == (feature in tried_later[user])


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    untried, tried_later = get_untried_features(medium_dir)
    baseline_hits = sum(
        len(tried_later[user] & set(untried[user][:3])) for user in untried
    )
    hits = jobs.next_feature_recommendations(spark, medium_dir).where("hit = 1").count()
    assert hits > baseline_hits


def test_recommendations_are_limited_to_available_candidates(store):
    events = log(
        make_daily_events("all", "search", {0: 1}),
        make_daily_events("all", "export", {0: 1}),
        make_daily_events("some", "search", {0: 1}),
        make_daily_events("some", "export", {1: 1}),
        make_daily_events("late", "launched_later", {60: 1}),
    )
    features = catalog("search", "export", "launched_later")
    recommended = recommendations.next_feature_recommendations(events, features, store)
    assert collect_sorted_rows(recommended) == [("some", 1, "export", 1)]


def test_personas_and_recommendations_scale_to_5000_features(store):
    names = [f"feature {n}" for n in range(5000)]
    unique_events = [
        make_daily_events(f"u{n}", name, {0: 1}) for n, name in enumerate(names)
    ]
    shared_events = [
        make_daily_events(f"u{n}", names[n % 7], {0: 2}) for n in range(5000)
    ]
    events = log(
        *unique_events, *shared_events, make_daily_events("u0", names[0], {60: 1})
    )
    features = catalog(*names)
    assignments = personas.usage_personas(events, features, store)
    assert (assignments.count(), assignments.select("persona").distinct().count()) == (
        5000,
        5,
    )
    recommended = recommendations.next_feature_recommendations(events, features, store)
    assert recommended.count() == 3 * 5000
    assert {row.feature for row in recommended.collect()} <= set(names[:7])


def test_cooccurring_feature_ranks_above_more_popular_features(store):
    cooccurring = [
        make_daily_events(f"c{n}", name, {0: 1})
        for n in range(30)
        for name in ("api", "hooks")
    ]
    popular = [
        make_daily_events(f"u{n}", name, {0: 1})
        for n, name in enumerate(["search", "export"] * 40)
    ]
    events = log(*cooccurring, *popular, make_daily_events("new", "api", {0: 1}))
    features = catalog("api", "hooks", "search", "export")
    recommended = recommendations.next_feature_recommendations(
        events, features, store, 3, 0
    )
    ranking = collect_sorted_rows(
        recommended.where("user_id = 'new'"), "place", "feature"
    )
    assert ranking == [(1, "hooks"), (2, "export"), (3, "search")]


@pytest.mark.parametrize("weeks_back", [13, 50])
def test_older_history_affects_forecast(weeks_back):
    def predict_next_monday(*extra_events):
        events = log(
            make_daily_events("u", "search", dict.fromkeys(range(364), 1)),
            *extra_events,
        )
        predictions = forecast.feature_usage_forecast(
            events, catalog("search"), 1, holdout_days=0
        )
        return predictions.first().predicted_uses

    assert predict_next_monday() == pytest.approx(1)
    assert (
        predict_next_monday(
            make_daily_events("u", "search", {364 - 7 * weeks_back: 50})
        )
        > 1.1
    )


def test_forecast_covers_every_launched_feature_and_date(spark, data_dir):
    predictions = collect_sorted_rows(jobs.feature_usage_forecast(spark, data_dir))
    assert [row[:3] for row in predictions] == [
        row[:3] for row in seasonal_naive_forecast(data_dir)
    ]
    assert all(0 <= row[3] < np.inf for row in predictions)


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    predictions = collect_sorted_rows(jobs.feature_usage_forecast(spark, medium_dir))
    baseline = seasonal_naive_forecast(medium_dir)
    naive_error = sum(abs(actual - naive) for *_, actual, naive in baseline)
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in predictions)
        < 0.9 * naive_error
    )


def test_forecast_ignores_events_after_cutoff(spark, small_dir):
    def predict_usage(events):
        rows = forecast.feature_usage_forecast(
            events, feature_catalog(spark, small_dir)
        ).collect()
        return {(row.feature, row.event_date): row.predicted_uses for row in rows}

    events = read_usage_log(spark, small_dir)
    assert predict_usage(corrupt_holdout_period(events, 28)) == pytest.approx(
        predict_usage(events)
    )


def test_forecast_extrapolates_weekly_seasonality():
    pattern = {offset: 10 if offset % 7 < 5 else 2 for offset in range(28)}
    predictions = forecast.feature_usage_forecast(
        log(make_daily_events("u", "search", pattern)),
        catalog("search"),
        horizon_days=7,
        holdout_days=0,
    )
    dates, actual, predicted = zip(*collect_sorted_rows(predictions.drop("feature")))
    assert (dates, actual) == (tuple(day(28 + n) for n in range(7)), (None,) * 7)
    assert predicted == pytest.approx([10] * 5 + [2] * 2)


def test_matching_separates_treatment_effect_from_selection_bias():
    """Simulate trial users where high engagement increases both adoption and retention.

    Only ``tour`` has a causal effect, adding 3 active days.
    """
    rng = random.Random(1)
    events = [make_daily_events("clock", "search", {0: 1, 90: 1})]
    users = []
    for user in map(str, range(1500)):
        is_engaged = rng.random() < 0.5
        tried = [
            feature
            for feature in ("tour", "theme")
            if rng.random() < (0.7 if is_engaged else 0.2)
        ]
        active_days = (
            (12 if is_engaged else 2) + 3 * ("tour" in tried) + rng.randrange(4)
        )
        users.append((user, "trial", day(0)))
        events += [make_daily_events(user, feature, {1: 1}) for feature in tried]
        events.append(make_daily_events(user, "search", {0: 20 if is_engaged else 4}))
        events.append(
            make_daily_events(user, "search", {14 + n: 1 for n in range(active_days)})
        )

    estimate = activation.activation_effect_estimate(log(*events), accounts(*users))
    effects = {row.feature: row for row in estimate.collect()}
    assert effects["tour"].naive_difference > 7
    assert effects["tour"].effect_low < 3 < effects["tour"].effect_high
    assert effects["theme"].naive_difference > 4
    assert effects["theme"].effect_low < 0 < effects["theme"].effect_high
    assert effects["theme"].standard_error < 0.15
    assert (effects["search"].other_users, effects["search"].adjusted_effect) == (
        0,
        None,
    )


def test_effect_estimate_matches_reference_implementation(spark, data_dir):
    cohort = run_query(
        data_dir,
        """SELECT date_trunc('quarter', signup_date),
                  list(feature) FILTER (event_date - signup_date BETWEEN 0 AND 13),
                  count(DISTINCT event_date) FILTER (event_date - signup_date BETWEEN 14 AND 73)
           FROM log_end, accounts LEFT JOIN uses USING (user_id)
           WHERE user_type = 'trial'
             AND signup_date BETWEEN (SELECT min(event_date) FROM uses) AND as_of - 73
           GROUP BY user_id, signup_date""",
    )
    estimates = jobs.activation_effect_estimate(spark, data_dir).collect()
    assert {row.feature for row in estimates} == {
        f for _, used, _ in cohort for f in used or []
    }
    for row in estimates:
        treated, controls = [], defaultdict(list)
        for quarter, used, outcome in cohort:
            other_uses = [feature for feature in used or [] if feature != row.feature]
            stratum = (
                quarter,
                min(len(set(other_uses)), 4),
                (len(other_uses) + 1).bit_length(),
            )
            if row.feature in (used or []):
                treated.append((stratum, outcome))
            else:
                controls[stratum].append(outcome)
        control_outcomes = [
            outcome for outcomes in controls.values() for outcome in outcomes
        ]
        effects = [
            outcome - np.mean(controls[s])
            for s, outcome in treated
            if len(controls[s]) >= 2
        ]
        naive_difference = np.mean([outcome for _, outcome in treated]) - np.mean(
            control_outcomes
        )
        assert row[1:4] == (len(treated), len(control_outcomes), len(effects))
        assert row[4:6] == pytest.approx(
            (naive_difference, np.mean(effects) if effects else None)
        )
