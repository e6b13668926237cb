"""Recommend unused features with item-based collaborative filtering.

A candidate's score is its popularity (the share of all users who use it) plus an affinity from each
feature the user already uses: how much higher that share is among that feature's users. Affinities
are computed and joined in Spark as a sparse table, so the catalog can be of any size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from tierwise.functions.dates import days_between
from tierwise.functions.series import row_number_over
from tierwise.operators.activity import lifetime_totals
from tierwise.operators.coadoption import count_cooccurrences
from tierwise.operators.timeline import with_as_of
from tierwise.session import checkpoint
from tierwise.sources.store import Table, TableStore

AFFINITIES = Table("affinities")
SUGGESTIONS = Table("suggestions")

# An affinity requires co-occurrences to exceed the expected count by this many standard deviations.
SIGNIFICANCE_THRESHOLD = 2
# Smoothing prior: shrinks an affinity as if its source feature had this many extra average users.
PRIOR_USERS = 10


def compute_feature_popularity(user_features: DataFrame) -> DataFrame:
    """Return each ``feature`` with its user count (``users``) and ``share`` of all users."""
    user_counts = (
        user_features.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    total_users = user_features.agg(count("*")).scalar()
    return user_counts.toDF("feature", "users").withColumn(
        "share", col("users") / total_users
    )


def compute_affinities(user_features: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the ``weight`` of each significant affinity from ``feature_a`` to ``feature_b``."""
    expected = col("users_a") * col("share_b")
    excess = col("users_both") - expected
    return (
        count_cooccurrences(user_features)
        .filter("feature_a != feature_b AND users_both > 1")
        .join(popularity.toDF("feature_a", "users_a", "share_a"), "feature_a")
        .join(popularity.toDF("feature_b", "users_b", "share_b"), "feature_b")
        .filter(excess > SIGNIFICANCE_THRESHOLD * sqrt(expected * (1 - col("share_b"))))
        .withColumn("weight", excess / (col("users_a") + PRIOR_USERS))
        .select("feature_a", "feature_b", "share_b", "weight")
    )


def recommend_features(
    user_features: DataFrame, popularity: DataFrame, affinities: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's ``top_k`` unused features, as ``place`` (rank) and ``feature``.

    Features without an affinity are scored on popularity alone, so only the most popular unused
    ones can rank in the top k. This avoids cross joining users with the full catalog.
    """
    entry = struct((-col("share")).alias("order"), "feature", "share")
    ranking = popularity.agg(sort_array(collect_list(entry))).scalar()
    with_top_features = user_features.withColumn(
        "leading", F.slice(ranking, 1, size("features") + top_k)
    )
    unused = F.filter(
        "leading", lambda item: ~array_contains("features", item["feature"])
    )
    popular = with_top_features.select(
        "user_id", inline(F.slice(unused, 1, top_k))
    ).drop("order")
    used = user_features.select("user_id", explode("features").alias("feature_a"))
    candidates = (
        used.join(affinities, "feature_a")
        .select("user_id", "feature_b", "share_b", "weight")
        .toDF("user_id", "feature", "share", "weight")
        .unionByName(popular, allowMissingColumns=True)
        .unionByName(used.toDF("user_id", "feature"), allowMissingColumns=True)
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    score = F.max("share") + coalesce(
        F.sum(col("weight").cast("decimal(8, 7)")), lit(0)
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "feature")
    return (
        candidates.groupBy("user_id", "feature")
        .agg(score.alias("score"), bool_or(isnull("share")).alias("tried"))
        .filter(~col("tried"))
        .select("user_id", row_number_over(rank_window).alias("place"), "feature")
        .filter(col("place") <= top_k)
    )


def next_feature_recommendations(
    usage: DataFrame,
    catalog: DataFrame,
    store: TableStore,
    top_k: int = 3,
    holdout_days: int = 60,
) -> DataFrame:
    """Write and return `SUGGESTIONS` as of ``holdout_days`` before the end of the log.

    ``hit`` is 1 if the user tried the feature during the holdout period. With no holdout, the
    recommendations are current. Also writes the underlying `AFFINITIES`.
    """
    before_holdout = days_between("first_use_date", "as_of") >= holdout_days
    pairs = with_as_of(lifetime_totals(usage).drop("total_uses"), "last_use_date")
    user_features = checkpoint(
        pairs.join(catalog, "feature", "semi")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(when(before_holdout, col("feature")))).alias(
                "features"
            ),
            collect_list(when(~before_holdout, col("feature"))).alias("tried_later"),
        )
        .filter(size("features") > 0)
    )
    popularity = checkpoint(compute_feature_popularity(user_features))
    hit = array_contains("tried_later", col("feature")).cast("long").alias("hit")
    with store.commit() as commit:
        affinities = commit.replace(
            AFFINITIES, compute_affinities(user_features, popularity)
        )
        suggestions = recommend_features(
            user_features, popularity, affinities, top_k
        ).join(user_features.drop("features"), "user_id")
        commit.replace(
            SUGGESTIONS, suggestions.select("user_id", "place", "feature", hit)
        )
    return store.read(SUGGESTIONS)
