"""Feature co-adoption: pairwise co-occurrence counts and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
)

from tierwise.functions.measures import safe_percent
from tierwise.functions.series import USER_FEATURE_KEY
from tierwise.functions.tiers import DEFAULT_TIER_RULES, Tier, TierRules, reached_tier
from tierwise.operators.activity import lifetime_totals
from tierwise.operators.tiers import pair_tiers
from tierwise.session import checkpoint, get_shuffle_partitions

# Maximum features per slice. Each slice is one row, paired with the full feature set.
SLICE_FEATURES = 64


def feature_sets(pairs: DataFrame) -> DataFrame:
    """Collect ``pairs`` into a sorted ``features`` array per user."""
    return pairs.groupBy("user_id").agg(
        sort_array(collect_list("feature")).alias("features")
    )


def count_cooccurrences(user_features: DataFrame) -> DataFrame:
    """Count shared users (``users_both``) per co-occurring feature pair, including self-pairs.

    Identical feature sets are aggregated first, so pairs are generated once per distinct set and
    the cost scales with the number of distinct sets rather than users. Large sets are split into
    slices to distribute pair generation across tasks.
    """
    slice_starts = sequence(
        lit(1), greatest(size("features"), lit(1)), lit(SLICE_FEATURES)
    )
    return (
        user_features.groupBy("features")
        .count()
        .withColumn("start", explode(slice_starts))
        .repartition(get_shuffle_partitions(user_features), "features", "start")
        .withColumn("feature_a", explode(F.slice("features", "start", SLICE_FEATURES)))
        .withColumn("feature_b", explode("features"))
        .groupBy("feature_a", "feature_b")
        .agg(F.sum("count").alias("users_both"))
    )


def feature_co_adoption(
    usage: DataFrame,
    min_tier: Tier = Tier.POWER_USER,
    rules: TierRules = DEFAULT_TIER_RULES,
) -> DataFrame:
    """Return the percentage of users reaching ``min_tier`` in one feature who also do in another."""
    adopters = pair_tiers(usage, rules).filter(reached_tier(min_tier))
    # The self-pair always has the highest count, which equals the feature's total adopters.
    adopter_count = F.max("users_both").over(Window.partitionBy("feature_a"))
    return (
        count_cooccurrences(feature_sets(adopters))
        .select(
            "feature_a",
            "feature_b",
            adopter_count.alias("power_users_a"),
            col("users_both").alias("power_users_both"),
        )
        .filter("feature_a != feature_b")
        .withColumn(
            "co_adoption_pct", safe_percent("power_users_both", "power_users_a")
        )
    )


def feature_bundles(
    usage: DataFrame,
    min_support: float = 0.002,
    min_users: int = 2,
    rules: TierRules = DEFAULT_TIER_RULES,
) -> DataFrame:
    """Mine frequent itemsets of two or more features adopted beyond first use, using FP-growth.

    An itemset needs at least ``min_users`` users and ``min_support`` of all adopters.
    """
    pairs = lifetime_totals(usage).filter(col("total_uses") >= rules.occasional_uses)
    adopted = checkpoint(pairs.select(*USER_FEATURE_KEY))
    adopter_count = adopted.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(Fraction(str(min_support)) * adopter_count))
    # Infrequent features cannot be in a bundle. Dropping them bounds each user's set, even with
    # millions of invalid names. At most (mean set size / min_support) features are frequent.
    frequent_features = (
        adopted.groupBy("feature").count().filter(col("count") >= min_count).collect()
    )
    is_frequent = col("feature").isin([row.feature for row in frequent_features])
    baskets = feature_sets(adopted.filter(is_frequent)).select("features")
    baskets = checkpoint(baskets.filter(size("features") >= 2))
    basket_count = baskets.count()
    # FPGrowth's threshold is ceil(minSupport * basket_count); subtracting 0.5 yields `min_count`.
    fp_growth = FPGrowth(
        itemsCol="features",
        minSupport=(min_count - 0.5) / max(basket_count, min_count),
        numPartitions=get_shuffle_partitions(baskets),
    )
    itemsets = fp_growth.fit(
        baskets if basket_count >= min_count else baskets.limit(0)
    ).freqItemsets
    return itemsets.filter(size("items") >= 2).select(
        sort_array("items").alias("bundle"),
        size("items").cast("long").alias("bundle_size"),
        col("freq").alias("user_count"),
        (col("freq") / adopter_count).alias("support"),
    )
