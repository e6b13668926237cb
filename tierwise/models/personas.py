"""Cluster users into personas by their usage distribution across catalog features.

Implements k-means, initialized from each user's most-used feature. MLlib's k-means does not accept
initial centroids and samples them far apart, which here selects the few heavy users of rare
features and makes the clusters depend on partitioning. Each iteration is a single aggregation that
returns one row per persona and feature.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tierwise.models.matrices import matrix_literal
from tierwise.operators.activity import lifetime_totals
from tierwise.operators.catalog import feature_names, feature_slots
from tierwise.session import checkpoint
from tierwise.sources.store import Table, TableStore

PROFILES = Table(
    "persona_profiles", "persona bigint, users bigint, mean_mix map<string, double>"
)

# K-means has converged when every centroid coordinate changes by at most this much per iteration.
CONVERGENCE_TOLERANCE = 0.002
# Squared distances below this are treated as floating-point error between identical mixes.
DISTANCE_EPSILON = 1e-14


def compute_feature_mixes(usage: DataFrame, slots: DataFrame) -> DataFrame:
    """Return each user's ``total_uses`` and usage ``mix`` over the features in ``slots``.

    A mix is a sparse vector with one entry per used feature, holding its index (``slot``) and its
    ``share`` of the user's total uses.
    """
    entry = struct("slot", (col("uses") / col("total_uses")).alias("share"))
    return (
        lifetime_totals(usage)
        .join(slots, "feature")
        .withColumnRenamed("total_uses", "uses")
        .withColumn("total_uses", F.sum("uses").over(Window.partitionBy("user_id")))
        .groupBy("user_id", "total_uses")
        .agg(sort_array(collect_list(entry)).alias("mix"))
    )


def usage_personas(
    usage: DataFrame, catalog: DataFrame, store: TableStore, num_personas: int = 5
) -> DataFrame:
    """Return each user's persona and squared distance to its centroid.

    Also writes each persona's size and centroid to `PROFILES` in ``store``.
    """
    slots = feature_slots(catalog)
    mixes = checkpoint(compute_feature_mixes(usage, slots))
    centroids = _init_centroids(mixes, num_personas, slots.count())
    # Every iteration that does not converge reduces the total distance, so the loop terminates.
    while True:
        assignments = mixes.withColumn(
            "persona", _nearest_centroid(centroids)["persona"]
        )
        share_sums = _sum_shares(assignments, centroids.shape)
        new_centroids = _compute_centroids(share_sums)
        if len(new_centroids) < num_personas:
            new_centroids = _add_farthest_centroid(mixes, new_centroids)
        same_cluster_count = (
            share_sums.any(axis=1).all() and new_centroids.shape == centroids.shape
        )
        if same_cluster_count and np.allclose(
            new_centroids, centroids, rtol=0, atol=CONVERGENCE_TOLERANCE
        ):
            break
        centroids = new_centroids

    sizes = share_sums.sum(axis=1).round()
    new_centroids = share_sums / np.maximum(sizes, 1)[:, None]
    _write_profiles(store, feature_names(catalog), sizes, new_centroids)
    distance = _squared_distances(new_centroids)[col("persona")].alias("distance")
    return assignments.select(
        "user_id", "total_uses", col("persona").cast("long"), distance
    )


def _init_centroids(
    mixes: DataFrame, num_personas: int, num_features: int
) -> np.ndarray:
    """Seed one centroid for each of the most common top features, and one for all other users."""
    top_slot = array_max(arrays_zip("mix.share", "mix.slot"))["slot"]
    slot_counts = mixes.groupBy(top_slot.alias("slot")).count()
    seed_slots = [
        row.slot
        for row in slot_counts.orderBy(desc("count"), "slot").take(num_personas - 1)
    ]
    position = array_position(lit(seed_slots).cast("array<int>"), top_slot)
    assignments = mixes.withColumn("persona", pmod(position - 1, lit(num_personas)))
    return _compute_centroids(_sum_shares(assignments, (num_personas, num_features)))


def _sum_shares(assignments: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum shares by persona and slot. Each mix sums to 1, so each row sums to its cluster size."""
    share_sums = np.zeros(shape)
    slot_totals = (
        assignments.select("persona", inline("mix"))
        .groupBy("persona", "slot")
        .sum("share")
    )
    for persona, slot, total in slot_totals.collect():
        share_sums[persona, slot] = total
    return share_sums


def _compute_centroids(share_sums: np.ndarray) -> np.ndarray:
    """Return the centroids of the non-empty clusters."""
    non_empty = share_sums[share_sums.any(axis=1)]
    return non_empty / non_empty.sum(axis=1, keepdims=True).round()


def _add_farthest_centroid(mixes: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Add the mix farthest from its nearest centroid as a new centroid, unless they coincide."""
    distances = mixes.withColumn("distance", _nearest_centroid(centroids)["distance"])
    farthest = distances.orderBy(desc("distance"), "user_id").first()
    if farthest is None or farthest.distance < DISTANCE_EPSILON:
        return centroids
    shares = dict(farthest.mix)
    return np.vstack(
        [centroids, [shares.get(slot, 0.0) for slot in range(centroids.shape[1])]]
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    """Compute squared distances from each centroid's squared norm and the mix's nonzero entries."""
    squared_norms = lit((centroids**2).sum(axis=1).tolist()).cast("array<double>")

    def squared_distance(centroid: Column, squared_norm: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            return acc + entry["share"] * (entry["share"] - 2 * centroid[entry["slot"]])

        return greatest(aggregate("mix", squared_norm, accumulate), lit(0.0))

    return zip_with(matrix_literal(centroids), squared_norms, squared_distance)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``persona``)."""

    def with_index(distance: Column, index: Column) -> Column:
        return struct(distance.alias("distance"), index.alias("persona"))

    return array_min(transform(_squared_distances(centroids), with_index))


def _write_profiles(
    store: TableStore, names: Column, sizes: np.ndarray, centroids: np.ndarray
) -> None:
    persona = col("id")
    profiles = store.spark.range(len(sizes), numPartitions=1).select(
        persona.alias("persona"),
        lit(sizes.tolist())[persona].alias("users"),
        map_from_arrays(names, matrix_literal(centroids)[persona]).alias("mean_mix"),
    )
    with store.commit() as commit:
        commit.replace(PROFILES, profiles)
