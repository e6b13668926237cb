"""Helpers for the product's feature catalog, whose size is independent of usage volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, posexplode, sort_array


def feature_names(catalog: DataFrame) -> Column:
    """Return the sorted array of feature names as a lazily evaluated scalar subquery."""
    return _aggregate_feature_names(catalog).scalar()


def feature_slots(catalog: DataFrame) -> DataFrame:
    """Return each ``feature`` with its index (``slot``) in `feature_names`."""
    return _aggregate_feature_names(catalog).select(
        posexplode("names").alias("slot", "feature")
    )


def cross_join_features(
    df: DataFrame, catalog: DataFrame, column: str = "feature"
) -> DataFrame:
    """Cross join summary rows with the catalog, for reports that include unused features."""
    with_names = df.withColumn("names", feature_names(catalog))
    return with_names.withColumn(column, explode("names")).drop("names")


def _aggregate_feature_names(catalog: DataFrame) -> DataFrame:
    return catalog.agg(sort_array(collect_set("feature")).alias("names"))
