"""Connected components of a graph, computed in Spark by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tierwise.session import checkpoint, scratch_folder, materialize_to_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``doc_id`` with the smallest id in its ``component``.

    ``links`` is an edge list of ``doc_id`` and ``linked_id``. In each iteration, a node's parent is
    its smallest neighbour with a lower id. The edge to the parent is redirected to the grandparent,
    and every other edge is moved to the parents of its endpoints. The edge count never grows, and
    after roughly O(log n) iterations each component is a star: a node with a parent has no other
    edge. Adjacency lists are never collected.
    """
    endpoints = links.select("doc_id", "linked_id").toDF("one", "other")
    with scratch_folder(links.sparkSession, "links") as scratch_dir:
        while True:
            edges = materialize_to_parquet(_canonicalize_edges(endpoints), scratch_dir)
            # Checkpoint first so that Spark can split skewed joins on high-degree nodes.
            nodes = checkpoint(_find_parents(edges))
            children = nodes.filter(col("parent") < col("doc_id"))
            if children.filter("links > 1").isEmpty():
                return nodes.select("doc_id", col("parent").alias("component"))
            endpoints = _rewire_edges(edges, children.drop("links"))


def _canonicalize_edges(endpoints: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the higher id to the lower, and deduplicate."""
    ordered = greatest("one", "other").alias("high"), least("one", "other").alias("low")
    return endpoints.filter("one != other").select(*ordered).distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's degree (``links``) and ``parent`` (itself if no neighbour is lower)."""
    return (
        edges.select(explode(array("high", "low")).alias("doc_id"), "low")
        .groupBy("doc_id")
        .agg(F.min("low").alias("parent"), count("*").alias("links"))
    )


def _rewire_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each edge's endpoints after one iteration of hooking and pointer jumping."""
    edges_with_parent = edges.join(parents.toDF("high", "parent"), "high")
    is_parent_edge = col("low") == col("parent")
    return edges_with_parent.join(
        parents.toDF("low", "low_parent"), "low", "left"
    ).select(
        when(is_parent_edge, col("high")).otherwise(col("parent")).alias("one"),
        coalesce("low_parent", "low").alias("other"),
    )
