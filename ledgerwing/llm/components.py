"""Connected components of an edge list, computed with iterative joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.sources.workspace import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for a two-column edge list.

    The smallest id in each component is omitted. Self-loops and null endpoints are ignored.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent
    is redirected to the grandparent (pointer jumping), and every other edge moves to the parents of
    its endpoints. The edge count never grows, path lengths halve, and adjacency lists are never
    collected. Both sides of each join are checkpointed, which lets adaptive query execution split
    the skewed partition that holds a large component's root.
    """
    edges = _deduplicate_edges(
        links.toDF("a", "b"), F.col("a"), F.col("b"), F.lit(True)
    )
    while edges.filter("moved").count():
        parents = checkpoint(edges.groupBy("id").agg(F.min("lower").alias("parent")))
        joined = edges.join(parents, "id").join(
            parents.toDF("lower", "beyond"), "lower", "left"
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        edges = _deduplicate_edges(
            joined,
            F.when(is_parent_edge, F.col("id")).otherwise(F.col("parent")),
            F.coalesce("beyond", "lower"),
            ~is_parent_edge | F.col("beyond").isNotNull(),
        )
    return edges.select("id", F.col("lower").alias("component_id"))


def with_component_id(
    df: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add a ``component_id`` column. An id with no edges is its own component."""
    labelled = df.join(components.toDF(id_column, "component_id"), id_column, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", id_column))


def _deduplicate_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("id"), F.least(src, dst).alias("lower")
    edges = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return checkpoint(edges.groupBy("id", "lower").agg(F.max("moved").alias("moved")))
