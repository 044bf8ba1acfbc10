"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, struct, when

from review_aspects.llm.runtime import Workspace, with_group_aggregate


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, component`` for each connected node in a stored ``node, other`` edge table.

    A component is identified by its smallest node. The number of iterations grows logarithmically
    with the longest path. High-degree nodes only go through a min aggregation and a join, so no
    task has to collect all their edges.
    """
    edges = _orient_edges(edges, col("node"), col("other"))
    while not _is_star_forest(edges):
        edges = workspace.keep(_small_star(_large_star(edges)).distinct())
    roots = edges.select(col("other").alias("node"), "other")
    return workspace.keep(
        edges.union(roots).distinct().withColumnRenamed("other", "component")
    )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    return edges.filter(src != dst).select(*endpoints)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, "node", F.min(least("node", "other")).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_smallest_neighbour(_symmetrise_edges(edges)).filter(
        col("other") > col("node")
    )
    return _orient_edges(larger_neighbours, col("other"), col("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    src = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    return _orient_edges(_with_smallest_neighbour(edges), src, col("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    edges_by_node = _symmetrise_edges(edges).groupBy("node")
    neighbour_bounds = edges_by_node.agg(
        F.min("other").alias("lowest"), F.max("other").alias("highest")
    )
    return neighbour_bounds.filter("lowest < node AND lowest != highest").count() == 0
