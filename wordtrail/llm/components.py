"""Distributed connected components for graphs of any size.

Based on Kiveris et al., *Connected Components in MapReduce and Beyond* (2014): two edge-rewriting
steps alternate until every component is a star centred on its smallest node. Neighbours are only
ever aggregated to their minimum, so no task holds a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail.llm.staging import join_aggregate, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Edge direction, duplicates and self-loops are ignored.
    """
    endpoints = F.greatest(edges[0], edges[1]).alias("node"), F.least(
        edges[0], edges[1]
    ).alias("root")
    directed_edges = stage(edges.select(*endpoints).filter("node <> root").distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = stage(_link_to_min_neighbor(_shortcut_edges(directed_edges)))
    return directed_edges


def add_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        (F.max("is_upper") * F.count("*")).alias("degree")
    )
    return degrees.filter("degree > 1").isEmpty()


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = join_aggregate(edges, min_neighbors, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _link_to_min_neighbor(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour (small-star step)."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_aggregate(edges, min_neighbors, "node")
        .select(source, "lowest")
        .toDF("node", "root")
        .distinct()
    )
