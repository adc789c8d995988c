"""Triangle counting by degree ordering (Suri and Vassilvitskii, 2011)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.operators.graph.edges import compute_degrees
from forgelens.operators.joins import lookup_join


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the number of ``triangles`` that contain it.

    Each edge is oriented towards its higher-degree endpoint. Hubs then have few outgoing edges, and
    no out-degree exceeds the square root of twice the edge count, which bounds the adjacency lists.
    """
    degrees = compute_degrees(edges)
    with_degrees = lookup_join(edges, degrees.toDF("a", "degree_a"), "a")
    with_degrees = lookup_join(with_degrees, degrees.toDF("b", "degree_b"), "b")
    endpoints = [
        F.struct(F.col(f"degree_{x}").alias("degree"), F.col(x).alias("node"))
        for x in "ab"
    ]
    oriented_edges = with_degrees.select(
        F.least(*endpoints)["node"].alias("low"),
        F.greatest(*endpoints)["node"].alias("high"),
    )
    adjacency = oriented_edges.groupBy("low").agg(
        F.collect_list("high").alias("targets")
    )
    triangles = lookup_join(
        adjacency.select("low", "targets", F.explode("targets").alias("high")),
        adjacency.toDF("high", "onward"),
        "high",
    ).select(
        "low", "high", F.explode(F.array_intersect("targets", "onward")).alias("third")
    )
    triangle_nodes = triangles.select(
        F.explode(F.array("low", "high", "third")).alias("node")
    )
    counts = triangle_nodes.groupBy("node").agg(F.count("*").alias("triangles"))
    return degrees.join(counts, "node", "left").fillna(0, ["triangles"])
