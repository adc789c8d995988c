"""Helpers for undirected edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as rows of ``node`` and ``neighbour``."""
    arcs = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return edges.select(F.inline(F.array(*arcs)))


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its edge count as ``degree``."""
    return symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))
