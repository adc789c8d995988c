"""Breadth-first search through shared groups."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.operators.joins import lookup_join
from forgelens.store.parquet import read_parquet_paths
from forgelens.store.scratch import save


def shortest_distances_from(memberships: DataFrame, seed: object) -> DataFrame:
    """Return every other ``member`` reachable from ``seed``, with its ``distance`` in hops.

    ``via`` is the smallest neighbour one hop closer to the seed. Each hop goes from members to
    groups and back, aggregating to one row per group in between, so it is linear in the memberships.
    """
    spark = memberships.sparkSession
    seed_df = (
        memberships.filter(F.col("member") == F.lit(seed)).select("member").distinct()
    )
    levels = [save(seed_df.withColumns({"distance": F.lit(0), "via": F.col("member")}))]
    schema = levels[0].rows.schema
    for distance in count(1):
        if not levels[-1].count:
            return read_parquet_paths(
                spark, schema, [level.path for level in levels[1:]]
            )
        frontier_memberships = lookup_join(
            memberships, levels[-1].rows.select("member"), "member", "left_semi"
        )
        groups = frontier_memberships.groupBy("group").agg(F.min("member").alias("via"))
        neighbours = lookup_join(memberships, groups, "group").groupBy("member")
        reached = neighbours.agg(
            F.lit(distance).alias("distance"), F.min("via").alias("via")
        )
        # A visited neighbour of the frontier can only be in the frontier or the previous level.
        recently_visited = read_parquet_paths(
            spark, schema, [level.path for level in levels[-2:]]
        )
        levels.append(save(reached.join(recently_visited, "member", "left_anti")))
