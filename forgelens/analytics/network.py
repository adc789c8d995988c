"""Developer collaboration networks. Two logins are one hop apart if they share a repository.

Each hop traverses from logins to distinct repositories and back, avoiding enumeration of login
pairs. Frontiers are materialized before joining, so a small one needs no shuffle of the graph.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.logins import BOT_PATTERNS, looks_like_bot
from forgelens.functions.numbers import floor_div
from forgelens.operators.graph.distances import shortest_distances_from
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import top_overall
from forgelens.store.scratch import materialize

_BITS_PER_WORD = 64


def get_top_contributors(
    contributions: DataFrame, limit: int, bot_patterns: Sequence[str] = BOT_PATTERNS
) -> DataFrame:
    """Return the top non-bot logins by distinct repository count (``repos``), with ``rank``."""
    repo_counts = (
        contributions.filter(~looks_like_bot("actor_login", bot_patterns))
        .groupBy("actor_login")
        .agg(F.count_distinct("repo_id").alias("repos"))
    )
    return top_overall(repo_counts, [F.desc("repos"), "actor_login"], limit)


def resolve_seed_actor(contributions: DataFrame, seed_actor: str | None) -> str | None:
    """Return ``seed_actor``, falling back to the top contributor, or None if there is none."""
    if seed_actor is not None:
        return seed_actor
    top_contributor = (
        get_top_contributors(contributions, 1).select("actor_login").first()
    )
    return top_contributor.actor_login if top_contributor else None


def _get_distinct_logins(df: DataFrame) -> DataFrame:
    return df.select("actor_login").distinct()


def _expand_hop(
    contributions: DataFrame, frontier_edges: DataFrame, distance: int
) -> DataFrame:
    """Return contributors to the frontier's repositories, using the frontier's ``repo_name``."""
    repos = materialize(frontier_edges.select("repo_id", "repo_name").distinct())
    neighbors = lookup_join(
        contributions.select("actor_login", "repo_id"), repos, "repo_id"
    )
    return neighbors.withColumn("distance", F.lit(distance))


def get_first_hop(contributions: DataFrame, seed_actor: str | None) -> DataFrame:
    """Return the other logins in the seed's repositories, with one row per contribution."""
    is_seed = F.col("actor_login") == F.lit(seed_actor)
    return _expand_hop(contributions, contributions.filter(is_seed), 1).filter(~is_seed)


def get_frontier_edges(contributions: DataFrame, first_hop: DataFrame) -> DataFrame:
    """Return all contributions by first-hop logins."""
    return lookup_join(
        contributions, _get_distinct_logins(first_hop), "actor_login", "left_semi"
    )


def get_second_hop(
    contributions: DataFrame, seed_actor: str | None, first_hop: DataFrame
) -> DataFrame:
    """Return logins sharing a repository with the first hop, excluding that hop and the seed."""
    non_seed_edges = contributions.filter(F.col("actor_login") != F.lit(seed_actor))
    unvisited_edges = lookup_join(
        non_seed_edges, _get_distinct_logins(first_hop), "actor_login", "left_anti"
    )
    return _expand_hop(unvisited_edges, get_frontier_edges(contributions, first_hop), 2)


def get_two_hop_neighbors(
    contributions: DataFrame, seed_actor: str | None
) -> DataFrame:
    """Return the union of the first and second hops, distinguished by ``distance``."""
    first_hop = materialize(get_first_hop(contributions, seed_actor))
    return first_hop.unionByName(get_second_hop(contributions, seed_actor, first_hop))


def collaboration_network(
    contributions: DataFrame, seed_actor: str | None = None
) -> DataFrame:
    """Return logins within two hops of the seed, nearest first, with their last-hop repositories."""
    return (
        get_two_hop_neighbors(
            contributions, resolve_seed_actor(contributions, seed_actor)
        )
        .groupBy(F.col("actor_login").alias("actor"), "distance")
        .agg(F.sort_array(F.collect_set("repo_name")).alias("connecting_repos"))
        .orderBy("distance", "actor")
    )


def collaboration_distances(
    contributions: DataFrame, seed_actor: str | None = None
) -> DataFrame:
    """Return each login reachable from the seed, with its hop count and an introducing login."""
    memberships = contributions.select("actor_login", "repo_id").toDF("member", "group")
    distances = shortest_distances_from(
        memberships, resolve_seed_actor(contributions, seed_actor)
    )
    return distances.withColumnsRenamed({"member": "actor", "via": "introduced_by"})


def top_contributor_networks(contributions: DataFrame, seeds: int = 100) -> DataFrame:
    """Compute the exact first- and second-hop sizes for each top contributor.

    Each seed is assigned one bit of a 64-bit mask, so 64 traversals run for the cost of one,
    regardless of how much the networks overlap.
    """
    seed_index = F.col("rank") - 1
    seed_actors = materialize(
        get_top_contributors(contributions, seeds).withColumns(
            {
                "word": floor_div(seed_index, _BITS_PER_WORD),
                "bit": (seed_index % _BITS_PER_WORD).cast("int"),
            }
        )
    )
    edges = contributions.select("actor_login", "repo_id")

    def propagate_bitmasks(bitmasks: DataFrame) -> DataFrame:
        for src_col, dst_col in (
            ("actor_login", "repo_id"),
            ("repo_id", "actor_login"),
        ):
            grouped = lookup_join(edges, bitmasks, src_col).groupBy(dst_col, "word")
            bitmasks = grouped.agg(F.bit_or("bits").alias("bits"))
        return bitmasks

    def count_logins_per_seed(bitmasks: DataFrame, output_col: str) -> DataFrame:
        bitmask_counts = bitmasks.groupBy("word", "bits").agg(
            F.count("*").alias("logins")
        )
        return (
            bitmask_counts.withColumn(
                "bit", F.explode(F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1)))
            )
            .filter(F.bit_get("bits", "bit") == 1)
            .groupBy("word", "bit")
            .agg(F.sum("logins").alias(output_col))
        )

    seed_bitmask = F.expr("shiftleft(1L, bit)").alias("bits")
    one_hop = propagate_bitmasks(
        seed_actors.select("actor_login", "word", seed_bitmask)
    )
    return (
        seed_actors.join(count_logins_per_seed(one_hop, "within_one"), ["word", "bit"])
        .join(
            count_logins_per_seed(propagate_bitmasks(one_hop), "within_two"),
            ["word", "bit"],
        )
        .select(
            F.col("actor_login").alias("seed_actor"),
            "repos",
            (F.col("within_one") - 1).alias("first_hop"),
            (F.col("within_two") - F.col("within_one")).alias("second_hop"),
        )
    )
