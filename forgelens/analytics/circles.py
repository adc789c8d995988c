"""Collaboration graph analytics: components, communities, k-cores, clustering and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.analytics.collaborators import (
    MIN_SHARED_REPOS,
    find_frequent_pairs,
    build_repo_memberships,
)
from forgelens.analytics.pull_requests import filter_merge_events
from forgelens.operators.graph.communities import detect_communities
from forgelens.operators.graph.components import connected_components
from forgelens.operators.graph.cores import core_numbers
from forgelens.operators.graph.pagerank import pagerank
from forgelens.operators.graph.triangles import count_triangles
from forgelens.operators.joins import lookup_join, hint_shuffle_join
from forgelens.store.scratch import materialize


def collaboration_components(contributions: DataFrame) -> DataFrame:
    """Assign each login to its connected component, where shared repositories link logins.

    Each ``component`` is identified by its smallest login.
    """
    memberships = contributions.select("actor_login", "repo_id").toDF("member", "group")
    # All contributors to a repository share a component, so count it via one representative.
    representatives = memberships.groupBy("group").agg(F.min("member").alias("member"))
    repo_counts = representatives.groupBy("member").agg(F.count("*").alias("repos"))
    labels = connected_components(memberships)
    components = (
        labels.join(repo_counts, "member", "left")
        .groupBy("label")
        .agg(
            F.min("member").alias("component"),
            F.count("*").alias("developers"),
            F.sum("repos").alias("repos"),
        )
    )
    assignments = lookup_join(labels, components, "label").drop("label")
    return assignments.withColumnRenamed("member", "actor_login")


def developer_communities(
    contributions: DataFrame, typical_repo_count: int = 10, typical_team_size: int = 20
) -> DataFrame:
    """Assign each login to a community, identified by the community's smallest login.

    Accounts in more than ``typical_repo_count`` repositories, such as bots, and repositories with
    more than ``typical_team_size`` contributors are still assigned, but are down-weighted so that
    they do not merge communities.
    """
    labels = detect_communities(
        build_repo_memberships(contributions), typical_repo_count, typical_team_size
    )
    communities = labels.groupBy("label").agg(
        F.min("member").alias("community"), F.count("*").alias("developers")
    )
    assignments = lookup_join(labels, hint_shuffle_join(communities), "label").drop(
        "label"
    )
    return assignments.withColumnRenamed("member", "actor_login")


def _build_collaboration_edges(contributions: DataFrame, min_shared: int) -> DataFrame:
    pairs = find_frequent_pairs(contributions, min_shared)
    return materialize(pairs.select("actor_a", "actor_b").toDF("a", "b"))


def collaboration_core(
    contributions: DataFrame, min_shared: int = MIN_SHARED_REPOS
) -> DataFrame:
    """Compute the k-core decomposition of the frequent-collaborator graph.

    A login with a ``core_number`` of k is in a subgraph where everyone has at least k partners.
    """
    cores = core_numbers(_build_collaboration_edges(contributions, min_shared))
    return cores.withColumnsRenamed(
        {"node": "actor_login", "degree": "partners", "core": "core_number"}
    )


def collaboration_triangles(
    contributions: DataFrame, min_shared: int = MIN_SHARED_REPOS
) -> DataFrame:
    """Compute each login's local clustering coefficient in the frequent-collaborator graph.

    ``clustering`` is near 1 within a team and near 0 for a login that bridges teams.
    """
    degree = F.col("degree")
    return count_triangles(
        _build_collaboration_edges(contributions, min_shared)
    ).select(
        F.col("node").alias("actor_login"),
        degree.alias("partners"),
        "triangles",
        F.try_divide(F.col("triangles") * 2, degree * (degree - 1)).alias("clustering"),
    )


def developer_influence(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over edges from pull request mergers to authors, weighted by merge count."""
    merger = F.col("actor_login")
    author = F.col("pr_author_login")
    edges = (
        filter_merge_events(events)
        .filter((merger != "") & (author != "") & (merger != author))
        .groupBy(merger.alias("source"), author.alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("endorsers")
    )
    scores = pagerank(edges, iterations, damping).join(in_degrees, "node", "left")
    return scores.fillna(0, ["endorsers"]).withColumnRenamed("node", "login")
