"""Plans for collaboration graph analytics beyond the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.analytics import circles, collaborators, credits, network
from forgelens.sources.datasets import read_table, read_tables
from forgelens.store.versions import Store
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS


def closest_collaborators(
    spark: SparkSession, location: str, min_shared: int = 3, top_n: int = 5
) -> DataFrame:
    """Return each developer's ``top_n`` closest collaborators."""
    contributions = read_table(spark, location, CONTRIBUTIONS)
    return collaborators.find_closest_collaborators(contributions, min_shared, top_n)


def collaborator_pairs_by_volume(
    spark: SparkSession, location: str, min_shared: int = 3
) -> DataFrame:
    """Return all pairs of frequent collaborators with each side's contribution volume."""
    return collaborators.compute_pair_volumes(
        read_table(spark, location, EVENTS), min_shared
    )


def _write_credits(
    spark: SparkSession, location: str, store_root: str | None
) -> DataFrame:
    credited_contributions = credits.build_credited_contributions(
        *read_tables(spark, location, COMMITS, EVENTS)
    )
    with Store(spark, store_root).change() as txn:
        return txn.replace(credits.CREDITS, credited_contributions).rows


def commit_author_pairs(
    spark: SparkSession,
    location: str,
    min_shared: int = 3,
    limit: int = 10,
    store_root: str | None = None,
) -> DataFrame:
    """Write the graph that attributes commits to their authors and return its top pairs."""
    credited_contributions = _write_credits(spark, location, store_root)
    return credits.get_top_credited_pairs(credited_contributions, min_shared, limit)


def commit_author_network(
    spark: SparkSession,
    location: str,
    seed_actor: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Return a developer's two-hop network in the graph that attributes commits to authors."""
    return network.collaboration_network(
        _write_credits(spark, location, store_root), seed_actor
    )


def similar_repos(
    spark: SparkSession, location: str, min_shared: int = 2, top_n: int = 5
) -> DataFrame:
    """Return each repository's ``top_n`` most similar repositories by contributor overlap."""
    contributions = read_table(spark, location, CONTRIBUTIONS)
    return collaborators.find_similar_repos(contributions, min_shared, top_n)


def approx_similar_developers(
    spark: SparkSession, location: str, min_jaccard: float = 0.5, min_repos: int = 3
) -> DataFrame:
    """Return pairs of developers whose repository sets meet the Jaccard similarity threshold."""
    contributions = read_table(spark, location, CONTRIBUTIONS)
    return collaborators.find_similar_developers(contributions, min_jaccard, min_repos)


def top_contributor_networks(
    spark: SparkSession, location: str, seeds: int = 100
) -> DataFrame:
    """Count the logins one and two hops from each of the top contributors."""
    return network.top_contributor_networks(
        read_table(spark, location, CONTRIBUTIONS), seeds
    )


def collaboration_distances(
    spark: SparkSession, location: str, seed_actor: str | None = None
) -> DataFrame:
    """Return each login's hop distance from ``seed_actor``, by default the top contributor."""
    return network.collaboration_distances(
        read_table(spark, location, CONTRIBUTIONS), seed_actor
    )


def collaboration_components(spark: SparkSession, location: str) -> DataFrame:
    """Return the connected components of developers linked by shared repositories."""
    return circles.collaboration_components(read_table(spark, location, CONTRIBUTIONS))


def developer_communities(spark: SparkSession, location: str) -> DataFrame:
    """Detect developer communities within the collaboration graph's connected components."""
    return circles.developer_communities(read_table(spark, location, CONTRIBUTIONS))


def collaboration_core(
    spark: SparkSession, location: str, min_shared: int = 3
) -> DataFrame:
    """Return each developer's k-core number in the collaboration graph."""
    return circles.collaboration_core(
        read_table(spark, location, CONTRIBUTIONS), min_shared
    )


def collaboration_triangles(
    spark: SparkSession, location: str, min_shared: int = 3
) -> DataFrame:
    """Return each developer's local clustering coefficient in the collaboration graph."""
    return circles.collaboration_triangles(
        read_table(spark, location, CONTRIBUTIONS), min_shared
    )


def developer_influence(
    spark: SparkSession, location: str, iterations: int = 20
) -> DataFrame:
    """Score developers by PageRank over the graph of who merges whose pull requests."""
    return circles.developer_influence(read_table(spark, location, EVENTS), iterations)
