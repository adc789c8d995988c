"""Plans for the five standard analytics queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from forgelens.analytics import authorship, collaborators, funnel, languages, network
from forgelens.sources.datasets import read_table, read_tables
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS, FUNNEL


def top_languages(
    spark: SparkSession, location: str, min_merges: int = 10, top_n: int = 3
) -> DataFrame:
    """Return each developer's top languages, ranked by merged pull requests."""
    return languages.top_languages(
        read_table(spark, location, EVENTS), min_merges, top_n
    )


def authors_vs_pushers(
    spark: SparkSession, location: str, top_repos: int = 50, top_n: int = 5
) -> DataFrame:
    """Compare the top commit authors and pushers in the most active repositories."""
    events, commits = read_tables(spark, location, EVENTS, COMMITS)
    return authorship.authors_vs_pushers(events, commits, top_repos, top_n)


def collaborator_pairs(
    spark: SparkSession, location: str, min_shared: int = 3, limit: int = 10
) -> DataFrame:
    """Return the developer pairs with the most repositories in common."""
    return collaborators.get_top_pairs(
        read_table(spark, location, CONTRIBUTIONS), min_shared, limit
    )


def conversion_funnel(
    spark: SparkSession,
    location: str,
    min_stars: int = 500,
    fork_within: timedelta = funnel.FORK_WINDOW,
    pr_within: timedelta = funnel.PR_WINDOW,
) -> DataFrame:
    """Compute the conversion funnel from star to fork to pull request for popular repositories."""
    funnel_events = read_table(spark, location, FUNNEL)
    return funnel.conversion_funnel(funnel_events, min_stars, fork_within, pr_within)


def collaboration_network(
    spark: SparkSession, location: str, seed_actor: str | None = None
) -> DataFrame:
    """Return developers within two hops of ``seed_actor`` (default: the top contributor)."""
    return network.collaboration_network(
        read_table(spark, location, CONTRIBUTIONS), seed_actor
    )
