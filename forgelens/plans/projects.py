"""Plans for repository-level analytics tables."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.analytics import (
    activity,
    authorship,
    funnel,
    issues,
    pull_requests,
    repositories,
)
from forgelens.sources.datasets import read_table
from forgelens.tables import COMMITS, EVENTS, FUNNEL


def activity_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate activity by day, event type and bot flag, including all subtotals."""
    return activity.activity_rollup(read_table(spark, location, EVENTS))


def star_conversions(spark: SparkSession, location: str) -> DataFrame:
    """Return each star with the fork and pull request attributed to it."""
    return funnel.compute_star_conversions(read_table(spark, location, FUNNEL))


def stargazer_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Compute each repository's conversion rates based on distinct users."""
    return funnel.build_stargazer_funnel(read_table(spark, location, FUNNEL))


def pull_request_lifecycle(spark: SparkSession, location: str) -> DataFrame:
    """Return one record per pull request, covering its lifecycle from open to merge."""
    return pull_requests.build_pull_request_lifecycle(
        read_table(spark, location, EVENTS)
    )


def merge_to_release(spark: SparkSession, location: str) -> DataFrame:
    """Match each merge to the release it shipped in."""
    return pull_requests.match_merges_to_releases(read_table(spark, location, EVENTS))


def issue_first_response(spark: SparkSession, location: str) -> DataFrame:
    """Return the time to first response and the responder for each new issue."""
    return issues.compute_issue_first_response(read_table(spark, location, EVENTS))


def repo_leaderboards(spark: SparkSession, location: str, top_n: int = 5) -> DataFrame:
    """Return each repository's top authors alongside its top pushers."""
    return authorship.build_repo_leaderboards(
        read_table(spark, location, COMMITS), top_n
    )


def repo_bus_factor(spark: SparkSession, location: str) -> DataFrame:
    """Compute each repository's bus factor from commit authorship."""
    return authorship.compute_bus_factors(read_table(spark, location, COMMITS))


def repushed_commits(spark: SparkSession, location: str) -> DataFrame:
    """Return commits that were pushed more than once, along with their origin."""
    return authorship.find_repushed_commits(read_table(spark, location, COMMITS))


def repo_name_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each repository's names and the period when each was in use."""
    return repositories.build_repo_name_history(read_table(spark, location, EVENTS))


def fork_lineage(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each fork to its root repository, at any depth."""
    return repositories.build_fork_lineage(read_table(spark, location, EVENTS))
