"""The collaboration graph with commits credited to their authors instead of their pushers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.analytics.collaborators import MIN_SHARED_REPOS
from forgelens.analytics.identities import (
    map_emails_to_logins,
    filter_creditable_commits,
)
from forgelens.analytics.pull_requests import filter_numbered_pull_request_events
from forgelens.operators.joins import lookup_join
from forgelens.operators.overlap import find_top_pairs
from forgelens.tables import Table

# Includes the contribution table columns that the network analyses require.
CREDITS = Table(
    "credited_contributions",
    """actor_login string NOT NULL, repo_id bigint NOT NULL, repo_name string NOT NULL,
    commits bigint NOT NULL, pull_requests bigint NOT NULL""",
    key=("actor_login", "repo_id"),
)


def build_credited_contributions(commits: DataFrame, events: DataFrame) -> DataFrame:
    """Build the ``CREDITS`` table, using the repository name as of each login's latest contribution.

    A commit is credited to the login that most often pushes commits with its author email. A pull
    request is credited to its author.
    """
    commits_by_email = (
        filter_creditable_commits(commits)
        .groupBy("email", "repo_id")
        .agg(F.count("*").alias("commits"), _latest_repo_name("pushed_at"))
    )
    email_to_login = map_emails_to_logins(commits).select(
        "email", F.col("likely_login").alias("actor_login")
    )
    pull_requests = (
        filter_numbered_pull_request_events(events)
        .filter(F.col("pr_author_login") != "")
        .groupBy(F.col("pr_author_login").alias("actor_login"), "repo_id", "pr_number")
        .agg(F.lit(0).alias("commits"), _latest_repo_name("created_at"))
    )
    return (
        lookup_join(commits_by_email, email_to_login, "email")
        .unionByName(pull_requests, allowMissingColumns=True)
        .groupBy(*CREDITS.key)
        .agg(
            F.max("latest")["repo_name"].alias("repo_name"),
            F.sum("commits").alias("commits"),
            F.count("pr_number").alias("pull_requests"),
        )
    )


def _latest_repo_name(time_col: str) -> Column:
    return F.max(F.struct(F.col(time_col).alias("time"), "repo_name")).alias("latest")


def get_top_credited_pairs(
    credited_contributions: DataFrame,
    min_shared: int = MIN_SHARED_REPOS,
    limit: int = 10,
) -> DataFrame:
    """Return the top pairs by shared repository count, breaking ties by combined contributions."""
    memberships = credited_contributions.select(
        F.col("actor_login").alias("member"),
        F.col("repo_id").alias("group"),
        (F.col("commits") + F.col("pull_requests")).alias("weight"),
    )
    combined_weight = F.col("weight_a") + F.col("weight_b")
    return find_top_pairs(
        memberships, min_shared, limit, then_by=combined_weight
    ).select(
        F.col("member_a").alias("actor_a"),
        F.col("member_b").alias("actor_b"),
        F.col("shared").alias("shared_repos"),
        combined_weight.alias("combined_contributions"),
    )
