"""Consistency checks across the four activity tables.

Loads into a store always keep the tables consistent, but imported tables may not be.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.ingest.envelope import EVENT_FIELDS
from forgelens.ingest.normalize import normalize
from forgelens.operators.joins import lookup_join
from forgelens.store.scratch import materialize
from forgelens.tables import FUNNEL
from forgelens.vocabulary import (
    COMMIT_AUTHOR,
    FUNNEL_TYPES,
    PR_AUTHOR,
    PULL_REQUEST,
    PUSH,
)


def audit_tables(
    events: DataFrame, commits: DataFrame, contributions: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Return one row per ``problem`` and ``event_id``, or no rows if the tables are consistent."""
    authored_prs = events.filter(
        (F.col("event_type") == PULL_REQUEST) & F.col("pr_author_login").isNotNull()
    )
    commits_with_pusher = commits.filter(F.col("pusher_login") != "")
    violations = {
        "missing_funnel_row": _find_missing_funnel_rows(events, funnel),
        "missing_author_edge": _find_missing_edges(
            authored_prs, "pr_author_login", PR_AUTHOR, contributions
        ),
        "missing_commits": _find_pushes_missing_commits(events, commits),
        "missing_pusher_edge": _find_missing_edges(
            commits_with_pusher, "pusher_login", COMMIT_AUTHOR, contributions
        ),
        "orphan_commits": _get_push_ids(commits).join(events, "event_id", "left_anti"),
        "repeated_commits": _find_duplicate_commits(commits),
    }
    labelled_dfs = (
        df.select(F.lit(problem).alias("problem"), "event_id")
        for problem, df in violations.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs).distinct()


def _get_push_ids(commits: DataFrame) -> DataFrame:
    return commits.select("event_id").distinct()


def _find_missing_funnel_rows(events: DataFrame, funnel: DataFrame) -> DataFrame:
    funnel_events = events.filter(F.col("event_type").isin(*FUNNEL_TYPES))
    funnel_events = funnel_events.withColumnRenamed("created_at", "occurred_at")
    return lookup_join(
        funnel_events, funnel.select(*FUNNEL.key), FUNNEL.key, "left_anti"
    )


def _find_missing_edges(
    df: DataFrame, login_col: str, contribution_type: str, contributions: DataFrame
) -> DataFrame:
    join_keys = ["actor_login", "repo_id"]
    expected_edges = df.select(
        "event_id", F.col(login_col).alias("actor_login"), "repo_id"
    )
    existing_edges = contributions.filter(
        F.col("contribution_type") == contribution_type
    ).select(join_keys)
    return lookup_join(expected_edges, existing_edges, join_keys, "left_anti")


def _find_pushes_missing_commits(events: DataFrame, commits: DataFrame) -> DataFrame:
    """Find pushes that list commits but have none stored, parsing only the unmatched payloads."""
    pushes = events.filter(F.col("event_type") == PUSH)
    unmatched_ids = materialize(
        pushes.select("event_id").join(_get_push_ids(commits), "event_id", "left_anti")
    )
    unmatched_pushes = pushes.select(*EVENT_FIELDS).join(
        unmatched_ids, "event_id", "left_semi"
    )
    return normalize(unmatched_pushes).filter(F.array_size("commits") > 0)


def _find_duplicate_commits(commits: DataFrame) -> DataFrame:
    commits_without_sha = commits.filter(F.col("sha").isNull())
    commit_counts = commits_without_sha.groupBy(
        "event_id", "author_name", "author_email"
    ).count()
    return commit_counts.filter(F.col("count") > 1)
