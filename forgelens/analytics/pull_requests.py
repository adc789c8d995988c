"""Pull request analytics: reviewers, maintainers, time to merge and releases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.json_values import Json, with_json
from forgelens.functions.utc import whole_seconds_between
from forgelens.operators.asof import asof_join
from forgelens.operators.joins import lookup_join
from forgelens.vocabulary import (
    OPENED,
    PUBLISHED,
    PULL_REQUEST,
    PUSH,
    RELEASE,
    REOPENED,
    REVIEW,
)

PULL_REQUEST_KEY = ("repo_id", "pr_number")


def is_merge() -> Column:
    return (F.col("event_type") == PULL_REQUEST) & F.col("pr_merged")


def filter_merge_events(events: DataFrame) -> DataFrame:
    """Keep merge events. Merges reported more than once are not deduplicated."""
    return events.filter(is_merge())


def filter_numbered_pull_request_events(events: DataFrame) -> DataFrame:
    """Keep pull request events with a non-null ``pr_number``."""
    return events.filter(
        (F.col("event_type") == PULL_REQUEST) & F.col("pr_number").isNotNull()
    )


def first_event_where(condition: Column, *columns: str) -> Column:
    """Aggregate to the first matching event's ``created_at``, ``event_id`` and ``columns``."""
    return F.min(F.when(condition, F.struct("created_at", "event_id", *columns)))


def compute_pull_request_milestones(events: DataFrame) -> DataFrame:
    """Return one row per pull request with its first known author, first open and first merge."""
    first_with_author = first_event_where(
        F.col("pr_author_login").isNotNull(), "pr_author_login"
    )
    first_merge = first_event_where(F.col("pr_merged"), "actor_login", "pr_language")
    return (
        filter_numbered_pull_request_events(events)
        .groupBy(*PULL_REQUEST_KEY)
        .agg(
            first_with_author["pr_author_login"].alias("author"),
            F.min(F.when(F.col("pr_action") == OPENED, F.col("created_at"))).alias(
                "opened_at"
            ),
            first_merge["created_at"].alias("merged_at"),
            first_merge["actor_login"].alias("merged_by"),
            first_merge["pr_language"].alias("language"),
            F.count_if(F.col("pr_action") == REOPENED).alias("reopenings"),
        )
    )


def build_pull_request_lifecycle(events: DataFrame) -> DataFrame:
    """Return each pull request's author, merging login and time to merge, or null if unknown."""
    seconds_to_merge = whole_seconds_between("opened_at", "merged_at")
    milestones = compute_pull_request_milestones(events).drop("language")
    return milestones.withColumn(
        "seconds_to_merge", F.when(seconds_to_merge >= 0, seconds_to_merge)
    )


def match_merges_to_releases(events: DataFrame) -> DataFrame:
    """Join each merge to the next published release in its repository, if any."""
    payload = Json("payload")
    releases = (
        with_json(
            events.filter(F.col("event_type") == RELEASE), "payload", "raw_payload"
        )
        .filter(payload["action"].string() == PUBLISHED)
        .select(
            "repo_id",
            F.col("created_at").alias("released_at"),
            F.col("event_id").alias("release_event_id"),
            payload["release.tag_name"].string().alias("release_tag"),
        )
    )
    merges = filter_merge_events(events).select(
        "event_id", "repo_id", "pr_author_login", F.col("created_at").alias("merged_at")
    )
    merges_with_releases = asof_join(
        merges, releases, ["repo_id"], "merged_at", "released_at"
    )
    return merges_with_releases.drop("release_event_id")


def compute_maintainer_work_share(events: DataFrame) -> DataFrame:
    """Compute each maintainer's share of a repository's merged pull requests and pushes.

    A maintainer is a non-bot login that has merged a pull request in the repository.
    """
    actor = F.col("actor_login")
    author = F.col("pr_author_login")
    is_push = F.col("event_type") == PUSH

    def build_credit(login: Column, as_actor: bool) -> Column:
        return F.struct(login.alias("maintainer"), F.lit(as_actor).alias("as_actor"))

    # Credit each merge to both the login that merged it and the pull request author.
    credits = F.when(is_push, F.array(build_credit(actor, True))).otherwise(
        F.array(build_credit(actor, True), build_credit(author, False))
    )
    is_merge_actor = F.col("as_actor") & ~is_push
    login_stats = (
        events.filter(is_push | is_merge())
        .select("*", F.inline(credits))
        .groupBy("repo_id", "maintainer")
        .agg(
            F.count_if(is_merge_actor).alias("merges"),
            F.count_if(~F.col("as_actor")).alias("authored_merges"),
            F.count_if(is_merge_actor & (actor == author)).alias("self_merges"),
            F.count_if(is_push).alias("pushes"),
            F.bool_or(is_merge_actor & ~F.col("is_bot") & (actor != "")).alias(
                "maintains"
            ),
        )
    )
    repo_totals = (
        events.filter(is_push | is_merge())
        .groupBy("repo_id")
        .agg(
            F.count_if(~is_push).alias("all_merges"),
            F.count_if(is_push).alias("all_pushes"),
        )
    )
    return lookup_join(login_stats.filter("maintains"), repo_totals, "repo_id").select(
        "repo_id",
        "maintainer",
        "merges",
        "authored_merges",
        "self_merges",
        (F.col("authored_merges") / F.col("all_merges")).alias("authored_share"),
        F.try_divide("pushes", "all_pushes").alias("push_share"),
    )


def compute_review_pairs(events: DataFrame) -> DataFrame:
    """Count reviews and approvals per (reviewer, author) pair, and flag mutual pairs."""
    payload = Json("payload")
    reviews = with_json(
        events.filter(F.col("event_type") == REVIEW), "payload", "raw_payload"
    )
    reviewer = F.col("reviewer")
    author = F.col("author")
    pairs = (
        reviews.select(
            F.col("actor_login").alias("reviewer"),
            payload["pull_request.user.login"].string().alias("author"),
            "repo_id",
            (F.lower(payload["review.state"].string()) == "approved").alias("approved"),
        )
        .filter((reviewer != "") & (author != "") & (reviewer != author))
        .groupBy("reviewer", "author")
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("repo_id").alias("repos"),
            F.count_if("approved").alias("approvals"),
        )
    )
    unordered_pair_window = Window.partitionBy(
        F.least(reviewer, author), F.greatest(reviewer, author)
    )
    return pairs.withColumn("is_mutual", F.count("*").over(unordered_pair_window) == 2)
