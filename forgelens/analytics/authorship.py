"""Per-repository metrics comparing commit authors with pushers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.numbers import floor_div
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_key, top_per_group
from forgelens.store.scratch import materialize
from forgelens.vocabulary import PULL_REQUEST

AUTHOR_KEY = ("author_name", "author_email")

# Maximum number of top repositories to broadcast in a join.
MAX_BROADCAST_REPOS = 100_000


def filter_attributable_commits(commits: DataFrame) -> DataFrame:
    """Keep commits with an author name, excluding force pushes as they mostly repeat history."""
    return commits.filter(F.col("author_name").isNotNull() & ~F.col("forced"))


def count_pull_request_events(events: DataFrame) -> DataFrame:
    """Count pull request events of any action by repository id and name."""
    pr_events = events.filter(F.col("event_type") == PULL_REQUEST)
    return pr_events.groupBy("repo_id", "repo_name").agg(F.count("*").alias("pr_count"))


def get_top_repos_by_pr_events(events: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of ``count_pull_request_events``, breaking ties by lowest id."""
    sort_order = [F.desc("pr_count"), "repo_id", "repo_name"]
    return count_pull_request_events(events).orderBy(*sort_order).limit(limit)


def filter_commits_in_top_repos(
    commits: DataFrame, ranked_repos: DataFrame, limit: int
) -> DataFrame:
    """Return the commits in ``ranked_repos``, once for each name a repository is listed under."""
    repo_ids = ranked_repos.select("repo_id")
    return commits.join(
        F.broadcast(repo_ids) if limit <= MAX_BROADCAST_REPOS else repo_ids, "repo_id"
    )


def count_commits_by_author(commits: DataFrame) -> DataFrame:
    """Count commits by repository and author. A null email is grouped as a separate value."""
    by_author = filter_attributable_commits(commits).groupBy("repo_id", *AUTHOR_KEY)
    return by_author.agg(F.count("*").alias("commit_count"))


def count_pushes_by_login(commits: DataFrame) -> DataFrame:
    """Count non-empty pushes by repository and login, including force pushes."""
    by_pusher = commits.groupBy("repo_id", "pusher_login")
    return by_pusher.agg(F.count_distinct("event_id").alias("push_count"))


def rank_top_authors(
    commits: DataFrame, top_n: int, rank_col: str = "commit_author_rank"
) -> DataFrame:
    """Return each repository's top authors by commit count, with their rank in ``rank_col``."""
    sort_order = [
        F.desc("commit_count"),
        "author_name",
        F.asc_nulls_last("author_email"),
    ]
    return top_per_group(
        count_commits_by_author(commits), ["repo_id"], sort_order, top_n, rank_col
    )


def rank_top_pushers(
    commits: DataFrame, top_n: int, rank_col: str = "pusher_rank"
) -> DataFrame:
    """Return each repository's top logins by push count, with their rank in ``rank_col``."""
    sort_order = [F.desc("push_count"), "pusher_login"]
    return top_per_group(
        count_pushes_by_login(commits), ["repo_id"], sort_order, top_n, rank_col
    )


def authors_vs_pushers(
    events: DataFrame, commits: DataFrame, top_repos: int = 50, top_n: int = 5
) -> DataFrame:
    """Compare the top authors and pushers of the repositories with the most pull request events.

    Each repository yields the cross product of its top authors and pushers, at most ``top_n`` by
    ``top_n`` rows, with nulls for an empty side. If a repository is listed under two names, its
    commit counts are doubled but its push counts are not.
    """
    ranked_repos = get_top_repos_by_pr_events(events, top_repos)
    top_repo_commits = filter_commits_in_top_repos(commits, ranked_repos, top_repos)
    rank_order = F.asc_nulls_last("commit_author_rank"), F.asc_nulls_last("pusher_rank")
    return (
        ranked_repos.join(rank_top_authors(top_repo_commits, top_n), "repo_id", "left")
        .join(rank_top_pushers(top_repo_commits, top_n), "repo_id", "left")
        .orderBy(F.desc("pr_count"), "repo_name", *rank_order, "repo_id")
        .drop("repo_id")
    )


def build_repo_leaderboards(commits: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each repository's top authors and top pushers, joined on their rank (``place``)."""
    authors = rank_top_authors(commits, top_n, "place")
    pushers = rank_top_pushers(commits, top_n, "place")
    leaderboards = authors.join(pushers, ["repo_id", "place"], "full")
    return leaderboards.withColumn("place", F.col("place").cast("int"))


def compute_bus_factors(commits: DataFrame) -> DataFrame:
    """Compute each repository's bus factor: the fewest authors covering over half of its commits.

    Commits pushed more than once are deduplicated first.
    """
    dedup_key = ["repo_id", "sha", F.when(F.col("sha").isNull(), F.col("commit_id"))]
    distinct_commits = first_per_key(
        filter_attributable_commits(commits), dedup_key, ["commit_id"]
    )
    # Group authors with the same commit count into tiers, so n commits yield under sqrt(2n) rows.
    tiers = (
        count_commits_by_author(distinct_commits)
        .groupBy("repo_id", F.col("commit_count").alias("each"))
        .agg(F.count("*").alias("authors"), F.sum("commit_count").alias("commits"))
    )
    repo_window = Window.partitionBy("repo_id")
    majority = floor_div(F.sum("commits").over(repo_window), 2) + 1
    higher_tier_commits = F.sum("commits").over(
        repo_window.orderBy(F.desc("each"))
    ) - F.col("commits")
    commits_needed = F.greatest(majority - higher_tier_commits, F.lit(0))
    authors_needed = F.least(
        floor_div(commits_needed + F.col("each") - 1, F.col("each")), F.col("authors")
    )
    return (
        tiers.withColumn("needed", authors_needed)
        .groupBy("repo_id")
        .agg(
            F.sum("commits").alias("commit_count"),
            F.sum("authors").alias("authors"),
            F.sum("needed").alias("bus_factor"),
            (F.max("each") / F.sum("commits")).alias("top_author_share"),
        )
    )


def find_repushed_commits(commits: DataFrame) -> DataFrame:
    """Find commits pushed more than once, with the time, repository and pusher of the first push."""
    commits = commits.dropna(subset="sha")
    sha_counts = commits.groupBy("sha").count()
    duplicate_shas = materialize(sha_counts.filter(F.col("count") > 1).select("sha"))
    first_push = F.min(F.struct("pushed_at", "commit_id", "repo_id", "pusher_login"))
    return (
        lookup_join(commits, duplicate_shas, "sha", "left_semi")
        .groupBy("sha")
        .agg(
            F.count_distinct("event_id").alias("pushes"),
            F.count_distinct(F.when(F.col("forced"), F.col("event_id"))).alias(
                "forced_pushes"
            ),
            F.count_distinct("repo_id").alias("repos"),
            first_push["pushed_at"].alias("first_pushed_at"),
            first_push["repo_id"].alias("origin_repo_id"),
            first_push["pusher_login"].alias("origin_pusher"),
        )
        .filter(F.col("pushes") > 1)
    )
