"""Intermediate results of the five standard reports, for investigating unexpected values."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.analytics import authorship, collaborators, funnel, languages, network
from forgelens.sources.datasets import read_table, read_tables
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS, FUNNEL


def merged_prs(spark: SparkSession, location: str) -> DataFrame:
    """Return the merged pull requests that count towards their author's languages."""
    credited_merges = languages.get_credited_merges(read_table(spark, location, EVENTS))
    return credited_merges.select(
        "event_id", "repo_id", "pr_number", "created_at", "actor", "language"
    )


def language_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count merged pull requests per author and language."""
    return languages.language_counts(read_table(spark, location, EVENTS))


def qualified_languages(
    spark: SparkSession, location: str, min_merges: int = 10
) -> DataFrame:
    """Return all language counts for authors with at least ``min_merges`` merges."""
    return languages.filter_by_min_merges(language_counts(spark, location), min_merges)


def author_totals(
    spark: SparkSession, location: str, min_merges: int = 10
) -> DataFrame:
    """Return the total merge count of each author with at least ``min_merges`` merges."""
    qualified_counts = qualified_languages(spark, location, min_merges)
    return qualified_counts.select("actor", "total_merges").distinct()


def rank_languages(
    spark: SparkSession, location: str, min_merges: int = 10, top_n: int = 3
) -> DataFrame:
    """Return each author's top languages with a rank column, for joining to other tables."""
    return languages.rank_languages(language_counts(spark, location), min_merges, top_n)


def repo_pr_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count pull request events per repository, separately for each of its names."""
    return authorship.count_pull_request_events(read_table(spark, location, EVENTS))


def top_repos(spark: SparkSession, location: str, limit: int = 50) -> DataFrame:
    """Return the repositories with the most pull request events."""
    return authorship.get_top_repos_by_pr_events(
        read_table(spark, location, EVENTS), limit
    )


def top_repo_commits(spark: SparkSession, location: str, limit: int = 50) -> DataFrame:
    """Return the top repositories' commits, duplicated if a repository ranks under two names."""
    events, commits = read_tables(spark, location, EVENTS, COMMITS)
    top_repos_df = authorship.get_top_repos_by_pr_events(events, limit)
    return authorship.filter_commits_in_top_repos(commits, top_repos_df, limit).drop(
        "commit_pos"
    )


def attributable_commits(spark: SparkSession, location: str) -> DataFrame:
    """Return the commits that can be attributed to an author."""
    return authorship.filter_attributable_commits(
        read_table(spark, location, COMMITS)
    ).drop("commit_pos")


def author_commit_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count commits per author and repository."""
    return authorship.count_commits_by_author(read_table(spark, location, COMMITS))


def pusher_push_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count non-empty pushes per login and repository."""
    return authorship.count_pushes_by_login(read_table(spark, location, COMMITS))


def rank_authors(spark: SparkSession, location: str, top_n: int = 5) -> DataFrame:
    """Return the top commit authors of each repository."""
    return authorship.rank_top_authors(read_table(spark, location, COMMITS), top_n)


def rank_pushers(spark: SparkSession, location: str, top_n: int = 5) -> DataFrame:
    """Return the top pushers of each repository."""
    return authorship.rank_top_pushers(read_table(spark, location, COMMITS), top_n)


def pair_stats(spark: SparkSession, location: str, min_shared: int = 3) -> DataFrame:
    """Return all pairs of frequent collaborators, without a top-N limit."""
    return collaborators.find_frequent_pairs(
        read_table(spark, location, CONTRIBUTIONS), min_shared
    )


def funnel_stages(spark: SparkSession, location: str) -> DataFrame:
    """Return all stars, forks and opened pull requests, with one timestamp column per stage."""
    funnel_events = read_table(spark, location, FUNNEL)
    return (
        funnel.get_stars(funnel_events)
        .unionByName(funnel.get_forks(funnel_events), allowMissingColumns=True)
        .unionByName(
            funnel.get_opened_pull_requests(funnel_events), allowMissingColumns=True
        )
    )


def popular_repos(
    spark: SparkSession, location: str, min_stars: int = 500
) -> DataFrame:
    """Return the repositories that meet the conversion funnel's ``min_stars`` threshold."""
    return funnel.get_popular_repos(read_table(spark, location, FUNNEL), min_stars)


def popular_repo_events(
    spark: SparkSession, location: str, min_stars: int = 500
) -> DataFrame:
    """Return the star, fork and pull request events of the popular repositories."""
    funnel_events = read_table(spark, location, FUNNEL)
    return funnel.filter_funnel_by_repos(
        funnel_events, funnel.get_popular_repos(funnel_events, min_stars)
    )


def star_to_fork(spark: SparkSession, location: str) -> DataFrame:
    """Match each star to the subsequent fork that counts as its conversion, if any."""
    return funnel.match_stars_to_forks(read_table(spark, location, FUNNEL))


def fork_to_pr(spark: SparkSession, location: str) -> DataFrame:
    """Match each fork to the subsequent pull request that counts as its conversion, if any."""
    return funnel.match_forks_to_pull_requests(read_table(spark, location, FUNNEL))


def funnel_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return conversion metrics for every starred repository, regardless of star count."""
    return funnel.count_conversions(
        funnel.compute_star_conversions(read_table(spark, location, FUNNEL))
    )


def _load_edges_and_seed(
    spark: SparkSession, location: str, seed_actor: str | None
) -> tuple[DataFrame, str | None]:
    contributions = read_table(spark, location, CONTRIBUTIONS)
    return contributions, network.resolve_seed_actor(contributions, seed_actor)


def first_hop(
    spark: SparkSession, location: str, seed_actor: str | None = None
) -> DataFrame:
    """Return a developer's direct collaborators, with each repository they share."""
    return network.get_first_hop(
        *_load_edges_and_seed(spark, location, seed_actor)
    ).distinct()


def frontier_edges(
    spark: SparkSession, location: str, seed_actor: str | None = None
) -> DataFrame:
    """Return all contribution edges of a developer's direct collaborators."""
    edges, seed = _load_edges_and_seed(spark, location, seed_actor)
    return network.get_frontier_edges(edges, network.get_first_hop(edges, seed))


def second_hop(
    spark: SparkSession, location: str, seed_actor: str | None = None
) -> DataFrame:
    """Return the logins two hops from a developer, with each connecting repository."""
    edges, seed = _load_edges_and_seed(spark, location, seed_actor)
    return network.get_second_hop(
        edges, seed, network.get_first_hop(edges, seed)
    ).distinct()


def all_hops(
    spark: SparkSession, location: str, seed_actor: str | None = None
) -> DataFrame:
    """Return a developer's two-hop network as one row per login and connecting repository."""
    return network.get_two_hop_neighbors(
        *_load_edges_and_seed(spark, location, seed_actor)
    ).distinct()
