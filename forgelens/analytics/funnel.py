"""Conversion funnel from star to fork to opened pull request.

A step counts as a conversion if the same login performs it in the same repository within the
conversion window. Both window bounds are inclusive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.numbers import percentage
from forgelens.functions.utc import to_micros, micros_between, period_number
from forgelens.operators.asof import TIME_BUCKET_SIZE, find_next_follow_up
from forgelens.operators.joins import lookup_join
from forgelens.store.scratch import materialize
from forgelens.vocabulary import FORK, OPENED, PULL_REQUEST, STAR

FORK_WINDOW = timedelta(days=2)
PR_WINDOW = timedelta(days=5)

VISITOR_KEY = ("repo_id", "actor_login")


def _stage(funnel: DataFrame, event_type: str, time_col: str) -> DataFrame:
    stage_events = funnel.filter(F.col("event_type") == event_type)
    return stage_events.select(*VISITOR_KEY, F.col("occurred_at").alias(time_col))


def get_stars(funnel: DataFrame) -> DataFrame:
    """Return the repository, login and timestamp of each star."""
    return _stage(funnel, STAR, "starred_at")


def get_forks(funnel: DataFrame) -> DataFrame:
    """Return the repository, login and timestamp of each fork."""
    return _stage(funnel, FORK, "forked_at")


def get_opened_pull_requests(funnel: DataFrame) -> DataFrame:
    """Return the repository, login and timestamp of each opened pull request."""
    return _stage(funnel.filter(F.col("pr_action") == OPENED), PULL_REQUEST, "pr_at")


def match_stars_to_forks(
    funnel: DataFrame, within: timedelta = FORK_WINDOW
) -> DataFrame:
    """Return each star with its next fork time, or null. One fork can match several stars."""
    return find_next_follow_up(
        get_stars(funnel),
        get_forks(funnel),
        VISITOR_KEY,
        "starred_at",
        "forked_at",
        within,
    )


def match_forks_to_pull_requests(
    funnel: DataFrame, within: timedelta = PR_WINDOW
) -> DataFrame:
    """Return each fork with the time of the next opened pull request, or null."""
    pull_requests = get_opened_pull_requests(funnel)
    return find_next_follow_up(
        get_forks(funnel), pull_requests, VISITOR_KEY, "forked_at", "pr_at", within
    )


def compute_star_conversions(
    funnel: DataFrame,
    fork_within: timedelta = FORK_WINDOW,
    pr_within: timedelta = PR_WINDOW,
) -> DataFrame:
    """Match each star to its next fork, and that fork to its next opened pull request.

    A later fork does not restart the pull request window. All three stages share one timeline,
    split into time buckets as in ``operators.asof``: the next step is looked up in the current
    bucket first, falling back to the aggregates of later buckets.
    """
    event_type = F.col("event_type")
    event_time = F.col("occurred_at")
    is_step = event_type.isin(STAR, FORK) | (
        (event_type == PULL_REQUEST) & (F.col("pr_action") == OPENED)
    )
    bucket_key = [*VISITOR_KEY, "slice"]
    steps = funnel.filter(is_step).withColumn(
        "slice", period_number(event_time, TIME_BUCKET_SIZE)
    )
    # The default range frame includes steps with the same timestamp.
    lookahead_window = Window.partitionBy(*bucket_key).orderBy(event_time.desc())
    fork_struct = F.when(
        event_type == FORK, F.struct(event_time.alias("forked_at"), "pr_at")
    )
    timeline = (
        # Apply the join's implicit not-null filters here so that both sides reuse one shuffle.
        steps.filter(F.col("repo_id").isNotNull() & F.col("actor_login").isNotNull())
        .filter(F.col("slice").isNotNull())
        .withColumn(
            "pr_at",
            F.min(F.when(event_type == PULL_REQUEST, event_time)).over(
                lookahead_window
            ),
        )
        .withColumn("fork", F.min(fork_struct).over(lookahead_window))
    )

    buckets_desc_window = Window.partitionBy(*VISITOR_KEY).orderBy(F.desc("slice"))
    later_buckets_window = buckets_desc_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    fork_with_pr = F.col("fork").withField(
        "pr_at", F.coalesce("fork.pr_at", "later_pr_at")
    )
    later_bucket_steps = (
        timeline.groupBy(bucket_key)
        .agg(F.min("pr_at").alias("pr_at"), F.min("fork").alias("fork"))
        .withColumn("later_pr_at", F.min("pr_at").over(later_buckets_window))
        .select(
            *bucket_key,
            "later_pr_at",
            F.min(fork_with_pr).over(later_buckets_window).alias("later_fork"),
        )
        .dropna("all", subset=["later_pr_at", "later_fork"])
    )

    next_fork = F.coalesce(fork_with_pr, "later_fork")
    has_fork = micros_between(event_time, next_fork["forked_at"]) <= to_micros(
        fork_within
    )
    has_pr = has_fork & (
        micros_between(next_fork["forked_at"], next_fork["pr_at"])
        <= to_micros(pr_within)
    )
    return (
        timeline.filter(event_type == STAR)
        .join(later_bucket_steps, bucket_key, "left")
        .select(
            *VISITOR_KEY,
            event_time.alias("starred_at"),
            F.when(has_fork, next_fork["forked_at"]).alias("forked_at"),
            F.when(has_pr, next_fork["pr_at"]).alias("pr_at"),
        )
    )


def get_popular_repos(funnel: DataFrame, min_stars: int) -> DataFrame:
    """Return the repositories with at least ``min_stars`` stars under a single name."""
    return (
        funnel.filter(F.col("event_type") == STAR)
        .groupBy("repo_id", "repo_name")
        .agg(F.count("*").alias("total_stars"))
        .filter(F.col("total_stars") >= min_stars)
    )


def filter_funnel_by_repos(funnel: DataFrame, repos: DataFrame) -> DataFrame:
    """Keep the funnel rows whose ``repo_id`` is in ``repos``, regardless of repository name."""
    return lookup_join(funnel, repos.select("repo_id"), "repo_id", "left_semi")


def count_conversions(conversions: DataFrame) -> DataFrame:
    """Count the stars that reached each stage per repository. Counts rows, not distinct logins."""
    star_count = F.count("*")
    fork_count = F.count("forked_at")
    pr_count = F.count("pr_at")
    return conversions.groupBy("repo_id").agg(
        star_count.alias("total_stargazers"),
        fork_count.alias("forked_within_2d"),
        percentage(fork_count, star_count).alias("pct_starred_to_fork"),
        pr_count.alias("pr_within_5d_of_fork"),
        percentage(pr_count, fork_count).alias("pct_fork_to_pr"),
    )


def conversion_funnel(
    funnel: DataFrame,
    min_stars: int = 500,
    fork_within: timedelta = FORK_WINDOW,
    pr_within: timedelta = PR_WINDOW,
) -> DataFrame:
    """Return conversion counts and percentages for popular repositories, most starred first."""
    popular_repos = materialize(get_popular_repos(funnel, min_stars))
    counts = count_conversions(
        compute_star_conversions(
            filter_funnel_by_repos(funnel, popular_repos), fork_within, pr_within
        )
    )
    sort_order = [F.desc("total_stars"), "repo_name", "repo_id"]
    return popular_repos.join(counts, "repo_id").orderBy(*sort_order).drop("repo_id")


def build_stargazer_funnel(
    funnel: DataFrame,
    fork_within: timedelta = FORK_WINDOW,
    pr_within: timedelta = PR_WINDOW,
) -> DataFrame:
    """Compute star-to-fork and fork-to-PR conversion rates per repository, by distinct login.

    The fork-to-PR rate covers all forkers, whether or not they starred the repository.
    """
    events_with_login = funnel.filter(F.col("actor_login") != "")
    star_conversions = match_stars_to_forks(events_with_login, fork_within).select(
        *VISITOR_KEY, F.col("forked_at").isNotNull().alias("star_converted")
    )
    fork_conversions = match_forks_to_pull_requests(
        events_with_login, pr_within
    ).select(*VISITOR_KEY, F.col("pr_at").isNotNull().alias("fork_converted"))
    # star_converted is null if the login never starred, and fork_converted if it never forked.
    visitor_flags = (
        star_conversions.unionByName(fork_conversions, allowMissingColumns=True)
        .groupBy(*VISITOR_KEY)
        .agg(
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("star_converted", "fork_converted")
            )
        )
    )
    stargazers = F.count("star_converted")
    converted_stargazers = F.count_if("star_converted")
    forkers = F.count("fork_converted")
    converted_forkers = F.count_if("fork_converted")
    return (
        visitor_flags.groupBy("repo_id")
        .agg(
            stargazers.alias("stargazers"),
            converted_stargazers.alias("stargazers_forked"),
            F.try_divide(converted_stargazers, stargazers).alias("fork_rate"),
            forkers.alias("forkers"),
            converted_forkers.alias("forkers_opened"),
            F.try_divide(converted_forkers, forkers).alias("pr_rate"),
        )
        .filter(F.col("stargazers") > 0)
    )
