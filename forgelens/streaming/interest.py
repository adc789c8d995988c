"""Streaming jobs over funnel events: trending repositories and star-to-fork conversions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.analytics.funnel import FORK_WINDOW, VISITOR_KEY, get_forks, get_stars
from forgelens.functions.utc import (
    to_micros,
    micros_between,
    period_number,
    whole_seconds_between,
)
from forgelens.store.versions import Store
from forgelens.streaming.jobs import StreamJob
from forgelens.tables import Table
from forgelens.vocabulary import FORK, STAR

REPO_INTEREST = Table(
    "repo_interest",
    """period_start timestamp NOT NULL, repo_id bigint NOT NULL, stars bigint NOT NULL,
    forks bigint NOT NULL""",
    key=("period_start", "repo_id"),
    upserted=True,
)

STAR_FORK_MATCHES = Table(
    "star_fork_matches",
    """repo_id bigint NOT NULL, actor_login string NOT NULL, starred_at timestamp NOT NULL,
    forked_at timestamp NOT NULL, seconds_to_fork bigint NOT NULL""",
    key=(*VISITOR_KEY, "starred_at", "forked_at"),
)

# Number of time buckets the star-to-fork join window is divided into.
_NUM_TIME_BUCKETS = 4


def build_repo_interest_job(
    window_duration: str = "24 hours", slide_duration: str = "6 hours"
) -> StreamJob:
    """Build a job that upserts sliding-window star and fork counts into ``REPO_INTEREST``."""

    def count_by_window(funnel: DataFrame) -> DataFrame:
        event_type = F.col("event_type")
        return (
            funnel.filter(event_type.isin(STAR, FORK))
            .groupBy(
                F.window("occurred_at", window_duration, slide_duration), "repo_id"
            )
            .agg(
                F.count_if(event_type == STAR).alias("stars"),
                F.count_if(event_type == FORK).alias("forks"),
            )
            .select(
                F.col("window.start").alias("period_start"), "repo_id", "stars", "forks"
            )
        )

    return StreamJob(
        "repo_interest",
        lambda change, counts_df: change.upsert(REPO_INTEREST, counts_df),
        prepare=count_by_window,
        output_mode="update",
    )


def get_trending_repos(store: Store, min_stars: int = 10) -> DataFrame:
    """Return the (window, repository) rows with at least ``min_stars`` stars so far."""
    return store.read(REPO_INTEREST).filter(F.col("stars") >= min_stars)


def build_star_fork_join_job(max_delay: timedelta = FORK_WINDOW) -> StreamJob:
    """Build a stream-stream join job that appends star-fork pairs to ``STAR_FORK_MATCHES``.

    A fork matches every star by the same actor on the same repository up to ``max_delay`` earlier.
    Either event may arrive first. The star's time bucket is part of the join key, which spreads a
    hot key's state across tasks and compares each fork only with stars in nearby buckets.
    """
    bucket_size = max(max_delay / _NUM_TIME_BUCKETS, timedelta(seconds=1))

    def join_stars_to_forks(funnel: DataFrame) -> DataFrame:
        forked_at = F.col("forked_at")
        earliest_star = F.timestamp_micros(
            F.unix_micros(forked_at) - to_micros(max_delay)
        )
        bucket_range = F.sequence(
            period_number(earliest_star, bucket_size),
            period_number(forked_at, bucket_size),
        )
        return (
            get_stars(funnel)
            .withColumn("slice", period_number("starred_at", bucket_size))
            .join(
                get_forks(funnel).withColumn("slice", F.explode(bucket_range)),
                [*VISITOR_KEY, "slice"],
            )
            .filter(
                micros_between("starred_at", forked_at).between(0, to_micros(max_delay))
            )
            .withColumn(
                "seconds_to_fork", whole_seconds_between("starred_at", forked_at)
            )
            .drop("slice")
        )

    return StreamJob(
        "star_fork_matching",
        lambda change, matches_df: change.append(STAR_FORK_MATCHES, matches_df),
        prepare=join_stars_to_forks,
    )
