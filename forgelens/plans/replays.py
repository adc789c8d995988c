"""Plans that replay a table through a streaming job in micro-batches and return the result."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.hours import DEFAULT_WINDOW, HourWindow
from forgelens.functions.utc import utc_day
from forgelens.sources.archives import filter_successful_fetches
from forgelens.sources.datasets import read_table
from forgelens.store.versions import Store
from forgelens.streaming import (
    activity,
    collaborators,
    interest,
    loading,
    pull_requests,
)
from forgelens.streaming.following import FolderWatcher, build_recovery_report
from forgelens.streaming.jobs import StreamJob
from forgelens.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    replay_file_deliveries,
    replay,
)
from forgelens.tables import (
    COMMITS,
    CONTRIBUTIONS,
    EVENTS,
    FEED_LINES,
    FILE_FETCHES,
    FUNNEL,
    HISTORY,
    RAW_EVENTS,
)


def stream_ingest(
    spark: SparkSession, location: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Ingest hourly files in arrival order and count rows per repository in each table."""
    fetches = read_table(spark, location, FILE_FETCHES)
    snapshot = replay(fetches, "fetch_id", loading.file_loading(), batches).snapshot()
    tables_by_count_column = {
        "event_rows": EVENTS,
        "commit_rows": COMMITS,
        "contribution_rows": CONTRIBUTIONS,
        "funnel_rows": FUNNEL,
    }
    tagged_dfs = (
        snapshot.read(table).select("repo_id", F.lit(name).alias("kind"))
        for name, table in tables_by_count_column.items()
    )
    count_exprs = (
        F.count_if(F.col("kind") == name).alias(name) for name in tables_by_count_column
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("repo_id").agg(*count_exprs)
    )


def load_history(
    spark: SparkSession, location: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the loader's running totals after each file, persisted across stream restarts."""
    fetches = read_table(spark, location, FILE_FETCHES)
    store = replay(fetches, "fetch_id", loading.file_loading(), batches)
    return store.read(HISTORY).drop("fetched_at")


def follow_replaced_files(
    spark: SparkSession, location: str, window: HourWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Watch a folder where redeliveries overwrite files, and report each file's final status."""
    store = Store(spark)
    for folder in replay_file_deliveries(
        filter_successful_fetches(read_table(spark, location, FILE_FETCHES), window)
    ):
        FolderWatcher(folder, window).start(store).awaitTermination()
    return build_recovery_report(store.snapshot())


def restart_replay(
    spark: SparkSession, location: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Load feed lines with a simulated failure and restart, then count rows by table and day."""
    store = Store(spark)
    loading.simulate_failure_and_restart(
        read_table(spark, location, FEED_LINES), store, batches
    )
    snapshot = store.snapshot()
    table_specs = {
        "events": (EVENTS, "created_at"),
        "commits": (COMMITS, "pushed_at"),
        "contributions": (CONTRIBUTIONS, "first_contributed"),
        "funnel": (FUNNEL, "occurred_at"),
    }
    tagged_dfs = (
        snapshot.read(table)
        .select(F.lit(name), utc_day(time_column))
        .toDF("table_name", "activity_day")
        for name, (table, time_column) in table_specs.items()
    )
    by_day = reduce(DataFrame.unionByName, tagged_dfs).groupBy(
        "table_name", "activity_day"
    )
    return by_day.agg(F.count("*").alias("row_count"))


def _replay_arrivals(
    spark: SparkSession, location: str, job: StreamJob, batches: int
) -> Store:
    raw_events = read_table(spark, location, RAW_EVENTS).drop("payload")
    return replay(raw_events, "arrival_no", job, batches)


def _replay_events(
    spark: SparkSession, location: str, job: StreamJob, batches: int
) -> Store:
    events = read_table(spark, location, EVENTS).drop("raw_payload")
    return replay(events, "created_at", job, batches)


def _replay_funnel(
    spark: SparkSession, location: str, job: StreamJob, batches: int
) -> Store:
    return replay(read_table(spark, location, FUNNEL), "occurred_at", job, batches)


def stream_dedup_events(
    spark: SparkSession, location: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Deduplicate the event stream so that each event appears exactly once."""
    store = _replay_arrivals(
        spark, location, activity.build_deduplication_job(), batches
    )
    return store.read(activity.UNIQUE_EVENTS)


def stream_hourly_activity(
    spark: SparkSession, location: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Maintain running event counts by hour and type, including late-arriving events."""
    store = _replay_arrivals(
        spark, location, activity.build_hourly_activity_job(), batches
    )
    return store.read(activity.HOURLY_ACTIVITY)


def stream_work_sessions(
    spark: SparkSession, location: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Sessionize each account's events as they arrive."""
    store = _replay_arrivals(
        spark, location, activity.build_work_sessions_job(), batches
    )
    return store.read(activity.WORK_SESSIONS)


def stream_trending_repos(
    spark: SparkSession,
    location: str,
    min_stars: int = 10,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return repositories that reach ``min_stars`` within a one-day sliding window."""
    store = _replay_funnel(spark, location, interest.build_repo_interest_job(), batches)
    return interest.get_trending_repos(store, min_stars)


def stream_star_to_fork(
    spark: SparkSession, location: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Join stars to forks by the same login within two days, regardless of arrival order."""
    store = _replay_funnel(
        spark, location, interest.build_star_fork_join_job(), batches
    )
    return store.read(interest.STAR_FORK_MATCHES)


def stream_top_languages(
    spark: SparkSession, location: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally maintain each developer's top languages."""
    store = _replay_events(
        spark, location, pull_requests.build_language_ranking_job(), batches
    )
    return store.read(pull_requests.TOP_LANGUAGES)


def stream_pull_request_state(
    spark: SparkSession, location: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Track the current state of each pull request: open, closed or merged."""
    store = _replay_events(
        spark, location, pull_requests.build_pull_request_state_job(), batches
    )
    return store.read(pull_requests.PULL_REQUEST_STATES)


def stream_collaborator_pairs(
    spark: SparkSession,
    location: str,
    min_shared: int = 3,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally maintain pairs of frequent collaborators as contributions arrive."""
    contributions = read_table(spark, location, CONTRIBUTIONS)
    job = collaborators.build_collaborator_pairs_job(min_shared)
    return replay(contributions, "first_contributed", job, batches).read(
        collaborators.COLLABORATOR_PAIRS
    )
