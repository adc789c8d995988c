"""Streaming jobs over validated events, which may include duplicates and late arrivals."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.utc import hour_start, to_micros, micros_between, period_number
from forgelens.operators.joins import prefilter_by_batch_keys
from forgelens.store.scratch import MaterializedResult, materialize, save
from forgelens.store.versions import Change
from forgelens.streaming.jobs import ApplyBatch, StreamJob
from forgelens.tables import Table
from forgelens.vocabulary import PUSH

SESSION_GAP = timedelta(minutes=30)

UNIQUE_EVENTS = Table(
    "unique_events",
    """event_id string NOT NULL, arrival_no bigint NOT NULL, event_type string NOT NULL,
    created_at timestamp NOT NULL, actor_login string NOT NULL, repo_id bigint NOT NULL,
    repo_name string NOT NULL""",
    key=("event_id",),
)

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    """hour_start timestamp NOT NULL, event_type string NOT NULL, event_count bigint NOT NULL,
    late_events bigint NOT NULL, last_source_hour timestamp NOT NULL""",
    key=("hour_start", "event_type"),
)

WORK_SESSIONS = Table(
    "work_sessions",
    """actor_login string NOT NULL, started_at timestamp NOT NULL, ended_at timestamp NOT NULL,
    event_count bigint NOT NULL, pushes bigint NOT NULL""",
    key=("actor_login", "started_at"),
    upserted=True,
)


def unseen_events(raw_events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by event ID, emitting only the first arrival. Requires update mode.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and shuffle every
    copy of an ID to one task. An aggregation avoids both, but re-emits an event when a duplicate
    arrives later. Those rows are filtered out because their min and max batch times differ.
    """
    return (
        raw_events.withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min(F.struct("arrival_no", *columns)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("event_id", "first.*")
    )


def _build_deduplicated_job(
    name: str, apply_batch: ApplyBatch, *columns: str
) -> StreamJob:
    return StreamJob(
        name, apply_batch, partial(unseen_events, columns=columns), output_mode="update"
    )


def build_deduplication_job() -> StreamJob:
    """Build a job that appends the first arrival of each event to ``UNIQUE_EVENTS``."""

    def apply_batch(change: Change, events: DataFrame) -> None:
        change.append(UNIQUE_EVENTS, events)

    columns = ("event_type", "created_at", "actor_login", "repo_id", "repo_name")
    return _build_deduplicated_job("event_deduplication", apply_batch, *columns)


def build_hourly_activity_job() -> StreamJob:
    """Build a job that maintains ``HOURLY_ACTIVITY``. Late events update their event-time hour."""

    def apply_batch(change: Change, events: DataFrame) -> None:
        increments_df = events.select(
            hour_start("created_at").alias("hour_start"),
            "event_type",
            F.lit(1).alias("event_count"),
            (F.col("created_at") < F.col("source_hour"))
            .cast("int")
            .alias("late_events"),
            F.col("source_hour").alias("last_source_hour"),
        )
        # The table has one row per hour and type regardless of volume, so overwrite it in full.
        totals_df = (
            change.read(HOURLY_ACTIVITY)
            .unionByName(increments_df)
            .groupBy(*HOURLY_ACTIVITY.key)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("late_events").alias("late_events"),
                F.max("last_source_hour").alias("last_source_hour"),
            )
        )
        change.replace(HOURLY_ACTIVITY, totals_df)

    return _build_deduplicated_job(
        "hourly_activity", apply_batch, "event_type", "created_at", "source_hour"
    )


def build_work_sessions_job(gap: timedelta = SESSION_GAP) -> StreamJob:
    """Build a job that sessionizes events into ``WORK_SESSIONS``.

    Inactivity longer than ``gap`` starts a new session. Each micro-batch rewrites only the
    sessions close in time to its events.
    """

    def apply_batch(change: Change, events: DataFrame) -> None:
        event_spans = save(
            events.filter(F.col("actor_login") != "").select(
                "actor_login",
                F.col("created_at").alias("started_at"),
                F.col("created_at").alias("ended_at"),
                F.lit(1).alias("event_count"),
                (F.col("event_type") == PUSH).cast("int").alias("pushes"),
            )
        )
        prefilter = partial(_find_nearby_sessions, moments=event_spans, gap=gap)
        affected_df = materialize(change.snapshot().read(WORK_SESSIONS, prefilter))
        merged_df = merge_sessions(affected_df.unionByName(event_spans.rows), gap)
        change.upsert(WORK_SESSIONS, merged_df, instead_of=affected_df)

    return _build_deduplicated_job(
        "work_sessions", apply_batch, "event_type", "created_at", "actor_login"
    )


def _find_nearby_sessions(
    sessions: DataFrame, moments: MaterializedResult, gap: timedelta
) -> DataFrame:
    """Return sessions within one time bucket of an event by the same actor in ``moments``.

    This is a safe snapshot prefilter: sessions only grow, so if one revision matches, all later
    revisions do too.
    """
    join_keys = ["actor_login", "period"]
    event_buckets_df = moments.rows.withColumn(
        "period", period_number("started_at", gap)
    ).select(join_keys)
    bucket_range = F.sequence(
        period_number("started_at", gap) - 1, period_number("ended_at", gap) + 1
    )
    actor_sessions_df = prefilter_by_batch_keys(
        sessions, event_buckets_df, ["actor_login"], moments.count
    )
    session_buckets_df = actor_sessions_df.withColumn("period", F.explode(bucket_range))
    candidates_df = prefilter_by_batch_keys(
        session_buckets_df, event_buckets_df, join_keys, moments.count
    )
    return (
        candidates_df.join(event_buckets_df.distinct(), join_keys, "left_semi")
        .drop("period")
        .distinct()
    )


def merge_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each actor's activity spans that are at most ``gap`` apart into sessions.

    Spans that start in the same ``gap``-sized time bucket always share a session. Pre-aggregating
    them limits the window function's input to one row per bucket, even for very active actors.
    """
    aggregates = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        F.sum("pushes").alias("pushes"),
    )
    actor_window = Window.partitionBy("actor_login").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("actor_login", period_number("started_at", gap))
        .agg(*aggregates)
        .withColumn(
            "after_pause", micros_between(previous_end, "started_at") > to_micros(gap)
        )
        .withColumn("session", F.count_if("after_pause").over(actor_window))
        .groupBy("actor_login", "session")
        .agg(*aggregates)
        .drop("session")
    )
