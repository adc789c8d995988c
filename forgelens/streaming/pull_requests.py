"""Streaming jobs for top languages and pull request state. Stored events may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.analytics.languages import language_counts, rank_languages
from forgelens.analytics.pull_requests import (
    PULL_REQUEST_KEY,
    filter_numbered_pull_request_events,
)
from forgelens.operators.joins import prefilter_by_batch_keys
from forgelens.store.versions import Change
from forgelens.streaming.jobs import StreamJob
from forgelens.tables import Table
from forgelens.vocabulary import CLOSED, OPENED, REOPENED

LANGUAGE_COUNTS = Table(
    "live_language_counts",
    "actor string NOT NULL, language string NOT NULL, merge_count bigint NOT NULL",
    key=("actor", "language"),
    upserted=True,
)

# An upsert replaces all of an author's rows, so a language that leaves the top N is removed.
TOP_LANGUAGES = Table(
    "live_top_languages",
    f"{LANGUAGE_COUNTS.ddl}, language_rank bigint NOT NULL",
    key=("actor",),
    upserted=True,
)

PULL_REQUEST_STATES = Table(
    "pull_request_states",
    """repo_id bigint NOT NULL, pr_number int NOT NULL, state string NOT NULL,
    changed_at timestamp NOT NULL, changed_by string NOT NULL, event_count bigint NOT NULL""",
    key=PULL_REQUEST_KEY,
    upserted=True,
)


def build_language_ranking_job(min_merges: int = 10, top_n: int = 3) -> StreamJob:
    """Build a job that updates ``TOP_LANGUAGES``, re-ranking only authors whose counts changed."""

    def process_batch(change: Change, counts_df: DataFrame) -> None:
        upserted = change.upsert(LANGUAGE_COUNTS, counts_df)

        def filter_changed_authors(stored_df: DataFrame) -> DataFrame:
            prefiltered_df = prefilter_by_batch_keys(
                stored_df, upserted.rows, ["actor"], upserted.count
            )
            return prefiltered_df.join(upserted.rows, "actor", "left_semi")

        author_counts_df = change.snapshot().read(
            LANGUAGE_COUNTS, filter_changed_authors
        )
        change.upsert(
            TOP_LANGUAGES, rank_languages(author_counts_df, min_merges, top_n)
        )

    return StreamJob(
        "language_ranking", process_batch, prepare=language_counts, output_mode="update"
    )


def pull_request_states(events: DataFrame) -> DataFrame:
    """Return each pull request's state (open, closed or merged) from batch or streaming events.

    The latest event by event time sets the state, regardless of arrival order. On a timestamp tie,
    a close takes precedence over an open or reopen.
    """
    action = F.col("pr_action")
    is_close = (action == CLOSED).alias("closes")
    state = (
        F.when(action != CLOSED, "open")
        .when(F.col("pr_merged"), "merged")
        .otherwise("closed")
    )
    latest_event = F.max(
        F.struct(
            "created_at", is_close, "event_id", state.alias("state"), "actor_login"
        )
    )
    return (
        filter_numbered_pull_request_events(events)
        .filter(action.isin(OPENED, REOPENED, CLOSED))
        .groupBy(*PULL_REQUEST_KEY)
        .agg(
            latest_event["state"].alias("state"),
            latest_event["created_at"].alias("changed_at"),
            latest_event["actor_login"].alias("changed_by"),
            F.count("*").alias("event_count"),
        )
    )


def build_pull_request_state_job() -> StreamJob:
    """Build a job that upserts each pull request's latest state into ``PULL_REQUEST_STATES``."""
    return StreamJob(
        "pull_request_tracking",
        lambda change, states_df: change.upsert(PULL_REQUEST_STATES, states_df),
        prepare=pull_request_states,
        output_mode="update",
    )
