"""Plans that preview how the loader transforms pending lines and events, without loading them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.logins import BOT_PATTERNS, looks_like_bot
from forgelens.ingest import drift, quality, sinks
from forgelens.ingest.envelope import filter_accepted, parse_lines, filter_rejected
from forgelens.ingest.extra_types import has_custom_handler, preview_handlers
from forgelens.ingest.intake import (
    standardize_raw_events,
    deduplicate_raw_events,
    extract_feed_lines,
)
from forgelens.ingest.normalize import (
    extract_commit_rows,
    extract_contribution_rows,
    extract_funnel_rows,
    normalize,
)
from forgelens.sources.datasets import read_table, read_tables
from forgelens.store.scratch import save
from forgelens.store.versions import Store
from forgelens.tables import CONTRIBUTIONS, EVENTS, FEED_LINES, FUNNEL, RAW_EVENTS
from forgelens.vocabulary import FORK, PULL_REQUEST, PUSH

log = logging.getLogger(__name__)

_COMMON_COLUMNS = (
    "event_id",
    "event_type",
    "created_at",
    "actor_login",
    "actor_id",
    "is_bot",
    "repo_id",
    "repo_name",
)
_COMMIT_COLUMNS = (
    "event_id",
    "commit_pos",
    "sha",
    "repo_id",
    "repo_name",
    "pusher_login",
    "author_name",
    "author_email",
    "forced",
    "pushed_at",
)
_EDGE_COLUMNS = (*CONTRIBUTIONS.key, "repo_name", "first_contributed")


def _read_raw_events(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, RAW_EVENTS)


def _normalize_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    return normalize(events.filter(F.col("event_type").isin(*event_types)))


def _read_first_arrivals(
    spark: SparkSession, location: str, *event_types: str
) -> DataFrame:
    type_filter = F.col("event_type").isin(*event_types)
    return normalize(
        deduplicate_raw_events(_read_raw_events(spark, location), type_filter)
    )


def _parse_feed(spark: SparkSession, location: str) -> DataFrame:
    lines = extract_feed_lines(read_table(spark, location, FEED_LINES))
    return parse_lines(lines).withColumnRenamed("arrival", "line_id")


def parse_json_lines(spark: SparkSession, location: str) -> DataFrame:
    """Count total lines, malformed JSON lines and invalid events per source hour."""
    counters = (expr.alias(name) for name, expr in quality.line_counters().items())
    return _parse_feed(spark, location).groupBy("source_hour").agg(*counters)


def validate_envelope(
    spark: SparkSession, location: str, store_root: str | None = None
) -> DataFrame:
    """Validate each feed line and return its event id or reject reason.

    Rejected lines are quarantined in the store at ``store_root``, by default a new one.
    """
    result_cols = ["line_id", "event_id", "reject_reason"]
    source_cols = ["fetch_id", "feed_id", "filename", "line_no", "source_hour", "line"]
    parsed = _parse_feed(spark, location)
    validated = save(
        parsed.select(*result_cols, *source_cols), **quality.line_counters()
    )
    log.info("lines checked: %s", validated.metrics)
    with Store(spark, store_root).change() as txn:
        sinks.quarantine_rejects(
            txn, sinks.StagedBatch(filter_rejected(validated.rows), validated.count)
        )
    return validated.rows.select(result_cols)


def base_events(spark: SparkSession, location: str) -> DataFrame:
    """Return the valid lines with the columns common to all event types and the raw payload."""
    events = filter_accepted(_parse_feed(spark, location))
    flagged_events = events.withColumn("is_bot", looks_like_bot("actor_login"))
    return flagged_events.select("line_id", *_COMMON_COLUMNS, "raw_payload")


def first_wins_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Return the arrival of each pending event that the loader's deduplication would keep."""
    deduplicated = deduplicate_raw_events(_read_raw_events(spark, location))
    return deduplicated.select(
        "event_id", F.col("arrival").alias("arrival_no"), "source_hour"
    )


def conflicting_copies(spark: SparkSession, location: str) -> DataFrame:
    """Return pending events with conflicting duplicates, where keeping the first loses data."""
    return quality.find_conflicting_duplicates(_read_raw_events(spark, location))


def normalize_events(spark: SparkSession, location: str) -> DataFrame:
    """Return deduplicated events in the events table schema, without the raw payload."""
    events = normalize(deduplicate_raw_events(_read_raw_events(spark, location)))
    return events.select(EVENTS.columns).drop("raw_payload")


def passthrough_events(spark: SparkSession, location: str) -> DataFrame:
    """Return the events of known types that have no type-specific columns."""
    passthrough_types = [
        name
        for name, handler in normalize.handlers.by_type.items()
        if not handler.columns
    ]
    return _read_first_arrivals(spark, location, *passthrough_types).select(
        *_COMMON_COLUMNS
    )


def pull_request_fields(spark: SparkSession, location: str) -> DataFrame:
    """Return each pull request event's number, author, action, merge state, language and base."""
    events = _read_first_arrivals(spark, location, PULL_REQUEST)
    return events.select(
        "event_id", *(name for name in EVENTS.columns if name.startswith("pr_"))
    )


def fork_fields(spark: SparkSession, location: str) -> DataFrame:
    """Return the ids of the source repository and the new fork for each fork event."""
    events = _read_first_arrivals(spark, location, FORK)
    return events.select("event_id", "repo_id", "fork_forkee_repo_id")


def _extract_candidate_commits(spark: SparkSession, location: str) -> DataFrame:
    return extract_commit_rows(
        _normalize_by_type(
            standardize_raw_events(_read_raw_events(spark, location)), PUSH
        )
    )


def explode_commits(spark: SparkSession, location: str) -> DataFrame:
    """Return the commits in every arrival of a push, to show how redelivered pushes differ."""
    candidate_commits = _extract_candidate_commits(spark, location)
    return candidate_commits.select(
        F.col("arrival").alias("arrival_no"), *_COMMIT_COLUMNS
    ).distinct()


def extract_commits(spark: SparkSession, location: str) -> DataFrame:
    """Return the deduplicated commits of each push, with their author and pusher."""
    return sinks.deduplicate_commits(
        _extract_candidate_commits(spark, location)
    ).select(*_COMMIT_COLUMNS)


def _extract_candidate_edges(
    spark: SparkSession, location: str, *event_types: str
) -> DataFrame:
    return extract_contribution_rows(
        _normalize_by_type(
            standardize_raw_events(_read_raw_events(spark, location)), *event_types
        )
    )


def _extract_deduplicated_edges(
    spark: SparkSession, location: str, *event_types: str
) -> DataFrame:
    candidate_edges = _extract_candidate_edges(spark, location, *event_types)
    return sinks.deduplicate_by_key(candidate_edges, CONTRIBUTIONS).select(
        *_EDGE_COLUMNS
    )


def contribution_edges(spark: SparkSession, location: str) -> DataFrame:
    """Return the login-to-repository edges derived from pushes and pull requests."""
    return _extract_deduplicated_edges(spark, location, PUSH, PULL_REQUEST)


def pusher_edges(spark: SparkSession, location: str) -> DataFrame:
    """Return the edges from pushers to repositories."""
    return _extract_deduplicated_edges(spark, location, PUSH)


def pr_author_edges(spark: SparkSession, location: str) -> DataFrame:
    """Return the edges from pull request authors to repositories."""
    return _extract_deduplicated_edges(spark, location, PULL_REQUEST)


def all_edges(spark: SparkSession, location: str) -> DataFrame:
    """Return the candidate edge from every arrival, before deduplication by key."""
    candidate_edges = _extract_candidate_edges(spark, location, PUSH, PULL_REQUEST)
    return candidate_edges.select(
        F.col("arrival").alias("arrival_no"), *_EDGE_COLUMNS
    ).distinct()


def funnel_projection(spark: SparkSession, location: str) -> DataFrame:
    """Return the deduplicated star, fork and pull request events for the conversion funnel."""
    candidate_rows = extract_funnel_rows(
        normalize(standardize_raw_events(_read_raw_events(spark, location)))
    )
    return sinks.deduplicate_by_key(candidate_rows, FUNNEL).select(
        *FUNNEL.key, "repo_name", "pr_action"
    )


def normalization_fallback(spark: SparkSession, location: str) -> DataFrame:
    """Return the arrivals with malformed payloads, which load as base events, and log the count."""
    events = _normalize_by_type(
        standardize_raw_events(_read_raw_events(spark, location)), PUSH, PULL_REQUEST
    )
    malformed = save(
        events.filter(F.col("bad_path").isNotNull())
        .select(
            F.col("arrival").alias("arrival_no"), "event_id", "event_type", "bad_path"
        )
        .distinct()
    )
    log.info("normalisation errors: %d", malformed.count)
    return malformed.rows


def bot_flag(
    spark: SparkSession, location: str, patterns: Sequence[str] = BOT_PATTERNS
) -> DataFrame:
    """Flag the bot logins in pending events, with the matching pattern and their activity."""
    return quality.flag_bot_accounts(
        deduplicate_raw_events(_read_raw_events(spark, location)), patterns
    )


def unknown_events(spark: SparkSession, location: str) -> DataFrame:
    """Return the pending events whose type has no registered handler."""
    is_unknown_type = ~normalize.handlers.knows_type()
    return drift.unknown_events(
        deduplicate_raw_events(_read_raw_events(spark, location), is_unknown_type)
    )


def payload_drift(spark: SparkSession, location: str) -> DataFrame:
    """List the payload fields of pending events and flag those not seen in stored events."""
    pending_events, stored_events = read_tables(spark, location, RAW_EVENTS, EVENTS)
    return drift.detect_payload_drift(
        deduplicate_raw_events(pending_events), stored_events
    )


def custom_event_type(spark: SparkSession, location: str) -> DataFrame:
    """Preview the output of the optional handlers for reviews, mirrors, releases and others."""
    extracted = preview_handlers(
        deduplicate_raw_events(_read_raw_events(spark, location), has_custom_handler())
    )
    return extracted.select(
        "event_id",
        "event_type",
        "handler",
        "detail",
        "commit_rows",
        "contribution_rows",
    )
