"""Data quality counters and reports for incoming files, lines and events."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.json_values import with_json
from forgelens.functions.logins import BOT_PATTERNS, matching_bot_pattern
from forgelens.functions.utc import whole_seconds_between
from forgelens.ingest.envelope import filter_accepted, parse_lines
from forgelens.ingest.handlers import HandlerRegistry
from forgelens.ingest.normalize import Normalizer, normalize
from forgelens.operators.joins import lookup_join
from forgelens.sources.archives import (
    FILE_KEY,
    HTTP_OK,
    HTTP_NOT_FOUND,
    HTTP_SERVICE_UNAVAILABLE,
    filter_successful_fetches,
    inspect_bodies,
    decompress_to_lines,
)
from forgelens.sources.gzip_text import CORRUPT, DONE, TRUNCATED
from forgelens.store.scratch import materialize
from forgelens.vocabulary import INVALID_ENVELOPE, NOT_JSON

_COMPARED_FIELDS = (
    "event_type",
    "created_at",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "payload",
)


@cache
def file_counters() -> dict[str, Column]:
    """Return file-level aggregate expressions for the output of ``decompress_to_lines``."""
    is_file_row = F.col("line_no").isNull()
    status = F.col("status")
    return {
        "deliveries": F.count_if(is_file_row),
        "truncated_files": F.count_if(is_file_row & (status == TRUNCATED)),
        "corrupt_files": F.count_if(is_file_row & (status == CORRUPT)),
    }


@cache
def line_counters() -> dict[str, Column]:
    """Return aggregate expressions for parsed lines."""
    return {
        "line_count": F.count("line_no"),
        "json_errors": F.count_if(F.col("reject_reason") == NOT_JSON),
        "validation_errors": F.count_if(F.col("reject_reason") == INVALID_ENVELOPE),
    }


def build_event_counters(handlers: HandlerRegistry) -> dict[str, Column]:
    """Return aggregate expressions for normalized events."""
    return {
        "valid_events": F.count("event_id"),
        "unknown_types": F.count_if(~handlers.knows_type()),
        "shape_errors": F.count("bad_path"),
    }


def compute_quality_by_file(
    fetches: DataFrame, normalizer: Normalizer = normalize
) -> DataFrame:
    """Compute the loader's counters per filename, across all feeds and redeliveries."""
    counters = {
        **file_counters(),
        **line_counters(),
        **build_event_counters(normalizer.handlers),
    }
    normalized = normalizer(
        parse_lines(decompress_to_lines(filter_successful_fetches(fetches)))
    )
    return normalized.groupBy("filename").agg(
        *(expr.alias(name) for name, expr in counters.items())
    )


def find_salvaged_events(fetches: DataFrame) -> DataFrame:
    """Return valid events from truncated files, flagging whether the feed has a complete copy."""
    parsed = parse_lines(
        decompress_to_lines(filter_successful_fetches(fetches), readable=[TRUNCATED])
    )
    output_columns = ["fetch_id", "line_no", "event_id", "event_type"]
    lines = materialize(parsed.select(*FILE_KEY, "status", *output_columns))
    files = lines.groupBy(*FILE_KEY).agg(
        F.bool_or(F.col("status") == DONE).alias("has_whole_copy")
    )
    return lookup_join(filter_accepted(lines), files, FILE_KEY).select(
        *output_columns, "has_whole_copy"
    )


def build_delivery_report(fetches: DataFrame) -> DataFrame:
    """Report each feed's failed requests, damaged files and longest wait for a complete file."""
    http_status = F.col("http_status")
    body = F.when(http_status == HTTP_OK, F.col("body")).alias("body")
    requests = inspect_bodies(
        fetches.select("fetch_id", *FILE_KEY, "fetched_at", http_status, body)
    )
    is_complete = F.col("status") == DONE
    counters = {
        "requests": F.count("*"),
        "not_ready": F.count_if(http_status == HTTP_NOT_FOUND),
        "outages": F.count_if(http_status == HTTP_SERVICE_UNAVAILABLE),
        "damaged": F.count_if((http_status == HTTP_OK) & ~is_complete),
    }
    wait_seconds = whole_seconds_between(
        F.min("fetched_at"), F.min(F.when(is_complete, F.col("fetched_at")))
    )
    file_stats = requests.groupBy(*FILE_KEY).agg(
        *(expr.alias(name) for name, expr in counters.items()),
        wait_seconds.alias("wait"),
    )
    return file_stats.groupBy("feed_id").agg(
        *(F.sum(name).alias(name) for name in counters),
        F.count("*").alias("files_requested"),
        F.count_if(F.col("wait").isNull()).alias("files_missing"),
        F.max("wait").alias("longest_wait_seconds"),
    )


def find_conflicting_duplicates(raw_events: DataFrame) -> DataFrame:
    """Find duplicate events whose content differs, and list their ``differing_fields``.

    The loader keeps the first copy, so this reveals what deduplication discards. Null is treated as
    different from any non-null value. Payloads are compared as JSON values, ignoring whitespace and
    key order. They are parsed only for events whose raw copies differ, and only hashes are compared.
    """
    hashed_events = raw_events.withColumn("payload", F.sha2("payload", 256))
    candidate_ids = materialize(
        _find_differing_fields(hashed_events).select("event_id")
    )
    parsed = with_json(
        lookup_join(raw_events, candidate_ids, "event_id", "left_semi"),
        "value",
        "payload",
    )
    canonical_payload = F.coalesce(F.to_json("value"), "payload")
    return _find_differing_fields(
        parsed.withColumn("payload", F.sha2(canonical_payload, 256))
    )


def _find_differing_fields(events: DataFrame) -> DataFrame:
    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    differing_fields = F.array(
        *(F.when(has_conflict(name), name) for name in _COMPARED_FIELDS)
    )
    return (
        events.groupBy("event_id")
        .agg(
            F.min("arrival_no").alias("first_arrival_no"),
            F.max("arrival_no").alias("last_arrival_no"),
            F.array_compact(differing_fields).alias("differing_fields"),
        )
        .filter(F.array_size("differing_fields") > 0)
    )


def flag_bot_accounts(
    events: DataFrame, patterns: Sequence[str] = BOT_PATTERNS
) -> DataFrame:
    """Return each login with its event count and the bot pattern it matches, if any."""
    pattern = matching_bot_pattern("actor_login", patterns)
    return events.groupBy("actor_login").agg(
        pattern.isNotNull().alias("is_bot"),
        pattern.alias("matched_pattern"),
        F.count("*").alias("event_count"),
    )
