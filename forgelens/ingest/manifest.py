"""Maintain the manifest, which records the best-status fetch processed per feed and hourly file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.operators.ranking import first_per_key
from forgelens.sources.gzip_text import CORRUPT, DONE, TRUNCATED
from forgelens.store.versions import Change
from forgelens.tables import MANIFEST

_STATUS_ORDER = [CORRUPT, TRUNCATED, DONE]


def _status_rank() -> Column:
    """Rank the status, where higher is better and an unknown status is 0."""
    return F.array_position(F.lit(_STATUS_ORDER), F.col("status"))


def build_manifest_rows(parsed_lines: DataFrame) -> DataFrame:
    """Build one manifest row per fetch, skipping files whose name does not encode an hour."""
    return (
        parsed_lines.filter(F.col("source_hour").isNotNull())
        .groupBy(
            "fetch_id",
            *MANIFEST.key,
            F.col("source_hour").alias("sim_hour"),
            F.col("fetched_at").alias("ingested_at"),
            "status",
        )
        .agg(F.count("event_id").cast("int").alias("event_count"))
    )


def select_manifest_updates(candidates: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each file's first best-status fetch, if the file is new or its status improved."""
    best_fetches = first_per_key(
        candidates, MANIFEST.key, [_status_rank().desc(), "fetch_id"]
    )
    existing = manifest.select(*MANIFEST.key, _status_rank().alias("known_quality"))
    return (
        best_fetches.join(existing, list(MANIFEST.key), "left")
        .filter(
            F.col("known_quality").isNull() | (_status_rank() > F.col("known_quality"))
        )
        .select(MANIFEST.columns)
    )


def update_manifest(change: Change, parsed_lines: DataFrame) -> int:
    """Upsert manifest rows for the parsed files and return the number of rows changed.

    A truncated fetch never overwrites a complete one.
    """
    updates = select_manifest_updates(
        build_manifest_rows(parsed_lines), change.read(MANIFEST)
    )
    return change.upsert(MANIFEST, updates).count
