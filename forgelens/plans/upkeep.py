"""Table maintenance plans: audits, repairs, backfills and compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.utc import utc_day
from forgelens.ingest import repair
from forgelens.ingest.audit import audit_tables
from forgelens.sources.datasets import open_required_tables, read_tables
from forgelens.store import bots, layout, promoted
from forgelens.store.versions import Store
from forgelens.tables import ACTIVITY_TABLES, EVENTS

# Adds "-ci" to the default bot patterns and drops "-bot", which also matches human accounts.
REVISED_BOT_PATTERNS = (
    "[bot]",
    "_bot",
    "-ci",
    "dependabot",
    "github-actions",
    "renovate",
)


def _copy_event_store(spark: SparkSession, location: str) -> Store:
    return Store.copy_of(open_required_tables(spark, location, EVENTS))


def store_consistency_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return the events that are inconsistent across the four activity tables."""
    return audit_tables(*read_tables(spark, location, *ACTIVITY_TABLES))


def repair_store(spark: SparkSession, location: str) -> DataFrame:
    """Repair a copy of the tables from the stored payloads and count rows per repository."""
    return repair.repair_store(
        Store.copy_of(open_required_tables(spark, location, *ACTIVITY_TABLES))
    )


def promote_payload_columns(spark: SparkSession, location: str) -> DataFrame:
    """Promote five commonly used payload fields to event table columns and return them."""
    store = _copy_event_store(spark, location)
    promoted.promote_fields(store, promoted.COMMON_FIELDS)
    promoted_columns = [field.column for field in promoted.COMMON_FIELDS]
    return store.read(EVENTS).select("event_id", "event_type", *promoted_columns)


def reflag_bots(
    spark: SparkSession, location: str, patterns: Sequence[str] = REVISED_BOT_PATTERNS
) -> DataFrame:
    """Recompute bot flags with new patterns and return the logins whose flag changed."""
    return bots.reflag_bots(_copy_event_store(spark, location), patterns)


def compact_event_store(spark: SparkSession, location: str) -> DataFrame:
    """Compact the event table, partitioned by type and day, and return statistics for each pair."""
    store = _copy_event_store(spark, location)
    layout.compact(store, EVENTS)
    return (
        store.read(EVENTS)
        .groupBy("event_type", utc_day("created_at").alias("activity_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("repo_id").alias("repos"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
