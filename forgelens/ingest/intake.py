"""Conversion of the three input formats to the schemas that the loader expects.

Each gets an ``arrival`` column that orders its rows. For duplicate keys, the first arrival is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.text import trim_line
from forgelens.operators.ranking import first_per_key
from forgelens.sources.archives import decompress_to_lines


def extract_file_lines(
    files: DataFrame, file_order: Sequence[str] = ("fetch_id",)
) -> DataFrame:
    """Return the rows of ``decompress_to_lines``, with ``arrival`` ordering by file, then line."""
    return decompress_to_lines(files).withColumn(
        "arrival", F.struct(*file_order, "line_no")
    )


def extract_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Return a feed's trimmed, non-blank lines, deduplicated by ``line_id`` (as ``line_no``)."""
    lines = first_per_key(feed_lines, ["line_id"], ["source_hour"]).select(
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(None).cast("bigint").alias("feed_id"),
        F.lit(None).cast("string").alias("filename"),
        F.col("line_id").alias("line_no"),
        "source_hour",
        trim_line(F.col("line")).alias("line"),
        F.col("line_id").alias("arrival"),
    )
    return lines.filter(F.col("line") != "")


def standardize_raw_events(raw_events: DataFrame) -> DataFrame:
    """Rename validated events' columns to the loader's names, keeping redelivered rows."""
    return raw_events.withColumnsRenamed(
        {"arrival_no": "arrival", "payload": "raw_payload"}
    )


def deduplicate_raw_events(
    raw_events: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Deduplicate events by ``event_id``, keeping the first arrival.

    If ``condition`` is given, an event is returned only if its first arrival satisfies it.
    Non-matching rows still take part in deduplication, with their payloads set to null.
    """
    if condition is None:
        return first_per_key(
            standardize_raw_events(raw_events), ["event_id"], ["arrival"]
        )
    pruned_events = raw_events.withColumn(
        "payload", F.when(condition, F.col("payload"))
    )
    return deduplicate_raw_events(pruned_events).filter(condition)
