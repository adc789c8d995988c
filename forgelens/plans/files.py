"""Plans for inspecting fetched hourly files and their ingestion progress."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelens.functions.hours import DEFAULT_WINDOW, HourWindow
from forgelens.ingest import progress, quality
from forgelens.ingest.envelope import parse_lines
from forgelens.ingest.manifest import update_manifest
from forgelens.sources import archives
from forgelens.sources.datasets import read_table, read_tables, create_working_copy
from forgelens.tables import FILE_FETCHES, MANIFEST

# Default as-of timestamp for the backlog report.
DEFAULT_AS_OF = datetime(2024, 1, 20, 18, tzinfo=UTC)


def archive_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return the readable lines of every fetched file, with line numbers."""
    return archives.scan_lines(read_table(spark, location, FILE_FETCHES))


def hour_range_scan(
    spark: SparkSession,
    location: str,
    start: datetime = DEFAULT_WINDOW.start,
    end: datetime = DEFAULT_WINDOW.end,
) -> DataFrame:
    """Count the complete files and lines for each hour in a time range."""
    return archives.summarize_hourly_files(
        read_table(spark, location, FILE_FETCHES), HourWindow(start, end)
    )


def file_integrity(spark: SparkSession, location: str) -> DataFrame:
    """Classify each fetched file as complete, truncated or corrupt."""
    return archives.file_integrity(read_table(spark, location, FILE_FETCHES))


def truncated_salvage(spark: SparkSession, location: str) -> DataFrame:
    """Return the events that can be recovered from truncated files."""
    return quality.find_salvaged_events(read_table(spark, location, FILE_FETCHES))


def ingest_quality(spark: SparkSession, location: str) -> DataFrame:
    """Report corrupt copies, invalid lines, unknown types and malformed payloads per file."""
    return quality.compute_quality_by_file(read_table(spark, location, FILE_FETCHES))


def feed_delivery_report(spark: SparkSession, location: str) -> DataFrame:
    """Report the fetch reliability of each feed."""
    return quality.build_delivery_report(read_table(spark, location, FILE_FETCHES))


def file_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Merge the outcome of each successful fetch into a copy of the manifest and return it."""
    successful_fetches = archives.filter_successful_fetches(
        read_table(spark, location, FILE_FETCHES)
    )
    store = create_working_copy(spark, location, MANIFEST)
    with store.change() as txn:
        update_manifest(
            txn, parse_lines(archives.decompress_to_lines(successful_fetches))
        )
    return store.read(MANIFEST)


def high_water_mark(
    spark: SparkSession, location: str, window: HourWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the hour up to which each feed is fully loaded, and the next file it needs."""
    return progress.compute_high_water_marks(
        read_table(spark, location, MANIFEST), window
    )


def pending_hours(
    spark: SparkSession,
    location: str,
    as_of: datetime = DEFAULT_AS_OF,
    window: HourWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Return each feed's backlog: the hours that have ended by ``as_of`` but are not loaded."""
    manifest, fetches = read_tables(spark, location, MANIFEST, FILE_FETCHES)
    return progress.find_pending_hours(
        progress.add_feed_placeholders(manifest, fetches), window, as_of
    )
