"""Read gzipped bodies from a fetches table, tolerating truncated and corrupt files."""

from collections.abc import Collection
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.functions.hours import HourWindow, filename_to_hour, hour_to_filename
from forgelens.functions.numbers import zero_if_null
from forgelens.functions.text import trim_line
from forgelens.operators.ranking import first_per_key
from forgelens.sources import gzip_text
from forgelens.sources.gzip_text import DONE, TRUNCATED

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(gzip_text)

# HTTP status codes returned for hourly file requests.
HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_SERVICE_UNAVAILABLE = 503

FILE_KEY = ("feed_id", "filename")


def filter_successful_fetches(
    fetches: DataFrame, window: HourWindow | None = None
) -> DataFrame:
    """Return fetches with HTTP status 200, optionally limited to the files in ``window``."""
    files = fetches.filter(F.col("http_status") == HTTP_OK)
    return files.filter(window.has_file(F.col("filename"))) if window else files


def _schema_without_body(files: DataFrame, extra_columns_ddl: str) -> StructType:
    metadata_fields = [field for field in files.schema if field.name != "body"]
    return StructType([*metadata_fields, *StructType.fromDDL(extra_columns_ddl)])


def inspect_bodies(files: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``status`` and, for complete files, ``text_bytes``."""
    schema = _schema_without_body(files, "status string, text_bytes bigint")
    return files.mapInArrow(gzip_text.inspect_batches, schema)


def decompress_to_lines(
    files: DataFrame, readable: Collection[str] = (DONE, TRUNCATED)
) -> DataFrame:
    """Return one row per non-blank line, plus one marker row per file with a null ``line``.

    Only files whose ``status`` is in ``readable`` produce lines. Lines are trimmed, and
    ``line_no`` is 1-based and counts blank lines. The marker row lets a single pass also account
    for empty and corrupt files. Each file is decompressed by the task that reads it, without a
    shuffle.
    """
    files = files.select(
        "fetch_id",
        *FILE_KEY,
        "fetched_at",
        filename_to_hour(F.col("filename")).alias("source_hour"),
        "body",
    )
    decompress = partial(gzip_text.unpack_batches, readable=tuple(readable))
    schema = _schema_without_body(
        files, "status string, first_line_no bigint, lines array<string>"
    )
    blocks = files.mapInArrow(decompress, schema)
    file_columns = [
        name for name in blocks.columns if name not in ("first_line_no", "lines")
    ]
    return (
        blocks.select("*", F.posexplode_outer("lines").alias("position", "text"))
        .select(
            *file_columns,
            (F.col("first_line_no") + F.col("position")).alias("line_no"),
            trim_line(F.col("text")).alias("line"),
        )
        .filter(~F.col("line").eqNullSafe(""))
    )


def scan_lines(fetches: DataFrame) -> DataFrame:
    """Return the numbered non-blank lines of all successful fetches, with their source hour.

    Truncated files are read up to the truncation point. Corrupt files produce no rows.
    """
    return (
        decompress_to_lines(filter_successful_fetches(fetches))
        .filter(F.col("line_no").isNotNull())
        .select("fetch_id", "line_no", "source_hour", "line")
    )


def file_integrity(fetches: DataFrame) -> DataFrame:
    """Return each successful fetch's status, size and bytes missing against Content-Length."""
    body_bytes = zero_if_null(F.octet_length("body")).cast("bigint")
    files_with_sizes = filter_successful_fetches(fetches).select(
        "fetch_id",
        *FILE_KEY,
        body_bytes.alias("body_bytes"),
        (F.col("content_length") - body_bytes).alias("missing_bytes"),
        "body",
    )
    return inspect_bodies(files_with_sizes).select(
        "fetch_id", *FILE_KEY, "status", "body_bytes", "missing_bytes", "text_bytes"
    )


def get_first_complete_fetches(files: DataFrame) -> DataFrame:
    """Return the earliest fetch with a complete body, if any, for each feed and filename."""
    inspected_files = inspect_bodies(files.select("fetch_id", *FILE_KEY, "body"))
    complete_files = inspected_files.filter(F.col("status") == DONE)
    return complete_files.groupBy(*FILE_KEY).agg(F.min("fetch_id").alias("fetch_id"))


def summarize_hourly_files(fetches: DataFrame, window: HourWindow) -> DataFrame:
    """Count the complete files and their lines for each hour in the window.

    Only the first complete fetch per feed and hour is counted. Hours without files get zero
    counts rather than raising an error.
    """
    fetch_line_counts = (
        decompress_to_lines(filter_successful_fetches(fetches, window), readable=[DONE])
        .filter(F.col("status") == DONE)
        .groupBy("source_hour", "feed_id", "fetch_id")
        .agg(F.count("line_no").alias("lines"))
    )
    hourly_counts = (
        first_per_key(fetch_line_counts, ["source_hour", "feed_id"], ["fetch_id"])
        .groupBy("source_hour")
        .agg(F.count("*").alias("files"), F.sum("lines").alias("lines"))
    )
    hours = fetches.sparkSession.range(window.hours, numPartitions=1).select(
        window.hour_at(F.col("id")).alias("source_hour")
    )
    return hours.join(hourly_counts, "source_hour", "left").select(
        "source_hour",
        hour_to_filename("source_hour").alias("filename"),
        zero_if_null("files").alias("file_count"),
        zero_if_null("lines").alias("line_count"),
    )
