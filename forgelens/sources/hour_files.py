"""Expose a folder of hourly files as a fetches table, the loader's input format."""

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.hours import ARCHIVE_SUFFIX, HourWindow, filename_to_hour
from forgelens.functions.utc import HOUR, period_number
from forgelens.session import overridden
from forgelens.sources.archives import FILE_KEY, HTTP_OK
from forgelens.store.files import Folder, input_files
from forgelens.store.parquet import read_parquet_paths
from forgelens.tables import FILE_FETCHES

MAX_FEEDS = 10**9

# Each feed's files are in a subfolder named with this prefix followed by the feed ID.
FEED_FOLDER_PREFIX = "feed-"

_PARALLEL_REQUESTS = 16
_LISTING_TASKS_PER_CORE = 2

# Spark assumes an open cost of 4 MB per file, so each task gets only a few files, however small.
_SMALL_FILE_BYTES = 1 << 20
_FILES_PER_TASK = 4000
_BYTES_PER_TASK = 16 << 20


def compute_fetch_id(filename: Column, feed_id: Column | int) -> Column:
    """Compute a fetch ID that defines arrival order by hour, then by feed."""
    return period_number(filename_to_hour(filename), HOUR) * MAX_FEEDS + feed_id


def read_hour_files(
    spark: SparkSession, location: str, window: HourWindow, feed_id: int = 0
) -> DataFrame:
    """Read the window's files by their expected filenames, skipping missing hours."""
    folder = Folder(spark, location)
    filenames = window.filenames()
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        paths = [
            folder.url_of(name)
            for name in compress(filenames, pool.map(folder.has, filenames))
        ]
    if not paths:
        return read_parquet_paths(spark, FILE_FETCHES.schema, [])
    return _to_fetches(spark.read.format("binaryFile").load(paths), feed_id)


def list_hour_files(spark: SparkSession, location: str, feed_id: int = 0) -> DataFrame:
    """List each file's ``feed_id``, ``filename``, ``path``, ``length`` and ``modified_at``.

    File contents are not read. Files outside a feed subfolder are assigned to ``feed_id``. Empty
    files have a null ``path`` and ``modified_at``.
    """
    files = _read_binary_files(
        spark, location, pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    # Spark skips empty files when scanning, but includes them in the file listing.
    urls = input_files(files)
    num_tasks = _estimate_task_count(spark, len(urls))
    urls_per_task = pa.array(
        [urls[task::num_tasks] for task in range(num_tasks)], pa.list_(pa.string())
    )
    url_batches = spark.createDataFrame(pa.table({"urls": urls_per_task}))
    all_paths = url_batches.select(F.explode("urls").alias("path"))
    files = files.coalesce(num_tasks)
    path_feed_id = F.regexp_extract(
        "path", rf"/{FEED_FOLDER_PREFIX}(-?\d+)/[^/]+$", 1
    ).try_cast("bigint")
    key_columns = (
        F.coalesce(path_feed_id, F.lit(feed_id)).alias("feed_id"),
        F.substring_index("path", "/", -1).alias("filename"),
    )
    non_empty_files = files.select(
        *key_columns, "path", "length", F.col("modificationTime").alias("modified_at")
    )
    return (
        all_paths.select(*key_columns)
        .join(non_empty_files, list(FILE_KEY), "left")
        .fillna(0, ["length"])
        .distinct()
    )


def with_bodies(files: DataFrame) -> DataFrame:
    """Add the ``body`` column to a batch of listed files, opening only those files.

    Small files are coalesced so each task reads many, then repartitioned to balance the load.
    Large files are not shuffled.
    """
    spark = files.sparkSession
    non_empty_files = (
        files.filter(F.col("path").isNotNull()).select("path", "length").collect()
    )
    small_file_sizes = {
        path: length for path, length in non_empty_files if length < _SMALL_FILE_BYTES
    }
    large_paths = [path for path, _ in non_empty_files if path not in small_file_sizes]

    def join_metadata(contents: DataFrame) -> DataFrame:
        bodies = contents.select("path", F.col("content").alias("body"))
        return bodies.join(F.broadcast(files), "path")

    result = (
        files.filter(F.col("path").isNull()).withColumn("body", F.lit(b"")).coalesce(1)
    )
    if large_paths:
        result = result.unionByName(
            join_metadata(spark.read.load(large_paths, "binaryFile"))
        )
    if small_file_sizes:
        num_tasks = _estimate_task_count(
            spark, len(small_file_sizes), sum(small_file_sizes.values())
        )
        small_files = join_metadata(
            _read_binary_files(spark, list(small_file_sizes)).coalesce(num_tasks)
        )
        result = result.unionByName(small_files.repartition(num_tasks, "path"))
    return result


def _read_binary_files(
    spark: SparkSession, paths: str | list[str], **options: str | bool
) -> DataFrame:
    """Read binary files, avoiding a listing task per path and a block location lookup per file."""
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    with overridden(spark, settings):
        return spark.read.load(paths, "binaryFile", **options)


def _estimate_task_count(
    spark: SparkSession, num_files: int, total_bytes: int = 0
) -> int:
    required_tasks = math.ceil(
        max(num_files / _FILES_PER_TASK, total_bytes / _BYTES_PER_TASK)
    )
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def _to_fetches(files: DataFrame, feed_id: int) -> DataFrame:
    if not 0 <= feed_id < MAX_FEEDS:
        raise ValueError(
            f"feed_id must be at least 0 and below {MAX_FEEDS}, not {feed_id}"
        )
    filename = F.substring_index("path", "/", -1)
    fetch_id = compute_fetch_id(filename, feed_id)
    return files.filter(fetch_id.isNotNull()).select(
        fetch_id.alias("fetch_id"),
        F.lit(feed_id).cast("bigint").alias("feed_id"),
        filename.alias("filename"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("length").alias("content_length"),
        F.col("content").alias("body"),
    )
