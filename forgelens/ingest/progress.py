"""Track high-water marks and missing hours for each feed.

Hours are collected as offsets into the window, so the window length bounds each feed's row size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.hours import HourWindow, as_utc, hour_to_filename
from forgelens.functions.numbers import floor_div
from forgelens.functions.utc import (
    HOUR,
    hour_start,
    to_micros,
    micros_between,
    period_number,
)
from forgelens.sources.gzip_text import DONE
from forgelens.store.versions import Change
from forgelens.tables import MANIFEST, FEED_WATERMARKS


def add_feed_placeholders(manifest: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add a placeholder manifest row, with no loaded hour, for each ``feed_id`` in ``feeds``."""
    return manifest.unionByName(feeds.select("feed_id"), allowMissingColumns=True)


def _collect_hours_by_feed(manifest: DataFrame, window: HourWindow) -> DataFrame:
    offset = window.offset_of(F.col("sim_hour"))
    is_done = F.col("status") == DONE
    return manifest.groupBy("feed_id").agg(
        F.collect_set(F.when(is_done, offset)).alias("loaded"),
        F.collect_set(F.when(~is_done, offset)).alias("failed"),
    )


def _missing_hour_offsets(last_offset: int) -> Column:
    return F.array_except(F.sequence(F.lit(0), F.lit(last_offset)), "loaded")


def compute_high_water_marks(manifest: DataFrame, window: HourWindow) -> DataFrame:
    """Return each feed's last contiguously loaded hour, counting from the start of the window.

    ``mark`` never advances past a gap and is null while the first hour is missing.
    ``next_filename`` is the next file to fetch, and ``hours_beyond_gap`` counts the hours already
    loaded after it.
    """
    contiguous_hours = F.col("run")
    first_missing = F.when(
        contiguous_hours < window.hours, window.hour_at(contiguous_hours)
    )
    return (
        _collect_hours_by_feed(manifest, window)
        .withColumn("run", F.array_min(_missing_hour_offsets(window.hours)))
        .select(
            "feed_id",
            F.when(contiguous_hours > 0, window.hour_at(contiguous_hours - 1)).alias(
                "mark"
            ),
            hour_to_filename(first_missing).alias("next_filename"),
            (F.array_size("loaded") - contiguous_hours)
            .cast("bigint")
            .alias("hours_beyond_gap"),
        )
    )


def find_pending_hours(
    manifest: DataFrame, window: HourWindow, as_of: datetime
) -> DataFrame:
    """Return each feed's hours that had ended by ``as_of`` but are not yet loaded."""
    closed_hours = window.hours_closed_by(as_of)
    offset = F.col("offset")
    overdue_micros = micros_between(window.hour_at(offset + 1), F.lit(as_utc(as_of)))
    return (
        _collect_hours_by_feed(manifest, window)
        .select(
            "feed_id",
            "failed",
            F.explode(_missing_hour_offsets(closed_hours)).alias("offset"),
        )
        .filter(offset < closed_hours)
        .select(
            "feed_id",
            window.hour_at(offset).alias("sim_hour"),
            hour_to_filename(window.hour_at(offset)).alias("filename"),
            F.array_contains("failed", offset).alias("attempted"),
            floor_div(overdue_micros, to_micros(HOUR)).alias("overdue_hours"),
        )
    )


def save_high_water_marks(change: Change, window: HourWindow) -> None:
    """Advance each feed's high-water mark through the contiguous loaded hours that follow it.

    Tracking begins at the start of the first window in which the feed was loaded. The mark never
    moves backwards or past a gap, regardless of which windows are loaded later.
    """
    hour = period_number("sim_hour", HOUR)
    first_hour = F.col("first_hour")
    is_loaded = (F.col("status") == DONE) & (
        F.col("sim_hour") == hour_start("sim_hour")
    )
    feeds = (
        change.read(MANIFEST)
        .select("feed_id", F.when(is_loaded, hour).alias("hour"))
        .unionByName(change.read(FEED_WATERMARKS), allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(
            F.sort_array(F.collect_set("hour")).alias("loaded"),
            F.max("mark").alias("mark"),
            F.coalesce(F.max(first_hour), F.lit(window.start)).alias("first_hour"),
        )
    )
    start = period_number(first_hour, HOUR)
    new_mark = F.aggregate(
        "loaded",
        F.coalesce(period_number("mark", HOUR), start - 1),
        lambda acc, loaded_hour: F.when(loaded_hour == acc + 1, loaded_hour).otherwise(
            acc
        ),
        lambda acc: F.when(acc >= start, F.timestamp_micros(acc * to_micros(HOUR))),
    )
    change.replace(
        FEED_WATERMARKS, feeds.select("feed_id", new_mark.alias("mark"), first_hour)
    )
