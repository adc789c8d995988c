"""Incremental loads and backfills for an existing store.

Only complete files are loaded, each from its first complete fetch.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.hours import DEFAULT_WINDOW, HourWindow, filename_to_hour
from forgelens.functions.numbers import zero_if_null
from forgelens.ingest.history import count_new_events_by_fetch
from forgelens.ingest.loader import DEFAULT_LOADER, Loader
from forgelens.ingest.manifest import build_manifest_rows
from forgelens.ingest.progress import (
    compute_high_water_marks,
    add_feed_placeholders,
    find_pending_hours,
)
from forgelens.operators.joins import lookup_join
from forgelens.sources.archives import (
    FILE_KEY,
    filter_successful_fetches,
    get_first_complete_fetches,
)
from forgelens.sources.gzip_text import DONE
from forgelens.store.scratch import materialize
from forgelens.store.versions import Store
from forgelens.tables import EVENTS, MANIFEST


def resume(
    fetches: DataFrame,
    store: Store,
    window: HourWindow = DEFAULT_WINDOW,
    as_of: datetime | None = None,
    loader: Loader = DEFAULT_LOADER,
) -> DataFrame:
    """Resume each feed from its high-water mark, in hour order, up to its first missing file.

    Hours that have not ended by ``as_of`` are skipped. Returns one row per feed with ``old_mark``,
    ``new_mark``, ``files_loaded`` and ``events_read`` (the number of valid events in those files).
    """
    with store.change() as change:
        manifest = add_feed_placeholders(change.read(MANIFEST), fetches)
        pending_files = find_pending_hours(
            manifest, window, as_of or window.end
        ).select(*FILE_KEY)
        files = filter_successful_fetches(fetches, window)
        complete_fetches = _select_first_complete_fetches(
            files, lookup_join(files, pending_files, FILE_KEY, "left_semi")
        )
        high_water_marks = materialize(
            _compare_high_water_marks(manifest, complete_fetches, window)
        )
        is_within_mark = filename_to_hour(F.col("filename")) <= F.col("new_mark")
        files_to_load = _filter_by_fetch_ids(
            files,
            complete_fetches.join(high_water_marks, "feed_id").filter(is_within_mark),
        )
        with loader.stage_files(
            files_to_load, file_order=("source_hour", "fetch_id")
        ) as batch:
            loader.write_files(change, batch, window)
            return materialize(
                _summarize_progress_by_feed(
                    high_water_marks, build_manifest_rows(batch.rows)
                )
            )


def backfill(
    fetches: DataFrame,
    store: Store,
    window: HourWindow = DEFAULT_WINDOW,
    loader: Loader = DEFAULT_LOADER,
) -> DataFrame:
    """Load every file in the window that is not done and has a complete fetch, ignoring gaps.

    Returns one row per loaded file with its ``old_status``, ``event_count`` and ``new_events``.
    """
    with store.change() as change:
        manifest = change.read(MANIFEST)
        files = filter_successful_fetches(fetches, window)
        done_files = manifest.filter(F.col("status") == DONE).select(*FILE_KEY)
        complete_fetches = _select_first_complete_fetches(
            files, lookup_join(files, done_files, FILE_KEY, "left_anti")
        )
        with loader.stage_files(
            files.join(complete_fetches, "fetch_id", "left_semi")
        ) as batch:
            loader.write_files(change, batch, window)
            inserted_events = change.snapshot().added_since(change.base, EVENTS)
            return materialize(
                _count_new_events_by_file(batch.rows, inserted_events, manifest)
            )


def _filter_by_fetch_ids(files: DataFrame, selected_fetches: DataFrame) -> DataFrame:
    """Keep the selected fetches, materializing their ids first to avoid shuffling file bodies."""
    return files.join(
        materialize(selected_fetches.select("fetch_id")), "fetch_id", "left_semi"
    )


def _select_first_complete_fetches(
    files: DataFrame, candidates: DataFrame
) -> DataFrame:
    return materialize(
        get_first_complete_fetches(_filter_by_fetch_ids(files, candidates))
    )


def _compare_high_water_marks(
    manifest: DataFrame, complete_fetches: DataFrame, window: HourWindow
) -> DataFrame:
    done_entries = complete_fetches.select(
        "feed_id",
        filename_to_hour(F.col("filename")).alias("sim_hour"),
        F.lit(DONE).alias("status"),
    )
    projected_manifest = manifest.select(done_entries.columns).unionByName(done_entries)
    old_marks = compute_high_water_marks(manifest, window).select(
        "feed_id", F.col("mark").alias("old_mark")
    )
    new_marks = compute_high_water_marks(projected_manifest, window).select(
        "feed_id", F.col("mark").alias("new_mark")
    )
    return old_marks.join(new_marks, "feed_id")


def _summarize_progress_by_feed(
    high_water_marks: DataFrame, manifest_rows: DataFrame
) -> DataFrame:
    load_counts = manifest_rows.groupBy("feed_id").agg(
        F.count("*").alias("files_loaded"), F.sum("event_count").alias("events_read")
    )
    return high_water_marks.join(load_counts, "feed_id", "left").fillna(
        0, ["files_loaded", "events_read"]
    )


def _count_new_events_by_file(
    parsed_df: DataFrame, inserted_events: DataFrame, old_manifest: DataFrame
) -> DataFrame:
    new_event_counts = count_new_events_by_fetch(parsed_df, inserted_events)
    old_statuses = old_manifest.select(*FILE_KEY, F.col("status").alias("old_status"))
    return (
        build_manifest_rows(parsed_df)
        .join(new_event_counts, "fetch_id", "left")
        .join(old_statuses, list(FILE_KEY), "left")
        .select(
            *FILE_KEY,
            "old_status",
            F.col("event_count").cast("bigint"),
            zero_if_null("new_events").alias("new_events"),
        )
    )
