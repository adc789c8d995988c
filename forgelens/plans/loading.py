"""Ingestion plans, each writing to an empty store or a working copy of the location's tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.analytics import languages, reports
from forgelens.functions.hours import DEFAULT_WINDOW, HourWindow
from forgelens.ingest import catch_up, directory, loader
from forgelens.ingest.loader import Loader
from forgelens.sources.datasets import read_table, create_working_copy
from forgelens.store.snapshot import Snapshot
from forgelens.store.versions import Store
from forgelens.tables import (
    ACTIVITY_TABLES,
    COMMITS,
    CONTRIBUTIONS,
    EVENTS,
    FEED_LINES,
    FILE_FETCHES,
    FUNNEL,
    LOADER_TABLES,
    QUARANTINE,
    RAW_EVENTS,
    Table,
)


def ingest_archive(
    spark: SparkSession,
    location: str,
    store_root: str | None = None,
    window: HourWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Load the hourly files into a store (new by default) and return events with commit counts."""
    store = Store(spark, store_root)
    loader.ingest_archive(read_table(spark, location, FILE_FETCHES), store, window)
    snapshot = store.snapshot()
    commit_counts = (
        snapshot.read(COMMITS)
        .groupBy("event_id")
        .agg(F.count("*").alias("commit_rows"))
    )
    events = snapshot.read(EVENTS).drop("raw_payload")
    return events.join(commit_counts, "event_id", "left").fillna(0, ["commit_rows"])


def rejected_lines(
    spark: SparkSession,
    location: str,
    store_root: str | None = None,
    window: HourWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Load the hourly files into a store (new by default) and return its quarantined lines."""
    store = Store(spark, store_root)
    loader.ingest_archive(read_table(spark, location, FILE_FETCHES), store, window)
    return store.read(QUARANTINE).select(
        "fetch_id", "feed_id", "filename", "line_no", "reject_reason", "line"
    )


def resume_from_mark(
    spark: SparkSession, location: str, window: HourWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Resume loading each feed from its high-water mark and report its progress."""
    store = create_working_copy(spark, location, *ACTIVITY_TABLES, *LOADER_TABLES)
    return catch_up.resume(read_table(spark, location, FILE_FETCHES), store, window)


def late_file_backfill(
    spark: SparkSession, location: str, window: HourWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Backfill late, truncated or corrupt files that are now complete and report what each adds."""
    store = create_working_copy(spark, location, *ACTIVITY_TABLES, *LOADER_TABLES)
    return catch_up.backfill(read_table(spark, location, FILE_FETCHES), store, window)


def multi_table_load(spark: SparkSession, location: str) -> DataFrame:
    """Load pending events into all four activity tables and return row counts for each table."""
    store = create_working_copy(spark, location, *ACTIVITY_TABLES)
    pending_events = read_table(spark, location, RAW_EVENTS)
    with store.change() as txn:
        report = Loader(match_positions=False).load_events(txn, pending_events)
    snapshot = store.snapshot()
    row_counts = (
        _flag_new_rows(snapshot, txn.base, table).agg(
            F.lit(table.name).alias("table_name"),
            F.count_if(~F.col("is_new")).alias("rows_before"),
            F.lit(report.offered[table.name]).cast("bigint").alias("offered"),
            F.lit(report.inserted[table.name]).cast("bigint").alias("inserted"),
            F.count("*").alias("rows_after"),
        )
        for table in ACTIVITY_TABLES
    )
    return reduce(DataFrame.unionByName, row_counts)


def _flag_new_rows(after: Snapshot, before: Snapshot, table: Table) -> DataFrame:
    """Return the table after a load, with ``is_new`` true for the rows that the load inserted."""
    existing_rows = before.read(table).withColumn("is_new", F.lit(False))
    inserted_rows = after.added_since(before, table).withColumn("is_new", F.lit(True))
    return existing_rows.unionByName(inserted_rows, allowMissingColumns=True)


def _merge_pending_events(
    spark: SparkSession, location: str, table: Table
) -> DataFrame:
    store = create_working_copy(spark, location, table)
    pending_events = read_table(spark, location, RAW_EVENTS)
    with store.change() as txn:
        Loader(tables=[table], match_positions=False).load_events(txn, pending_events)
    return _flag_new_rows(store.snapshot(), txn.base, table)


def events_sink(spark: SparkSession, location: str) -> DataFrame:
    """Return the events table after merging in the pending events."""
    output_cols = (
        "event_type",
        "created_at",
        "actor_login",
        "actor_id",
        "repo_id",
        "repo_name",
    )
    return _merge_pending_events(spark, location, EVENTS).select(
        "event_id", *output_cols, "is_new"
    )


def commits_sink(spark: SparkSession, location: str) -> DataFrame:
    """Return the commits table after merging in the commits from pending pushes."""
    commits = _merge_pending_events(spark, location, COMMITS).drop(
        "commit_id", "commit_pos"
    )
    return commits.select(*COMMITS.key, *commits.drop(*COMMITS.key).columns)


def contributions_sink(spark: SparkSession, location: str) -> DataFrame:
    """Return the contributions table after merging in the edges from pending events."""
    return _merge_pending_events(spark, location, CONTRIBUTIONS).select(
        *CONTRIBUTIONS.key, "repo_name", "first_contributed", "is_new"
    )


def funnel_sink(spark: SparkSession, location: str) -> DataFrame:
    """Return the funnel table after merging in the pending stars, forks and pull requests."""
    return _merge_pending_events(spark, location, FUNNEL).select(
        *FUNNEL.key, "repo_name", "pr_action", "is_new"
    )


def repo_directory_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Build the repository directory, upsert from pending events, and classify the changes."""
    store = create_working_copy(spark, location, EVENTS)
    directory.build_directory(store)
    directory_before = store.read(directory.REPO_DIRECTORY)
    pending_events = read_table(spark, location, RAW_EVENTS)
    directory.load_and_update_directory(store, pending_events, Loader(tables=[EVENTS]))
    return directory.classify_directory_changes(
        directory_before, store.read(directory.REPO_DIRECTORY)
    )


def load_and_rank_languages(spark: SparkSession, location: str) -> DataFrame:
    """Load pending feed lines and return the top languages with their counts of new merges."""
    store = create_working_copy(spark, location, EVENTS, QUARANTINE)
    lines = read_table(spark, location, FEED_LINES)
    with store.change() as txn:
        Loader(tables=[EVENTS, QUARANTINE]).load_lines(txn, lines)
    events = _flag_new_rows(store.snapshot(), txn.base, EVENTS)
    counts = languages.language_counts(events, F.count_if("is_new").alias("new_merges"))
    return languages.rank_languages(counts).drop("language_rank")


def archive_to_reports(
    spark: SparkSession, location: str, window: HourWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Load the hourly files, publish the five standard reports, and return their control totals."""
    store = create_working_copy(spark, location, *ACTIVITY_TABLES)
    loader.ingest_archive(read_table(spark, location, FILE_FETCHES), store, window)
    return reports.compute_control_totals(reports.publish_reports(store))
