"""Compaction of the loader's small appends into a sorted layout that enables data skipping."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.utc import utc_day
from forgelens.store.day_folders import parse_partition_day, build_partition_columns
from forgelens.store.parquet import DEFAULT_LAYOUT, WriteLayout
from forgelens.store.snapshot import Part, Snapshot
from forgelens.store.versions import Change, Store
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS, FUNNEL, Table

# Sort order of each compacted table, starting with the columns that queries and loads filter on.
SORT_ORDERS = {
    EVENTS.name: ("event_type", "repo_id", "created_at", "event_id"),
    COMMITS.name: ("event_id", "commit_id"),
    CONTRIBUTIONS.name: ("actor_login", "repo_id"),
    FUNNEL.name: ("event_type", "occurred_at", "repo_id", "actor_login"),
}

# Compacted events are clustered by day and repository, but a replayed event can have any timestamp.
# This table is a sorted index of their IDs, so a load only has to scan the few ranges it needs.
COMPACTED_IDS = Table(
    "_compacted_event_ids", "event_id string NOT NULL", key=("event_id",)
)


class RowCountMismatchError(RuntimeError):
    """Raised when a rewrite changes a table's row count. The rewrite is not committed."""


def compact(store: Store, table: Table = EVENTS) -> None:
    """Rewrite a table in sorted order. Events are partitioned by UTC day and event type.

    For events, only the days with new rows since the last compaction are rewritten.
    The new copy becomes visible to readers only after its row count is validated.
    """
    with store.change() as change:
        if table.name == EVENTS.name:
            _compact_events(change)
            return
        sort_cols = SORT_ORDERS.get(table.name) or table.key or table.columns
        repartitioned_df = change.read(table).repartitionByRange(*sort_cols)
        _replace_with_count_check(
            change, table, repartitioned_df, WriteLayout(sort_by=sort_cols)
        )


def rewrite_events(change: Change, events: DataFrame) -> None:
    """Overwrite the events table with a modified copy, preserving any compacted layout."""
    if _get_day_partitions(change.base):
        _write_partitioned_events(change, events, kept=())
    else:
        _replace_with_count_check(change, EVENTS, events, DEFAULT_LAYOUT)


def read_events(
    snapshot: Snapshot, event_type: str | None = None, day: date | None = None
) -> DataFrame:
    """Read events, optionally filtered by type and UTC day, with partition pruning."""
    if day is None:
        events = snapshot.read(EVENTS)
    else:
        pruned_parts = {
            part
            for part in _get_day_partitions(snapshot)
            if parse_partition_day(part.path) != str(day)
        }
        events = _read_excluding_parts(snapshot, pruned_parts).filter(
            utc_day("created_at") == day
        )
    return (
        events
        if event_type is None
        else events.filter(F.col("event_type") == event_type)
    )


def read_stored_keys(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read the table's keys from the source that gives key filters the best data skipping."""
    if table.name != EVENTS.name:
        return snapshot.read(table).select(*table.key)
    uncompacted_df = _read_excluding_parts(snapshot, _get_day_partitions(snapshot))
    return uncompacted_df.select(*table.key).unionByName(snapshot.read(COMPACTED_IDS))


def _get_day_partitions(snapshot: Snapshot) -> list[Part]:
    return [part for part in snapshot.contents(EVENTS).parts if part.partitioned]


def _read_excluding_parts(
    snapshot: Snapshot, parts: Collection[Part], table: Table = EVENTS
) -> DataFrame:
    excluded_parts = set(parts)
    return snapshot.only(table, lambda part: part not in excluded_parts).read(table)


def _compact_events(change: Change) -> None:
    compacted_parts = _get_day_partitions(change.base)
    days_df = (
        _read_excluding_parts(change.base, compacted_parts)
        .select(build_partition_columns()["activity_day"])
        .distinct()
    )
    if affected_days := {day for (day,) in days_df.collect()}:
        unchanged_parts = [
            part
            for part in compacted_parts
            if parse_partition_day(part.path) not in affected_days
        ]
        _write_partitioned_events(
            change, _read_excluding_parts(change.base, unchanged_parts), unchanged_parts
        )


def _write_partitioned_events(
    change: Change, events: DataFrame, kept: Collection[Part]
) -> None:
    partition_cols = build_partition_columns()
    sort_cols = SORT_ORDERS[EVENTS.name]
    # Range-partition on the full sort key so that a hot repository is split across adjacent files.
    repartitioned_df = events.withColumns(partition_cols).repartitionByRange(
        *partition_cols, *sort_cols
    )
    _replace_with_count_check(
        change,
        EVENTS,
        repartitioned_df,
        WriteLayout(tuple(partition_cols), sort_cols),
        kept,
    )
    newly_compacted_df = _read_excluding_parts(
        change.base, _get_day_partitions(change.base)
    )
    change.append(
        COMPACTED_IDS, newly_compacted_df.select("event_id").orderBy("event_id")
    )


def _replace_with_count_check(
    change: Change,
    table: Table,
    df: DataFrame,
    layout: WriteLayout,
    kept: Collection[Part] = (),
) -> None:
    expected_count = _read_excluding_parts(change.snapshot(), kept, table).count()
    result = change.replace(table, df, layout, kept)
    if result.count != expected_count:
        raise RowCountMismatchError(
            f"{expected_count} rows of {table.name} were rewritten as {result.count}"
        )
