"""Load a batch into the store.

Each batch is parsed once and staged as Parquet, so each table write reads only the columns it
needs. All writes share one :class:`Change`, so the batch is committed atomically across tables.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.hours import DEFAULT_WINDOW, HourWindow
from forgelens.functions.numbers import zero_if_null
from forgelens.ingest import sinks
from forgelens.ingest.envelope import filter_accepted, parse_lines, filter_rejected
from forgelens.ingest.history import record_history
from forgelens.ingest.intake import (
    standardize_raw_events,
    extract_feed_lines,
    extract_file_lines,
)
from forgelens.ingest.key_ranges import ID_SCALE, LOGIN_SCALE, TIMESTAMP_SCALE
from forgelens.ingest.manifest import update_manifest
from forgelens.ingest.normalize import (
    Normalizer,
    extract_commit_rows,
    extract_contribution_rows,
    extract_funnel_rows,
    normalize,
)
from forgelens.ingest.progress import save_high_water_marks
from forgelens.ingest.quality import build_event_counters, file_counters, line_counters
from forgelens.ingest.sinks import StagedBatch
from forgelens.sources.archives import filter_successful_fetches
from forgelens.store.parallel import run_concurrently
from forgelens.store.parquet import WriteResult
from forgelens.store.scratch import MaterializedResult, save
from forgelens.store.versions import Change, Store
from forgelens.tables import (
    ACTIVITY_TABLES,
    COMMITS,
    CONTRIBUTIONS,
    EVENTS,
    FUNNEL,
    HISTORY,
    FEED_WATERMARKS,
    QUARANTINE,
    Table,
)
from forgelens.vocabulary import FUNNEL_TYPES

log = logging.getLogger(__name__)

ALL_TABLES = (*ACTIVITY_TABLES, QUARANTINE, HISTORY)

# Batch columns that are needed by only one table.
_LARGE_COLUMNS = {
    EVENTS: "raw_payload",
    COMMITS: "commits",
    CONTRIBUTIONS: "contributions",
}

# Per table: the key column used for data skipping, its scale, and the batch column that
# approximates its bounds.
_DATA_SKIPPING_KEYS = {
    EVENTS: ("event_id", ID_SCALE, "event_id"),
    COMMITS: ("event_id", ID_SCALE, "event_id"),
    CONTRIBUTIONS: ("actor_login", LOGIN_SCALE, "actor_login"),
    FUNNEL: ("occurred_at", TIMESTAMP_SCALE, "created_at"),
}

_KEY_BOUNDS_METRIC = "spans"


@dataclass(frozen=True)
class LoadReport:
    """Data quality counters for a batch, plus staged (``offered``) and inserted rows per table."""

    counters: Mapping[str, int]
    offered: Mapping[str, int]
    inserted: Mapping[str, int]


@dataclass(frozen=True)
class Loader:
    """Loads validated events, JSON lines or hourly files into ``tables``.

    Commits without a SHA are identified by their position in the push. With ``match_positions``,
    this also applies across batches, so the result is independent of batch boundaries. Without it,
    once a push has commits without a SHA stored, any further ones for that push are skipped.
    """

    normalizer: Normalizer = normalize
    tables: Collection[Table] = ALL_TABLES
    match_positions: bool = True

    def load_events(self, change: Change, raw_events: DataFrame) -> LoadReport:
        """Load validated events, counting redelivered rows only once."""
        with self._stage(standardize_raw_events(raw_events), {}) as batch:
            tasks = {
                "report": partial(self.write_tables, change, batch),
                "counts": partial(self._count_arrivals_once, batch.rows),
            }
            report, counts = run_concurrently(change.base.spark, tasks).values()
        staged_counts = {name: counts.pop(name) for name in report.offered}
        return _log_report(LoadReport(counts, staged_counts, report.inserted))

    def load_lines(self, change: Change, feed_lines: DataFrame) -> LoadReport:
        """Load a feed's valid lines and quarantine the invalid ones."""
        with self._stage_lines(extract_feed_lines(feed_lines), {}) as batch:
            return _log_report(self.write_tables(change, batch))

    def load_files(
        self, change: Change, fetches: DataFrame, window: HourWindow
    ) -> LoadReport:
        """Load the readable content of every successful fetch of the window's hourly files."""
        with self.stage_files(filter_successful_fetches(fetches, window)) as batch:
            return self.write_files(change, batch, window)

    def stage_files(
        self, files: DataFrame, file_order: Sequence[str] = ("fetch_id",)
    ) -> MaterializedResult:
        """Decompress, parse and stage fetched files, using ``file_order`` as the arrival order."""
        return self._stage_lines(extract_file_lines(files, file_order), file_counters())

    def write_files(
        self, change: Change, batch: MaterializedResult, window: HourWindow
    ) -> LoadReport:
        """Write staged file data, then update the history, manifest and high-water marks."""

        def save_progress() -> None:
            if (
                update_manifest(change, batch.rows)
                or FEED_WATERMARKS.name not in change.base.tables
            ):
                save_high_water_marks(change, window)

        report = self.write_tables(change, batch)
        tasks = {"progress": save_progress}
        if HISTORY in self.tables:
            tasks["history"] = partial(
                record_history, change, batch, self._event_counts
            )
        run_concurrently(change.base.spark, tasks)
        return _log_report(report)

    def write_tables(self, change: Change, batch: MaterializedResult) -> LoadReport:
        """Write the tables concurrently. Tables with no staged rows are created but not written."""
        counters = {
            name: value
            for name, value in batch.metrics.items()
            if name != _KEY_BOUNDS_METRIC
        }
        tables = [table for table in self.tables if table.name in counters]
        staged_counts = {table.name: counters.pop(table.name) for table in tables}
        change.create(*tables)
        write_tasks = {
            table.name: partial(self._write_table, change, table, batch)
            for table in tables
            if staged_counts[table.name]
        }
        results = run_concurrently(change.base.spark, write_tasks)
        inserted_counts = {
            name: results[name].count if name in results else 0
            for name in staged_counts
        }
        return LoadReport(counters, staged_counts, inserted_counts)

    def _write_table(
        self, change: Change, table: Table, batch: MaterializedResult
    ) -> WriteResult:
        def build_batch(df: DataFrame) -> StagedBatch:
            if (
                table not in _DATA_SKIPPING_KEYS
                or not change.base.contents(table).parts
            ):
                return StagedBatch(df, batch.metrics[table.name])
            column, scale, _ = _DATA_SKIPPING_KEYS[table]
            range_filter = scale.covering(
                df, column, batch.metrics[_KEY_BOUNDS_METRIC][table.name]
            )
            return StagedBatch(df, batch.metrics[table.name], range_filter)

        events = filter_accepted(batch.rows)
        if table == EVENTS:
            event_rows = events.select(
                "arrival", sinks.ROW_NUMBER, *self.normalizer.event_columns
            )
            return sinks.insert_events(change, build_batch(event_rows))
        if table == COMMITS:
            return sinks.insert_commits(
                change, build_batch(extract_commit_rows(events)), self.match_positions
            )
        if table == CONTRIBUTIONS:
            return sinks.insert_new(
                change, table, build_batch(extract_contribution_rows(events))
            )
        if table == FUNNEL:
            return sinks.insert_new(
                change, table, build_batch(extract_funnel_rows(events)), "occurred_at"
            )
        return sinks.quarantine_rejects(
            change, build_batch(filter_rejected(batch.rows))
        )

    def _stage_lines(
        self, lines: DataFrame, counters: Mapping[str, Column]
    ) -> MaterializedResult:
        reject_counters = (
            {QUARANTINE.name: F.count("reject_reason")}
            if QUARANTINE in self.tables
            else {}
        )
        return self._stage(
            parse_lines(lines), {**counters, **line_counters(), **reject_counters}
        )

    def _stage(
        self, events: DataFrame, counters: Mapping[str, Column]
    ) -> MaterializedResult:
        """Normalize and materialize a batch, collecting metrics during the write."""
        required_tables = {*self.tables, *([COMMITS] if HISTORY in self.tables else [])}
        unused_columns = [
            column
            for table, column in _LARGE_COLUMNS.items()
            if table not in required_tables
        ]
        # Clustering by event type speeds up handlers and lets table writes skip irrelevant types.
        sorted_events = events.sortWithinPartitions("event_type")
        normalized = self.normalizer(sorted_events).drop("handler", *unused_columns)
        return save(
            # Materializing the row numbers makes them stable for all readers.
            normalized.withColumn(sinks.ROW_NUMBER, F.monotonically_increasing_id()),
            **counters,
            **self._event_counts,
            **{_KEY_BOUNDS_METRIC: _aggregate_key_bounds()},
        )

    @cached_property
    def _event_counts(self) -> dict[str, Column]:
        """Aggregate expressions for the event counters and the staged row count per table name."""
        row_counts = {
            EVENTS: F.count("event_id"),
            COMMITS: zero_if_null(F.sum(F.array_size("commits"))),
            CONTRIBUTIONS: zero_if_null(F.sum(F.array_size("contributions"))),
            FUNNEL: F.count_if(F.col("event_type").isin(*FUNNEL_TYPES)),
        }
        staged_counts = {
            table.name: count
            for table, count in row_counts.items()
            if table in self.tables
        }
        return {**build_event_counters(self.normalizer.handlers), **staged_counts}

    def _count_arrivals_once(self, staged: DataFrame) -> dict[str, int]:
        """Compute the event counts, counting each arrival once.

        Redelivered rows are identical, so dividing by the number of copies avoids shuffling payloads.
        """
        counts = self._event_counts
        per_arrival = (
            (count / F.count("*")).cast("bigint").alias(name)
            for name, count in counts.items()
        )
        totals = (zero_if_null(F.sum(name)).alias(name) for name in counts)
        return staged.groupBy("arrival").agg(*per_arrival).agg(*totals).first().asDict()


def _log_report(report: LoadReport) -> LoadReport:
    log.info("batch written: %s", report)
    return report


@cache
def _aggregate_key_bounds() -> Column:
    bounds = (
        scale.span(column).alias(table.name)
        for table, (_, scale, column) in _DATA_SKIPPING_KEYS.items()
    )
    return F.struct(*bounds)


DEFAULT_LOADER = Loader()


def ingest_archive(
    fetches: DataFrame,
    store: Store,
    window: HourWindow = DEFAULT_WINDOW,
    loader: Loader = DEFAULT_LOADER,
) -> LoadReport:
    """Load the window's hourly files into the store. The load is idempotent."""
    with store.change() as change:
        return loader.load_files(change, fetches, window)
