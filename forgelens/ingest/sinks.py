"""Insert-only table sinks that keep stored rows and deduplicate new rows by earliest arrival.

Existing keys are skipped, so writes are idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.operators.joins import lookup_join, prefilter_by_batch_keys
from forgelens.operators.ranking import first_per_key
from forgelens.store.bots import apply_stored_bot_patterns
from forgelens.store.layout import read_stored_keys
from forgelens.store.parquet import WriteResult
from forgelens.store.promoted import get_promoted_fields, with_payload_fields
from forgelens.store.scratch import save
from forgelens.store.versions import Change
from forgelens.tables import COMMITS, EVENTS, QUARANTINE, Table

# Uniquely identifies each staged event, even among exact duplicates of the same arrival.
ROW_NUMBER = "staged_row"

_LAST_COMMIT_ID = "last_commit_id"


@dataclass(frozen=True, eq=False)
class StagedBatch:
    """Rows staged for a table.

    ``count`` is an upper bound on the row count. ``key_range`` is an optional predicate that
    matches every key in the batch.
    """

    rows: DataFrame
    count: int
    key_range: Column | None = None

    def possible_matches(self, stored: DataFrame, table: Table) -> DataFrame:
        """Return a superset of the stored rows whose key is in the batch.

        Filtering on ``key_range`` enables Parquet data skipping.
        """
        in_range = stored if self.key_range is None else stored.filter(self.key_range)
        return prefilter_by_batch_keys(in_range, self.rows, table.key, self.count)


def deduplicate_by_key(staged: DataFrame, table: Table) -> DataFrame:
    """Deduplicate on the table's key, keeping the earliest arrival."""
    return first_per_key(staged, table.key, ["arrival"])


def _position_without_sha() -> Column:
    return F.when(F.col("sha").isNull(), F.col("commit_pos"))


def deduplicate_commits(staged: DataFrame) -> DataFrame:
    """Deduplicate commits within each push, identifying those without a SHA by position."""
    dedup_key = [*COMMITS.key, _position_without_sha()]
    return first_per_key(staged, dedup_key, ["arrival", "commit_pos"])


def select_new_rows(batch: StagedBatch, stored: DataFrame, table: Table) -> DataFrame:
    """Return the earliest arrival for each batch key that is not already stored."""
    existing_keys = batch.possible_matches(stored, table).select(*table.key)
    return (
        deduplicate_by_key(batch.rows, table)
        .join(existing_keys, list(table.key), "left_anti")
        .drop("arrival")
    )


def insert_new(
    change: Change, table: Table, batch: StagedBatch, sort_column: str | None = None
) -> WriteResult:
    """Append the batch's new rows, sorted by the column that later loads use for data skipping."""
    new_rows = select_new_rows(batch, read_stored_keys(change.snapshot(), table), table)
    return change.append(
        table, new_rows.sortWithinPartitions(sort_column or table.key[0])
    )


def find_event_id_conflicts(batch: StagedBatch, stored: DataFrame) -> DataFrame:
    """Find each ``event_id`` that is already stored or is duplicated within the batch.

    ``winner`` is the number of the staged row to keep, or null if the ID is already stored.
    """
    existing_ids = batch.possible_matches(stored, EVENTS).select(
        "event_id", F.lit(True).alias("known")
    )
    batch_ids = batch.rows.groupBy("event_id").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("arrival", ROW_NUMBER)).alias("first"),
    )
    conflicts = batch_ids.join(existing_ids, "event_id", "left").filter(
        F.col("known") | (F.col("copies") > 1)
    )
    row_to_keep = F.when(F.col("known").isNull(), F.col("first")[ROW_NUMBER])
    return conflicts.select("event_id", row_to_keep.alias("winner"))


def drop_duplicate_events(staged: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Keep the staged events that have no ID conflict or are their conflict's ``winner``."""
    is_duplicate = ~F.col(ROW_NUMBER).eqNullSafe(F.col("winner"))
    return lookup_join(staged, conflicts, "event_id", "left_anti", is_duplicate).drop(
        "arrival", ROW_NUMBER
    )


def insert_events(change: Change, batch: StagedBatch) -> WriteResult:
    """Append new events, applying any bot patterns and promoted columns configured on the store.

    Duplicates are resolved on IDs alone. Conflicts are usually few, and materializing them gives
    Spark accurate size statistics, so payloads are shuffled only if the conflicts are too large to
    broadcast.
    """
    with save(
        find_event_id_conflicts(batch, read_stored_keys(change.snapshot(), EVENTS))
    ) as conflicts:
        new_events = drop_duplicate_events(batch.rows, conflicts.rows)
        flagged = apply_stored_bot_patterns(
            new_events, change.properties
        ).sortWithinPartitions("event_id")
        enriched = with_payload_fields(flagged, get_promoted_fields(change.properties))
        return change.append(EVENTS, enriched)


def new_commits(
    batch: StagedBatch, stored: DataFrame, match_positions: bool
) -> DataFrame:
    """Return the batch's commits that are not already stored.

    A commit without a SHA is new only if its push has no such commit stored. With
    ``match_positions``, a stored commit that has a position matches only that position.
    """
    position = _position_without_sha() if match_positions else F.lit(None).cast("int")
    candidates = batch.possible_matches(stored, COMMITS)
    existing_keys = candidates.select(
        *COMMITS.key, position.alias("known_pos")
    ).distinct()
    is_same_commit = F.col("known_pos").isNull() | (
        F.col("known_pos") == F.col("commit_pos")
    )
    return lookup_join(
        deduplicate_commits(batch.rows),
        existing_keys,
        COMMITS.key,
        "left_anti",
        is_same_commit,
    )


def insert_commits(
    change: Change, batch: StagedBatch, match_positions: bool
) -> WriteResult:
    """Append the commits returned by ``new_commits``."""
    return append_commits(
        change, new_commits(batch, change.read(COMMITS), match_positions)
    )


def append_commits(change: Change, commits: DataFrame) -> WriteResult:
    """Append commits, assigning increasing IDs in arrival order after the last stored ID."""
    # The sort is a total order, so a retried task assigns the same IDs.
    commits_with_ids = commits.orderBy("arrival", "commit_pos").withColumn(
        "commit_id", F.monotonically_increasing_id() + _get_last_commit_id(change) + 1
    )
    sorted_commits = commits_with_ids.drop("arrival").sortWithinPartitions("event_id")
    result = change.append(COMMITS, sorted_commits, last_id=F.max("commit_id"))
    if result.count:
        change.properties[_LAST_COMMIT_ID] = result.metrics["last_id"]
    return result


def _get_last_commit_id(change: Change) -> int:
    """Read the last commit ID from the store properties, or scan a newly imported table for it."""
    if _LAST_COMMIT_ID in change.properties or not change.base.contents(COMMITS).parts:
        return change.properties.get(_LAST_COMMIT_ID, 0)
    return change.read(COMMITS).agg(F.max("commit_id")).first()[0] or 0


def quarantine_rejects(change: Change, rejects: StagedBatch) -> WriteResult:
    """Quarantine rejected lines with their source and reason, skipping those already stored."""
    lines = rejects.rows.withColumn("line_hash", F.xxhash64("line")).select(
        QUARANTINE.columns
    )
    existing = StagedBatch(lines, rejects.count).possible_matches(
        change.read(QUARANTINE), QUARANTINE
    )
    new_lines = lookup_join(
        lines, existing.select(*QUARANTINE.key), QUARANTINE.key, "left_anti"
    )
    return change.append(QUARANTINE, new_lines)
