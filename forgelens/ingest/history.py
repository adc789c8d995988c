"""The loader's running totals, persisted for every file so that they survive restarts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.numbers import zero_if_null
from forgelens.ingest.envelope import filter_accepted
from forgelens.ingest.quality import file_counters, line_counters
from forgelens.operators.joins import prefilter_by_batch_keys
from forgelens.store.scratch import MaterializedResult
from forgelens.store.versions import Change
from forgelens.tables import EVENTS, HISTORY

# Key of the store property that holds the latest totals.
TOTALS_KEY = "totals"

_BLOCK_BITS = 12


def count_new_events_by_fetch(
    parsed_df: DataFrame, inserted_events: DataFrame
) -> DataFrame:
    """Count inserted events per ``fetch_id``, attributing each to the first fetch containing it."""
    return (
        filter_accepted(parsed_df)
        .groupBy("event_id")
        .agg(F.min("fetch_id").alias("fetch_id"))
        .join(inserted_events, "event_id", "left_semi")
        .groupBy("fetch_id")
        .agg(F.count("*").alias("new_events"))
    )


def record_history(
    change: Change, batch: MaterializedResult, event_counters: Mapping[str, Column]
) -> None:
    """Append a history row for each staged delivery that is not already recorded.

    Must be called after the batch's events have been written.
    """
    counters = {**file_counters(), **line_counters(), **event_counters}
    increments = {
        "total_files": counters["deliveries"],
        "total_damaged_files": counters["truncated_files"] + counters["corrupt_files"],
        "total_json_errors": counters["json_errors"],
        "total_validation_errors": counters["validation_errors"],
        "total_unknown_types": counters["unknown_types"],
        "total_shape_errors": counters["shape_errors"],
        "total_events": counters["valid_events"],
        "total_commits": zero_if_null(F.sum(F.array_size("commits"))),
    }
    key_cols = list(HISTORY.key)
    files = batch.rows.filter(F.col("line_no").isNull())
    existing_history = prefilter_by_batch_keys(
        change.read(HISTORY), files, key_cols, batch.metrics["deliveries"]
    )
    new_event_counts = count_new_events_by_fetch(
        batch.rows, change.snapshot().added_since(change.base, EVENTS)
    )
    deliveries = (
        batch.rows.groupBy(key_cols)
        .agg(*(increment.alias(name) for name, increment in increments.items()))
        .join(existing_history, key_cols, "left_anti")
        .join(new_event_counts, "fetch_id", "left")
        .withColumn("total_inserted_events", zero_if_null("new_events"))
        .withColumn("event_count", F.col("total_events"))
    )
    previous_totals = _get_saved_totals(change)
    latest_totals = {name: F.max(name) for name in previous_totals}
    write_result = change.append(
        HISTORY, _compute_running_totals(deliveries, previous_totals), **latest_totals
    )
    if write_result.count:
        change.properties[TOTALS_KEY] = dict(write_result.metrics)


def _get_saved_totals(change: Change) -> Mapping[str, int]:
    """Return the totals from the store properties, or compute them for a newly imported history."""
    total_cols = [name for name in HISTORY.columns if name.startswith("total_")]
    if TOTALS_KEY in change.properties or not change.base.contents(HISTORY).parts:
        return change.properties.get(TOTALS_KEY, dict.fromkeys(total_cols, 0))
    latest_totals = (zero_if_null(F.max(name)).alias(name) for name in total_cols)
    return change.read(HISTORY).agg(*latest_totals).first().asDict()


def _compute_running_totals(
    increments: DataFrame, initial_totals: Mapping[str, int]
) -> DataFrame:
    """Compute cumulative sums ordered by ``fetch_id``, starting from ``initial_totals``.

    Sums are computed within blocks of ids and offset by the totals of the preceding blocks, so the
    unpartitioned window only processes one row per block.
    """
    df = increments.withColumn("block", F.shiftright("fetch_id", _BLOCK_BITS))
    offset_exprs = (
        f"sum(sum({name})) OVER (ORDER BY block) - sum({name}) AS {name}"
        for name in initial_totals
    )
    block_offsets = df.groupBy("block").agg(
        F.expr(f"struct({', '.join(offset_exprs)}) AS earlier")
    )
    block_window = "OVER (PARTITION BY block ORDER BY fetch_id)"
    total_exprs = {
        name: f"{initial_totals[name]} + earlier.{name} + sum({name}) {block_window}"
        for name in initial_totals
    }
    select_exprs = (
        f"{total_exprs.get(name, name)} AS {name}" for name in HISTORY.columns
    )
    return df.join(block_offsets, "block").selectExpr(*select_exprs)
