"""Repair the commit, contribution and funnel tables from the payloads in the events table.

An interrupted load by another tool leaves events without their derived rows, and a replayed load
duplicates commits that have no SHA. Rows with no corresponding event are left unchanged.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.numbers import zero_if_null
from forgelens.ingest import sinks
from forgelens.ingest.normalize import (
    Normalizer,
    extract_commit_rows,
    extract_contribution_rows,
    extract_funnel_rows,
    normalize,
)
from forgelens.ingest.sinks import StagedBatch
from forgelens.operators.joins import lookup_join
from forgelens.store.parallel import run_concurrently
from forgelens.store.scratch import materialize, save
from forgelens.store.versions import Change, Store
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS, FUNNEL, Table

_PUSH_AUTHOR_KEY = ["event_id", "author_name", "author_email"]
_COUNT_COLUMNS = ("rows_before", "inserted", "removed", "rows_after")


def repair_store(store: Store, normalizer: Normalizer = normalize) -> DataFrame:
    """Backfill missing derived rows and remove duplicate commits, atomically across tables.

    Returns the ``rows_before``, ``inserted``, ``removed`` and ``rows_after`` counts per
    ``table_name`` and ``repo_id``. The repair is idempotent.
    """
    with store.change() as change:
        events = change.read(EVENTS).withColumn(
            "arrival", F.struct("created_at", "event_id")
        )
        row_counts = {
            name: zero_if_null(F.sum(F.array_size(name)))
            for name in ("commits", "contributions")
        }
        with save(normalizer(events).drop("raw_payload"), **row_counts) as derived:
            commits = StagedBatch(
                extract_commit_rows(derived.rows), derived.metrics["commits"]
            )
            contributions = StagedBatch(
                extract_contribution_rows(derived.rows),
                derived.metrics["contributions"],
            )
            funnel_events = StagedBatch(
                extract_funnel_rows(derived.rows), derived.count
            )
            repair_tasks = {
                COMMITS.name: partial(_repair_commits, change, commits),
                CONTRIBUTIONS.name: partial(
                    _insert_missing_rows, change, CONTRIBUTIONS, contributions
                ),
                FUNNEL.name: partial(
                    _insert_missing_rows, change, FUNNEL, funnel_events, "occurred_at"
                ),
            }
            changed_rows = run_concurrently(store.spark, repair_tasks)

    repaired_snapshot = store.snapshot()
    labeled_dfs = []
    for table in (COMMITS, CONTRIBUTIONS, FUNNEL):
        versions = {
            "rows_before": change.base.read(table),
            "rows_after": repaired_snapshot.read(table),
        }
        for metric, df in (versions | changed_rows[table.name]).items():
            labeled_dfs.append(df.select(F.lit(table.name), "repo_id", F.lit(metric)))
    all_rows = reduce(DataFrame.union, labeled_dfs).toDF(
        "table_name", "repo_id", "tally"
    )
    counts = (
        F.count_if(F.col("tally") == metric).alias(metric) for metric in _COUNT_COLUMNS
    )
    return all_rows.groupBy("table_name", "repo_id").agg(*counts)


def _insert_missing_rows(
    change: Change, table: Table, offer: StagedBatch, order: str | None = None
) -> dict:
    return {"inserted": sinks.insert_new(change, table, offer, order).rows}


def _repair_commits(change: Change, derived: StagedBatch) -> dict[str, DataFrame]:
    stored = change.read(COMMITS)
    has_sha = F.col("sha").isNotNull()
    with_sha = StagedBatch(derived.rows.filter(has_sha), derived.count)
    missing, surplus = _find_missing_and_surplus_commits(
        derived.rows.filter(~has_sha), stored.filter(~has_sha)
    )
    inserted = sinks.append_commits(
        change,
        sinks.new_commits(with_sha, stored, match_positions=False).unionByName(missing),
    )
    removed = save(surplus)
    if removed.count:
        change.replace(
            COMMITS, change.read(COMMITS).join(removed.rows, "commit_id", "left_anti")
        )
    return {"inserted": inserted.rows, "removed": removed.rows}


def _find_missing_and_surplus_commits(
    derived: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reconcile commits without a SHA by push and author, returning the missing and surplus rows.

    The most recently inserted rows are treated as surplus. Where positions are known, the missing
    rows are those whose position is not stored.
    """
    derived = materialize(derived)
    author_window = Window.partitionBy(*_PUSH_AUTHOR_KEY)
    stored_counts = stored.groupBy(_PUSH_AUTHOR_KEY).agg(
        F.count("*").alias("held"), F.collect_set("commit_pos").alias("positions")
    )
    stored_first_window = author_window.orderBy(
        F.array_contains("positions", F.col("commit_pos")).desc(), "commit_pos"
    )
    missing = (
        lookup_join(derived, stored_counts, _PUSH_AUTHOR_KEY, "left")
        .withColumn("number", F.row_number().over(stored_first_window))
        .filter(F.col("number") > zero_if_null("held"))
    )
    surplus = (
        lookup_join(
            stored,
            derived.groupBy(_PUSH_AUTHOR_KEY).agg(F.count("*").alias("due")),
            _PUSH_AUTHOR_KEY,
        )
        .withColumn("number", F.row_number().over(author_window.orderBy("commit_id")))
        .filter(F.col("number") > F.col("due"))
    )
    return missing.select(derived.columns), surplus.select("commit_id", "repo_id")
