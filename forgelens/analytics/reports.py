"""Publish reports as tables in a store."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.analytics.authorship import authors_vs_pushers
from forgelens.analytics.collaborators import get_top_pairs
from forgelens.analytics.funnel import conversion_funnel
from forgelens.analytics.languages import top_languages
from forgelens.analytics.network import collaboration_network
from forgelens.functions.numbers import zero_if_null
from forgelens.store.parallel import run_concurrently
from forgelens.store.scratch import scratch_scope
from forgelens.store.snapshot import Snapshot
from forgelens.store.versions import Change, Store
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS, FUNNEL, Table

Report = Callable[[Snapshot], DataFrame]

STANDARD_REPORTS: Mapping[str, Report] = {
    "top_languages": lambda snapshot: top_languages(snapshot.read(EVENTS)),
    "authors_vs_pushers": lambda snapshot: authors_vs_pushers(
        snapshot.read(EVENTS), snapshot.read(COMMITS)
    ),
    "collaborator_pairs": lambda snapshot: get_top_pairs(snapshot.read(CONTRIBUTIONS)),
    "conversion_funnel": lambda snapshot: conversion_funnel(snapshot.read(FUNNEL)),
    "collaboration_network": lambda snapshot: collaboration_network(
        snapshot.read(CONTRIBUTIONS)
    ),
}

# The column summed as each standard report's control total, for quick reconciliation of two runs.
CONTROL_COLUMNS = {
    "top_languages": "merge_count",
    "authors_vs_pushers": "commit_count",
    "collaborator_pairs": "combined_contributions",
    "conversion_funnel": "forked_within_2d",
    "collaboration_network": "distance",
}


def publish_reports(
    store: Store, reports: Mapping[str, Report] = STANDARD_REPORTS
) -> dict[str, DataFrame]:
    """Compute reports from a single snapshot and atomically replace their previous versions.

    Each report is written to a table of the same name. Returns the tables as read back.
    """
    with scratch_scope(), store.change() as change:
        write_tasks = {
            name: partial(_write_report, change, name, report)
            for name, report in reports.items()
        }
        return run_concurrently(store.spark, write_tasks)


def _write_report(change: Change, name: str, report: Report) -> DataFrame:
    df = report(change.base)
    return change.replace(Table(name, df.schema.toNullable().toDDL()), df).rows


def compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per standard report with its row count and the sum of its control column."""
    totals = (
        df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            zero_if_null(F.sum(CONTROL_COLUMNS[name])).alias("control_total"),
        )
        for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, totals)
