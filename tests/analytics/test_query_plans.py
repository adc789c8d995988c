"""Physical plan tests: column pruning, predicate pushdown, and no joins without a join key."""

import re

import pytest
from pyspark.sql import functions as F

from forgelens.ingest.intake import standardize_raw_events
from forgelens.ingest.sinks import (
    ROW_NUMBER,
    StagedBatch,
    find_event_id_conflicts,
    select_new_rows,
    drop_duplicate_events,
)
from forgelens.plans import questions
from forgelens.plans.catalog import PLANS
from forgelens.sources.datasets import read_tables
from forgelens.store import scratch
from forgelens.tables import EVENTS, RAW_EVENTS
from tests.support.frames import collect_multiset, get_physical_plan


@pytest.fixture
def plans_of(spark, test_data, configure, monkeypatch):
    """Return a function that gets the physical plans of a query and its materialized steps."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    step_plans = []
    original_write = scratch.write_measured

    def write_spy(df, *args):
        step_plans.append(get_physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "write_measured", write_spy)
    return lambda query: "\n".join(
        [get_physical_plan(query(spark, str(test_data / "sf0.01"))), *step_plans]
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_languages",
        "authors_vs_pushers",
        "collaborator_pairs",
        "conversion_funnel",
        "collaboration_network",
        "top_contributor_networks",
        "activity_rollup",
        "repo_name_history",
    ],
)
def test_plan_avoids_payload_scans_python_udfs_and_keyless_joins(plans_of, name):
    assert not re.findall(
        "raw_payload|Python|InArrow|Cartesian|NestedLoop", plans_of(PLANS[name])
    )


def test_merged_pr_filter_is_pushed_down_to_parquet(plans_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", plans_of(questions.top_languages)
    )
    assert (
        "EqualTo(event_type,PullRequestEvent)" in pushed_filters
        and "EqualTo(pr_merged,true)" in pushed_filters
    )


def test_line_is_reparsed_only_when_type_check_is_needed(plans_of):
    plan = plans_of(PLANS["base_events"])
    assert plan.count("from_json(StructField(box") == plan.count("parseJson(") == 1
    assert "parseJson(CASE WHEN _in_doubt" in plan
    # The other from_json calls handle lines with a duplicate key (two) or a fractional number (one).
    assert plan.count("from_json(") == 4


def test_hour_range_is_pushed_down_as_filename_range(plans_of):
    assert "GreaterThanOrEqual(filename,2024-01-15)" in plans_of(
        PLANS["hour_range_scan"]
    )


def test_large_batch_is_shuffled_once_after_map_side_deduplication(
    spark, test_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_df, stored_df = read_tables(
        spark, str(test_data / "sf0.01"), RAW_EVENTS, EVENTS
    )
    plan = get_physical_plan(
        select_new_rows(
            StagedBatch(standardize_raw_events(raw_df), 10**9), stored_df, EVENTS
        )
    )
    _, batch_side, stored_side = plan.split("Exchange")
    assert "WindowGroupLimit" in batch_side and "payload" not in stored_side


@pytest.mark.parametrize("limit, shuffled", [("10MB", False), ("1B", True)])
def test_payloads_are_shuffled_only_if_id_conflicts_exceed_broadcast_threshold(
    spark, test_data, configure, limit, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    raw_df, stored_df = read_tables(
        spark, str(test_data / "sf0.01"), RAW_EVENTS, EVENTS
    )
    numbered_df = standardize_raw_events(raw_df).withColumn(
        ROW_NUMBER, F.monotonically_increasing_id()
    )
    batch = StagedBatch(scratch.materialize(numbered_df), 10**9)
    deduplicated_df = drop_duplicate_events(
        batch.rows, scratch.materialize(find_event_id_conflicts(batch, stored_df))
    )
    assert ("hashpartitioning" in get_physical_plan(deduplicated_df)) == shuffled
    assert collect_multiset(deduplicated_df) == collect_multiset(
        select_new_rows(batch, stored_df, EVENTS), *deduplicated_df.columns
    )
