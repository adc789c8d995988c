"""Tests for sketch-based estimates on inputs too large for the sketches to count exactly."""

import pytest
from pyspark.sql import functions as F

from forgelens.analytics import estimates
from tests.support.frames import collect_dicts, collect_tuples


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    login_expr = "CASE WHEN id % 190 = 0 THEN '' WHEN id % 260 = 1 THEN 'almost' ELSE string(id) END"
    repo_expr = "CASE WHEN id % 3 = 0 THEN -1 ELSE id END"
    events = spark.range(400_000).selectExpr(
        f"{login_expr} actor_login", f"{repo_expr} repo_id"
    )
    counts = {
        row[:2]: row[2] for row in collect_tuples(estimates.find_heavy_hitters(events))
    }
    assert counts == pytest.approx(
        {("actor", ""): 2106, ("repo", "-1"): 133_334}, abs=400
    )


def test_cumulative_distinct_count_includes_returning_actors_once(spark):
    events = spark.range(300_000).selectExpr(
        "'PushEvent' event_type",
        "timestamp_seconds(id div 100000 * 86400) created_at",
        "string(id % 100000 + id div 100000 * 20000) actor_login",
    )
    result_df = estimates.estimate_active_developers(
        estimates.build_daily_actor_sketches(events)
    )
    rows = collect_dicts(result_df.orderBy("activity_day"))
    assert [row["daily_actors"] for row in rows] == pytest.approx(
        [100_000] * 3, rel=0.05
    )
    assert [row["actors_to_date"] for row in rows] == pytest.approx(
        [1e5, 1.2e5, 1.4e5], rel=0.05
    )


def test_estimates_reach_across_two_large_repos_with_one_shared_contributor(spark):
    disjoint_edges = spark.range(20_000).selectExpr(
        "string(id) actor_login", "id % 2 repo_id"
    )
    edges = disjoint_edges.union(spark.range(2).selectExpr("''", "id"))
    reach_df = estimates.estimate_network_reach(edges).filter(
        F.col("actor_login") != ""
    )
    for one_hop, two_hops in collect_tuples(
        reach_df.select("within_one_hop", "within_two_hops").distinct()
    ):
        assert (one_hop, two_hops) == pytest.approx((10_000, 20_000), rel=0.1)
