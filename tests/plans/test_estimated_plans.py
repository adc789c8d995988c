"""Check error bounds and invariants of sketches and models, which have no exact expected output."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from forgelens.plans.sql import statement
from tests.support.frames import assert_rows, collect_dicts, collect_tuples
from tests.support.graphs import group_pairs_by_key


def test_active_developer_estimates_are_within_five_percent(result_of, database):
    exact_rows = database.sql(statement("loose/active_developers")).fetchall()
    estimated_rows = sorted(collect_tuples(result_of("approx_active_developers")))
    for estimate, exact in zip(estimated_rows, sorted(exact_rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_merge_time_quantiles_are_observed_values_within_rank_tolerance(
    result_of, database
):
    exact_rows = database.sql(statement("loose/merge_times")).fetchall()
    estimated_rows = collect_dicts(
        result_of("approx_merge_time_quantiles").sort_by("language")
    )
    for row, (language, durations) in zip(estimated_rows, exact_rows, strict=True):
        count = len(durations)
        assert (row["language"], row["pull_requests"]) == (language, count)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_seconds"]
            tolerance = 0.005 * count + 1
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            assert value in durations
            assert (
                min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance
            )


def test_finds_all_heavy_hitters_with_bounded_count_error(result_of, database):
    exact_rows = database.sql(statement("loose/event_counts")).fetchall()
    counts = {row[:2]: row[2] for row in exact_rows}
    total = sum(row[2] for row in exact_rows) / 2
    estimates = {
        row[:2]: row[2] for row in collect_tuples(result_of("approx_heavy_hitters"))
    }
    assert estimates.keys() >= {
        key for key, count in counts.items() if count > 0.005 * total
    }
    for key, estimate in estimates.items():
        assert counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_every_active_account_gets_a_bot_score(result_of, database):
    accounts = database.sql(statement("loose/active_accounts")).fetchall()
    for plan, flag_column, score_column in (
        ("bot_behaviour_model", "flagged", "bot_score"),
        ("performative_activity_score", "is_bot", "score"),
    ):
        assert_rows(result_of(plan), accounts, "actor_login", flag_column)
        assert all(
            0 <= row[score_column] <= 1 for row in collect_dicts(result_of(plan))
        )


def test_every_finished_pull_request_gets_a_probability(result_of, database):
    pull_requests = database.sql(statement("loose/finished_pull_requests")).fetchall()
    result = result_of("merge_outcome_model")
    assert_rows(result, pull_requests, "repo_id", "pr_number", "was_merged", "held_out")
    assert all(0 <= row["merge_probability"] <= 1 for row in collect_dicts(result))


def test_recommends_top_unseen_repos_for_every_known_login(result_of, database):
    contributions = database.sql(statement("loose/known_contributions")).fetchall()
    repos_by_login = group_pairs_by_key(contributions)
    all_repos = {repo_id for _, repo_id in contributions}
    rows = collect_dicts(result_of("repo_recommendations").sort_by("place"))
    assert {row["actor_login"] for row in rows} <= repos_by_login.keys()
    for login, seen_repos in repos_by_login.items():
        recommendations = [row for row in rows if row["actor_login"] == login]
        expected_count = min(10, len(all_repos - seen_repos))
        scores = [row["score"] for row in recommendations]
        assert [row["place"] for row in recommendations] == list(
            range(1, expected_count + 1)
        )
        assert (
            len({row["repo_id"] for row in recommendations} & (all_repos - seen_repos))
            == expected_count
        )
        assert scores == sorted(scores, reverse=True)


def test_segments_explain_at_least_half_of_profile_variance(result_of, database):
    developers = database.sql(statement("loose/event_mixes")).fetchall()
    result = result_of("developer_segments").sort_by("actor_login")
    assert collect_tuples(result, "actor_login", "event_count") == [
        row[:2] for row in developers
    ]
    if not developers:
        return
    profiles = np.array(
        [
            np.array([*type_counts, n - sum(type_counts)]) / n
            for _, n, type_counts in developers
        ]
    )
    segments = result["segment"].to_numpy()
    assert set(segments) <= set(range(6))
    distances = [
        math.dist(p, profiles[segments == s].mean(0))
        for p, s in zip(profiles, segments)
    ]
    assert result["centre_distance"].to_pylist() == pytest.approx(distances, abs=1e-9)
    assert (
        np.square(distances).sum() <= np.square(profiles - profiles.mean(0)).sum() / 2
    )


def test_every_screened_account_gets_a_probability(result_of, database):
    logins = database.sql("SELECT actor_login FROM screened_events EXCEPT SELECT ''")
    rows = collect_dicts(result_of("candidate_screening"))
    assert_rows(rows, logins.fetchall(), "actor_login")
    assert all(0 <= row["staged_probability"] <= 1 for row in rows)
    assert all(
        (row["held_out"] is None) == (row["reviewed_as_staged"] is None) for row in rows
    )
