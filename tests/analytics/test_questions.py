"""Tests for the five standard analytics queries on small, hand-computed cases."""

from datetime import timedelta
from decimal import Decimal

from forgelens.analytics.authorship import authors_vs_pushers
from forgelens.analytics.collaborators import get_top_pairs
from forgelens.analytics.funnel import conversion_funnel, compute_star_conversions
from forgelens.analytics.languages import top_languages
from forgelens.analytics.network import collaboration_network
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS, FUNNEL
from forgelens.vocabulary import FORK, PULL_REQUEST, STAR
from tests.support.builders import (
    at,
    make_commit,
    make_contribution,
    make_merged_pr_event,
    make_funnel_event,
)
from tests.support.frames import assert_rows, make_df, collect_tuples


def test_languages_are_ranked_by_merge_count_then_name(spark):
    languages = ["Python"] * 10 + ["Go"] * 5 + ["Zig", "C"]
    events = make_df(
        spark, EVENTS, [make_merged_pr_event("ida", language) for language in languages]
    )
    expected = [("ida", "Python", 10), ("ida", "Go", 5), ("ida", "C", 1)]
    assert collect_tuples(top_languages(events)) == expected
    assert collect_tuples(top_languages(events, min_merges=17, top_n=1)) == expected[:1]


def test_bot_filter_applies_to_merging_actor_not_pr_author(spark):
    rows = [make_merged_pr_event("deps[bot]") for _ in range(10)] + [
        make_merged_pr_event("ida") for _ in range(9)
    ]
    rows += [
        make_merged_pr_event("ida", is_bot=True),
        make_merged_pr_event("ida", None),
        make_merged_pr_event("ida", pr_merged=False),
    ]
    assert collect_tuples(top_languages(make_df(spark, EVENTS, rows))) == [
        ("deps[bot]", "Go", 10)
    ]


def test_authors_and_pushers_are_cross_joined_per_repo_and_force_pushes_credit_no_author(
    spark,
):
    events = [
        make_merged_pr_event("ida"),
        make_merged_pr_event("ida"),
        make_merged_pr_event("ida", repo_id=2, repo_name="org/quiet"),
    ]
    commits = [
        make_commit("Ida", "joe", event_id="p"),
        make_commit("Kim", "joe", event_id="p"),
    ]
    commits += [make_commit("Lou", "lou", forced=True) for _ in range(2)]
    result_df = authors_vs_pushers(
        make_df(spark, EVENTS, events), make_df(spark, COMMITS, commits)
    )
    assert collect_tuples(result_df) == [
        ("org/app", 2, "Ida", "ida@example.org", 1, 1, "lou", 2, 1),
        ("org/app", 2, "Ida", "ida@example.org", 1, 1, "joe", 1, 2),
        ("org/app", 2, "Kim", "kim@example.org", 1, 2, "lou", 2, 1),
        ("org/app", 2, "Kim", "kim@example.org", 1, 2, "joe", 1, 2),
        ("org/quiet", 1, *[None] * 7),
    ]


def test_repo_with_two_names_doubles_commit_count_but_not_push_count(spark):
    events = [
        make_merged_pr_event("ida"),
        make_merged_pr_event("ida", repo_name="org/renamed"),
        make_merged_pr_event("ida", repo_id=101),
    ]
    result_df = authors_vs_pushers(
        make_df(spark, EVENTS, events), make_df(spark, COMMITS, [make_commit()]), 2
    )
    counts = collect_tuples(result_df, "repo_name", "commit_count", "push_count")
    assert counts == [("org/app", 2, 1), ("org/renamed", 2, 1)]


def test_pairs_require_three_shared_repos_and_count_contribution_type_combinations(
    spark,
):
    rows = [
        make_contribution(login, repo)
        for login in ("ida", "joe", "Kim")
        for repo in (1, 2, 3)
    ]
    rows += [
        make_contribution(login, repo, "commit_author")
        for login in ("ida", "joe")
        for repo in (1, 2, 3)
    ]
    rows += [
        make_contribution("lou", repo, contribution_type)
        for repo in (1, 2)
        for contribution_type in ("pr_author", "commit_author")
    ]
    expected = [("ida", "joe", 3, 12), ("Kim", "ida", 3, 6), ("Kim", "joe", 3, 6)]
    assert (
        collect_tuples(get_top_pairs(make_df(spark, CONTRIBUTIONS, rows))) == expected
    )


def test_conversion_rates(spark):
    rows = [make_funnel_event(f"u{n}", STAR, at(minutes=n)) for n in range(600)]
    rows += [
        make_funnel_event(f"u{n}", FORK, at(hours=12, minutes=n)) for n in range(60)
    ]
    rows += [
        make_funnel_event(f"u{n}", PULL_REQUEST, at(days=2, minutes=n))
        for n in range(10)
    ]
    rows += [
        make_funnel_event("fan", STAR, at(minutes=n), repo_id=2, repo_name="org/liked")
        for n in range(500)
    ]
    funnel_df = make_df(spark, FUNNEL, rows)
    assert collect_tuples(conversion_funnel(funnel_df)) == [
        ("org/app", 600, 600, 60, Decimal("10.00"), 10, Decimal("16.67")),
        ("org/liked", 500, 500, 0, Decimal("0.00"), 0, None),
    ]
    strict_result_df = conversion_funnel(
        funnel_df, min_stars=501, pr_within=timedelta(days=1)
    )
    assert collect_tuples(
        strict_result_df, "forked_within_2d", "pr_within_5d_of_fork"
    ) == [(60, 0)]


def test_conversion_windows_are_inclusive_and_pr_window_starts_at_first_fork(spark):
    fork_times = {"early": at(seconds=-1), "prompt": at()}
    fork_times |= {"just": at(days=2), "late": at(days=2, seconds=1)}
    rows = [make_funnel_event(login, STAR, at()) for login in fork_times]
    rows += [
        make_funnel_event(login, FORK, forked_at)
        for login, forked_at in [*fork_times.items(), ("prompt", at(days=2))]
    ]
    rows += [make_funnel_event(login, PULL_REQUEST, at(days=7)) for login in fork_times]
    expected = [
        ("early", None, None),
        ("prompt", at(), None),
        ("just", at(days=2), at(days=7)),
        ("late", None, None),
    ]
    result_df = compute_star_conversions(make_df(spark, FUNNEL, rows))
    assert_rows(result_df, expected, "actor_login", "forked_at", "pr_at")


def test_network_takes_last_hop_repo_names_from_actor_closer_to_seed(spark):
    seed = "o'neil"
    rows = [
        make_contribution(seed, 1),
        make_contribution(seed, 2),
        make_contribution("joe", 1, repo_name="org/renamed"),
        make_contribution("joe", 2),
    ]
    rows += [
        make_contribution("joe", 3),
        make_contribution("kim", 3, repo_name="org/other"),
        make_contribution("kim", 4),
        make_contribution("lou", 4),
    ]
    edges = make_df(spark, CONTRIBUTIONS, rows)
    expected = [("joe", 1, ("org/r1", "org/r2")), ("kim", 2, ("org/r3",))]
    assert collect_tuples(collaboration_network(edges, seed)) == expected
    assert collaboration_network(edges, "' OR ''='").isEmpty()
