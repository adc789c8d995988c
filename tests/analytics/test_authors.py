"""Tests for commit attribution and duplicate events on hand-computed cases. All people are fictional."""

from forgelens.analytics.credits import (
    build_credited_contributions,
    get_top_credited_pairs,
)
from forgelens.analytics.identities import find_hidden_contributors
from forgelens.analytics.network import collaboration_network
from forgelens.ingest.quality import find_conflicting_duplicates
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS, RAW_EVENTS
from tests.support.builders import (
    START,
    make_commit,
    make_contribution,
    make_event,
    make_merged_pr_event,
    make_raw_event,
)
from tests.support.frames import assert_rows, make_df, collect_tuples


def test_hidden_contributors_appear_only_as_commit_authors(spark):
    never_pushes = [make_commit("Pat", "maintainer") for _ in range(5)]
    pushes_elsewhere = [
        make_commit("Ida", "maintainer"),
        make_commit("Ida", "i-da", repo_id=1),
    ]
    with_alias = [make_commit("Joe", "x9", repo_id=n) for n in (1, 2)] + [
        make_commit("Joe", "maintainer")
    ]
    with_other_activity = [
        make_commit(name, "maintainer") for name in ("Kim", "Lee", "Max", "Ned")
    ]
    commits = [*never_pushes, *pushes_elsewhere, *with_alias, *with_other_activity]
    commits += [make_commit(None, "kim"), make_commit("Oz", "maintainer", forced=True)]
    result_df = find_hidden_contributors(
        make_df(spark, COMMITS, commits),
        make_df(
            spark, EVENTS, [make_event(actor_login="lee"), make_merged_pr_event("max")]
        ),
        make_df(spark, CONTRIBUTIONS, [make_contribution("ned", 100)]),
    )
    expected = [("pat", None, 5), ("ida", "i-da", 1), ("joe", "x9", 1)]
    assert_rows(
        result_df,
        [(f"{name}@example.org", 100, *rest, START) for name, *rest in expected],
    )


def test_commits_are_credited_to_authors_not_pushers(spark):
    commits = [
        make_commit(name, name.lower(), repo_id=1)
        for name in ("Ida", "Joe")
        for _ in range(3)
    ]
    commits += [make_commit(name, "maintainer", repo_id=2) for name in ("Ida", "Joe")]
    commits += [
        make_commit("Kim", "kim", repo_id=3),
        make_commit("Ida", "ida", repo_id=3, forced=True),
    ]
    pr_events = [make_merged_pr_event("joe", repo_id=3, pr_number=1) for _ in range(2)]
    contributions_df = build_credited_contributions(
        make_df(spark, COMMITS, commits), make_df(spark, EVENTS, pr_events)
    )
    pairs_df = get_top_credited_pairs(contributions_df, min_shared=1)
    assert collect_tuples(pairs_df) == [("ida", "joe", 2, 8), ("joe", "kim", 1, 2)]
    network_df = collaboration_network(contributions_df, "ida")
    assert collect_tuples(network_df, "actor", "distance") == [("joe", 1), ("kim", 2)]


def test_duplicates_conflict_on_values_not_json_formatting(spark):
    payloads = {
        "respelt": [
            '{"a": 1, "b": {"x": [1], "y": "é"}}',
            '{"b":{"y":"\\u00e9","x":[1]},"a":1}',
        ],
        "reordered": ['{"a": [1, 2]}', '{"a": [2, 1]}'],
        "unreadable": ["{", "{{"],
    }
    rows = [
        make_raw_event(n, event_id, payload=p)
        for event_id in payloads
        for n, p in enumerate(payloads[event_id])
    ]
    rows += [
        make_raw_event(1, "lost id"),
        make_raw_event(2, "lost id", payload="{ }", actor_id=None),
    ]
    rows += [make_raw_event(1, "other id"), make_raw_event(2, "other id", actor_id=2)]
    rows += [make_raw_event(n, "no id", actor_id=None) for n in (1, 2)]
    expected = [(event_id, ["payload"]) for event_id in ("reordered", "unreadable")]
    expected += [(event_id, ["actor_id"]) for event_id in ("lost id", "other id")]
    result_df = find_conflicting_duplicates(make_df(spark, RAW_EVENTS, rows))
    assert_rows(result_df, expected, "event_id", "differing_fields")
