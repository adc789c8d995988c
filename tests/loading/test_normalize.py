import pytest
from pyspark.sql import functions as F

from forgelens.ingest.event_types import BUILT_IN_HANDLERS
from forgelens.ingest.handlers import Handler
from forgelens.ingest.intake import standardize_raw_events
from forgelens.ingest.normalize import Normalizer, normalize
from forgelens.tables import RAW_EVENTS
from tests.support.builders import make_pull_request_payload as request
from tests.support.builders import make_push_payload as push
from tests.support.builders import make_raw_event
from tests.support.frames import assert_rows, make_df, collect_dicts

PR, PUSH = "PullRequestEvent", "PushEvent"
BY_PUSHER = [("ana", "commit_author")]
BY_AUTHOR = [("bo", "pr_author")]

# Each case is (event type, payload, expected values for a subset of the output columns).
CASES = {
    "the author is not the actor": (
        PR,
        request(),
        {
            "pr_author_login": "bo",
            "pr_merged": True,
            "pr_language": "Go",
            "edges": BY_AUTHOR,
        },
    ),
    "an opening has no merge state": (
        PR,
        request("opened"),
        {"pr_merged": None, "pr_number": 7},
    ),
    "a close without the flag": (
        PR,
        {"action": "closed"},
        {"pr_merged": False, "edges": []},
    ),
    "any text is true": (PR, request(merged="false"), {"pr_merged": True}),
    "empty values are null": (
        PR,
        request(author="", base={"repo": {"id": 0, "language": ""}}),
        {
            "pr_author_login": None,
            "pr_language": None,
            "pr_base_repo_id": None,
            "edges": [],
        },
    ),
    "a login of digits is text": (PR, request(author="42"), {"pr_author_login": "42"}),
    "a number is no login": (
        PR,
        request(author=42),
        {"pr_author_login": None, "edges": []},
    ),
    "a number that overflows": (
        PR,
        request(number=2**31),
        {"pr_number": None, "bad_path": None},
    ),
    "a misshapen user is harmless": (
        PR,
        request(user="bo"),
        {"pr_action": "closed", "edges": []},
    ),
    "an empty base is harmless": (
        PR,
        request(base=[]),
        {"bad_path": None, "edges": BY_AUTHOR},
    ),
    "a misshapen base voids all": (
        PR,
        request(base={"repo": 5}),
        {"bad_path": "pull_request.base.repo", "pr_action": None, "edges": []},
    ),
    "commits carry the forced flag": (
        PUSH,
        push("a", "b", forced="false"),
        {"commits": [(0, "a", True), (1, "b", True)], "edges": BY_PUSHER},
    ),
    "other elements keep their place": (
        PUSH,
        {"commits": [3, None, {"sha": "a", "author": ""}]},
        {"commits": [(2, "a", False)], "bad_path": None},
    ),
    "an empty push contributes": (
        PUSH,
        {"commits": "x"},
        {"commits": [], "edges": BY_PUSHER},
    ),
    "one bad author voids the push": (
        PUSH,
        {"commits": [{"sha": "a"}, {"author": "x"}]},
        {"bad_path": "commits.author", "commits": [], "edges": []},
    ),
    "a number of commits": (PUSH, {"commits": 2}, {"bad_path": "commits", "edges": []}),
    "an unreadable payload has no fields": (
        PUSH,
        "{",
        {"bad_path": None, "edges": BY_PUSHER},
    ),
    "a fork": ("ForkEvent", {"forkee": {"id": 9999}}, {"fork_forkee_repo_id": 9999}),
    "a fork of nothing": ("ForkEvent", {"forkee": "x"}, {"fork_forkee_repo_id": None}),
    "types match exactly": (
        "pushevent",
        {**push("a"), **request()},
        {"handler": "unknown", "pr_action": None, "commits": [], "edges": []},
    ),
}


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        make_raw_event(n, name, *case[:2])
        for n, (name, case) in enumerate(CASES.items())
    ]
    return standardize_raw_events(make_df(spark, RAW_EVENTS, rows))


@pytest.fixture(scope="module")
def normalized(events) -> dict[str, dict]:
    rows = collect_dicts(normalize(events))
    for row in rows:
        row["commits"] = [
            (c["commit_pos"], c["sha"], c["forced"]) for c in row["commits"] or []
        ]
        row["edges"] = [tuple(edge.values()) for edge in row["contributions"] or []]
    return {row["event_id"]: row for row in rows}


@pytest.mark.parametrize("case", CASES)
def test_built_in_handlers(normalized, case):
    expected = CASES[case][2]
    assert {name: normalized[case][name] for name in expected} == expected


def test_registered_and_fallback_handlers_can_be_overridden(events):
    def make_handler(name):
        return Handler(name, columns=lambda payload: {"note": F.lit(name)})

    handlers = BUILT_IN_HANDLERS.register(PUSH, make_handler("first")).register(
        PUSH, make_handler("second")
    )
    result_df = Normalizer(
        handlers.with_fallback(make_handler("rest")), bot_patterns=["an"]
    )(events)
    expected = [
        (PUSH, "second"),
        ("pushevent", "rest"),
        (PR, None),
        ("ForkEvent", None),
    ]
    assert_rows(result_df.select("event_type", "note").distinct(), expected)
    assert result_df.filter("commits IS NOT NULL OR NOT is_bot").isEmpty()
    assert BUILT_IN_HANDLERS.by_type[PUSH].name == "push"
