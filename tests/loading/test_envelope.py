"""Tests for event envelope parsing. All malformed lines are synthetic."""

import json
import random
import re
from collections import Counter

import pytest

from forgelens.ingest.envelope import parse_lines
from forgelens.ingest.intake import extract_feed_lines
from forgelens.ingest.loader import ingest_archive
from forgelens.tables import EVENTS, FEED_LINES, FILE_FETCHES
from tests.support import by_hand
from tests.support.builders import START, at, make_envelope, make_fetch, gzip_lines
from tests.support.frames import make_df, collect_dicts


def line(*omitted_keys, **overrides) -> str:
    return json.dumps(
        {
            k: v
            for k, v in {**make_envelope(), **overrides}.items()
            if k not in omitted_keys
        }
    )


VALID_LINES = {
    "plain": line(),
    "padded": f" \t{line()}\r",
    "bare carriage return": line().replace(", ", ",\r"),
    "extra keys": line(public=True, unreadable="x", closed=False),
    "no actor": line("actor"),
    "no login": line(actor={"id": None}),
    "no payload": line("payload"),
    "ids as digits": line(
        actor={"id": "007", "login": "a"}, repo={"id": "12", "name": "r"}
    ),
    "strings that look like values": line(
        type="true", actor={"login": "42", "url": "{}"}
    ),
    "repeated key": line(id=5)[:-1] + ', "id": "last"}',
    "offset": line(created_at="2024-01-15T05:45:00.5+05:45"),
    "rich payload": line(
        payload={"a.b": [1.0, 10**30, None], "é": {"text": '{"q": "🧭\n"}'}}
    ),
}
MALFORMED_JSON_LINES = {
    "prose": "upstream went away",
    "cut": line()[:-1],
    "single quotes": line().replace('"', "'"),
    "not a number": line(payload={"x": float("nan")}),
    "trailing text": line() + " x",
    "trailing brace": line() + "}",
    "two events": line() + line(),
    "two events with a comma": f"{line()},{line()}",
    "second event under a key": f'{line()},"event":{line(id="2")}',
    "event under a key": f'1,"event":{line()}',
    "further key": line() + ',"x":1',
    "closes a list and opens another": f'{line()}],"box":[{{"type":"0"}},{line(id="2")}',
    "closes everything": line() + ',{"type":"0"}]}',
}
INVALID_ENVELOPE_LINES = {
    "list": f"[{line()}]",
    "null": "null",
    "number": "17",
    "numeric id": line(id=1),
    "key in capitals": line("id", ID="1"),
    "numeric type": line(type=-1),
    "no time": line("created_at"),
    "only a date": line(created_at="2024-01-15"),
    "no repo": line("repo"),
    "fractional id": line(repo={"id": 1.5, "name": "r"}),
    "overflowing id": line(repo={"id": 2**63, "name": "r"}),
    "boolean name": line(repo={"id": 1, "name": False}),
    "null actor": line(actor=None),
    "actor as text": line(actor=""),
    "null login": line(actor={"login": None}),
    "actor id as a word": line(actor={"id": "n/a", "login": "a"}),
    "numeric url": line(actor={"login": "a", "avatar_url": 3}),
    "null payload": line(payload=None),
    "payload as a list": line(payload=[]),
    "payload as text": line(payload="{}"),
    "payload as escaped text": line(payload="@}").replace("@", "\\u007b"),
    "repeated key ends badly": line()[:-1] + ', "repo": null}',
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict[str, dict]:
    cases = {
        **VALID_LINES,
        **MALFORMED_JSON_LINES,
        **INVALID_ENVELOPE_LINES,
        "blank": " \t\x0b\r",
    }
    feed_df = make_df(
        spark,
        FEED_LINES,
        [(n, START, text) for n, text in enumerate(cases.values())] * 2,
    )
    rows = collect_dicts(parse_lines(extract_feed_lines(feed_df)))
    assert len(rows) == len(cases) - 1
    return {list(cases)[row["line_no"]]: row for row in rows}


@pytest.mark.parametrize("case", VALID_LINES)
def test_accepts_valid_lines(parsed, case):
    assert parsed[case]["event_id"] and parsed[case]["reject_reason"] is None


@pytest.mark.parametrize("case", [*MALFORMED_JSON_LINES, *INVALID_ENVELOPE_LINES])
def test_rejects_invalid_lines_with_raw_text_and_reason(parsed, case):
    expected = (
        ("json", MALFORMED_JSON_LINES[case])
        if case in MALFORMED_JSON_LINES
        else ("validation", INVALID_ENVELOPE_LINES[case])
    )
    assert (parsed[case]["reject_reason"], parsed[case]["line"]) == expected
    assert parsed[case]["event_id"] is None


@pytest.mark.parametrize(
    "case, values",
    [
        ("no actor", {"actor_login": "", "actor_id": None}),
        ("no payload", {"raw_payload": "{}"}),
        ("ids as digits", {"actor_id": 7, "repo_id": 12}),
        ("strings that look like values", {"event_type": "true", "actor_login": "42"}),
        ("repeated key", {"event_id": "last"}),
        ("offset", {"created_at": at(seconds=0.5)}),
    ],
)
def test_parses_field_values(parsed, case, values):
    assert {name: parsed[case][name] for name in values} == values


def test_preserves_payload_value(parsed):
    expected_payload = json.loads(VALID_LINES["rich payload"])["payload"]
    assert json.loads(parsed["rich payload"]["raw_payload"]) == expected_payload


def mutated_lines(rng: random.Random) -> str:
    """Return a line mutated from a valid one by dropping or replacing tokens or duplicating keys."""
    text = line(
        actor={"id": 1, "login": "a", "url": "u"}, payload={"a": [1, {"b": "c"}]}
    )
    tokens = re.findall(r'"[^"]*"|\w+|\S', text)
    values = [
        "null",
        "true",
        "7",
        "1.5",
        "1e2",
        "[]",
        "{}",
        "[{}]",
        '{"id": 2, "name": "n"}',
    ]
    for _ in range(rng.randint(1, 2)):
        index = rng.randrange(1, len(tokens))
        if tokens[index] == ":":
            key = tokens[index - 1]
            candidates = (
                values
                if key == '"created_at"'
                else [*values, '""', '"7"', '"{}"', '"x"']
            )
            tokens[index] = (
                f': {rng.choice(candidates)}, {rng.choice([key, json.dumps("other")])}:'
            )
        elif tokens[index] == "}":
            key = rng.choice(
                ["id", "login", "name", "actor", "repo", "payload", "event"]
            )
            tokens[index] = f', "{key}": {rng.choice(values)}}}'
        else:
            tokens[index] = rng.choice(
                [*values, "", ",", "{", "}", "]", '"', "\\", "01", "\x01"]
            )
    return "".join(tokens)


def test_fuzzed_lines_match_strict_reference_parser(spark):
    rng = random.Random(1)
    lines = [mutated_lines(rng) for _ in range(5000)]
    expected = [by_hand.get_rejection_reason(text) for text in lines]
    assert min(Counter(expected).values()) > 500
    rows = collect_dicts(
        parse_lines(make_df(spark, "n int, line string", enumerate(lines)))
    )
    assert [
        lines[row["n"]] for row in rows if row["reject_reason"] != expected[row["n"]]
    ] == []
    for row in rows:
        if row["event_id"] is not None:
            envelope = json.loads(lines[row["n"]])
            assert (row["event_id"], row["repo_id"]) == (
                envelope["id"],
                int(envelope["repo"]["id"]),
            )
            assert json.loads(row["raw_payload"]) == envelope.get("payload", {})


def test_parsing_leaves_session_config_unchanged(spark):
    ambiguous_line = VALID_LINES["repeated key"].replace("ana", "1")
    parsed_df = parse_lines(make_df(spark, "line string", [(ambiguous_line,)]))
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert parsed_df.first().event_id == "last"
