from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forgelens.functions.hours import (
    DEFAULT_WINDOW,
    HourWindow,
    filename_to_hour,
    hour_to_filename,
)
from forgelens.functions.json_values import Json, with_json
from forgelens.functions.logins import looks_like_bot, matching_bot_pattern
from forgelens.functions.numbers import floor_div, percentage
from forgelens.functions.utc import parse_instant, utc_day
from tests.support.builders import at
from tests.support.frames import make_df, get_physical_plan, collect_tuples


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each ``expected`` key to its value."""

    def assert_mapping(column_fn, data_type, expected):
        input_df = make_df(spark, f"x {data_type}", [(value,) for value in expected])
        assert (
            dict(collect_tuples(input_df.select("x", column_fn(F.col("x")).alias("y"))))
            == expected
        )

    return assert_mapping


def test_filenames_zero_pad_date_but_not_hour(check):
    filenames = {
        datetime(2024, 1, 5, 9, tzinfo=UTC): "2024-01-05-9.json.gz",
        at(hours=0): "2024-01-15-0.json.gz",
        at(hours=-1): "2024-01-14-23.json.gz",
    }
    check(hour_to_filename, "timestamp", filenames)
    invalid = [
        "2024-01-15-24.json.gz",
        "2024-02-30-1.json.gz",
        "2024-01-15-1.json.gz\n",
        "index",
    ]
    hours = {name: hour for hour, name in filenames.items()} | dict.fromkeys(invalid)
    check(filename_to_hour, "string", hours | {"2024-01-15-03.json.gz": at(hours=3)})


def test_window_matches_only_canonical_filenames_in_range(check):
    excluded = [
        "2024-01-14-23.json.gz",
        "2024-01-21-0.json.gz",
        "2024-01-15-03.json.gz",
    ]
    expected = dict.fromkeys(DEFAULT_WINDOW.filenames(), True) | dict.fromkeys(
        excluded, False
    )
    assert len(DEFAULT_WINDOW.filenames()) == 144
    check(DEFAULT_WINDOW.has_file, "string", expected)


def test_window_normalizes_to_utc_and_rejects_unaligned_or_reversed_bounds():
    berlin_start = datetime(2024, 1, 15, 1, tzinfo=timezone(timedelta(hours=1)))
    assert HourWindow(berlin_start, datetime(2024, 1, 21)) == DEFAULT_WINDOW
    for start, end in ((at(minutes=1), at(hours=2)), (at(hours=2), at(hours=1))):
        with pytest.raises(ValueError):
            HourWindow(start, end)


def test_parse_instant_defaults_to_utc_without_offset(check):
    timestamps = {
        "2024-01-15T00:30:00Z": at(minutes=30),
        "2024-01-15T00:30:00": at(minutes=30),
        "2024-01-15T00:30": at(minutes=30),
        "2024-01-15T02:30+02:00": at(minutes=30),
        "2024-01-14T19:00:00-0500": at(),
        "2024-01-15T00:00:00.25Z": at(seconds=0.25),
    }
    invalid = [
        "2024",
        "2024-01-15",
        "last week",
        "2024-13-01T00:00:00Z",
        "2024-01-15T00:00:00 CET",
    ]
    check(parse_instant, "string", timestamps | dict.fromkeys(invalid))


def test_day_boundary_is_utc_midnight(check):
    days = {at(microseconds=-1): date(2024, 1, 14), at(): date(2024, 1, 15)}
    check(
        utc_day,
        "timestamp",
        days | {datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31)},
    )


def test_integer_arithmetic_is_exact(check):
    check(lambda x: floor_div(x, 2), "bigint", {-3: -2, 3: 1, 2**62 + 3: 2**61 + 1})
    expected = {
        160: Decimal("14.38"),
        23: Decimal("100.00"),
        69: Decimal("33.33"),
        0: None,
    }
    check(lambda total: percentage(F.lit(23), total), "bigint", expected)


def test_bot_patterns_match_literally_and_case_insensitively(check):
    patterns = {
        "Renovate-X": "renovate",
        "jo-bottle": "-bot",
        "dependabot[bot]": "[bot]",
    }
    patterns |= dict.fromkeys(["abbot", "tom", ""])
    check(matching_bot_pattern, "string", patterns)
    check(
        looks_like_bot,
        "string",
        {login: bool(pattern) for login, pattern in patterns.items()},
    )
    check(lambda login: looks_like_bot(login, []), "string", {"renovate": False})


def test_json_accessors_respect_json_types(spark):
    expected = {
        '"7"': ("string", "7", None, 7, True),
        "7": ("number", None, 7, 7, True),
        "7.0": ("number", None, None, None, True),
        str(2**63): ("number", None, None, None, True),
        "0e0": ("number", None, None, None, False),
        '"false"': ("string", "false", None, None, True),
        '""': ("string", "", None, None, False),
        "false": ("boolean", None, None, None, False),
        "null": ("null", None, None, None, False),
        "[]": ("array", None, None, None, False),
        "[0]": ("array", None, None, None, True),
        "{}": ("object", None, None, None, False),
        '1, "a": 2': ("number", None, 2, 2, True),
        "unreadable": (None, None, None, None, False),
    }
    input_df = make_df(
        spark, "x string, text string", [(x, f'{{"a": {x}}}') for x in expected]
    )
    value = Json("document")["a"]
    accessor_cols = (
        value.kind(),
        value.string(),
        value.integer(),
        value.identifier(),
        value.is_truthy(),
    )
    result_df = with_json(input_df, "document", "text").select("x", *accessor_cols)
    assert {x: tuple(rest) for x, *rest in collect_tuples(result_df)} == expected


def test_json_is_parsed_once_across_multiple_filters(spark):
    document = Json("document")
    parsed_df = with_json(spark.range(3), "document", F.col("id").cast("string"))
    filtered_df = parsed_df.filter(
        document.is_truthy() & (document.integer() > 1)
    ).select(document.text())
    assert get_physical_plan(filtered_df).count("parseJson") == 1
