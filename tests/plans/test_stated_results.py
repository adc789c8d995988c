"""Check that every plan with a reference SQL statement returns the same result as that statement."""

import json

import pytest

from forgelens.plans.catalog import PLANS
from forgelens.plans.sql import list_sql_plans, statement
from tests.support.frames import assert_rows, collect_dicts, collect_tuples

ORDERED_PLANS = (
    "top_languages",
    "authors_vs_pushers",
    "collaborator_pairs",
    "conversion_funnel",
    "collaboration_network",
    "commit_author_pairs",
    "commit_author_network",
)


def test_every_sql_statement_has_a_plan():
    assert set(list_sql_plans()) <= set(PLANS)


@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_reference_sql(name, result_of, database):
    result = result_of(name)
    expected = database.sql(statement(name)).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_rows(result, collect_tuples(expected))
    if name in ORDERED_PLANS:
        assert collect_tuples(result) == collect_tuples(expected)


def with_parsed_payloads(table, key):
    """Index rows by key, parsing payloads so that comparisons ignore whitespace and key order."""
    rows = collect_dicts(table)
    assert len(rows) == len({row[key] for row in rows})
    return {
        row[key]: {**row, "raw_payload": json.loads(row["raw_payload"])} for row in rows
    }


def test_base_events_preserve_payload_values(result_of, database):
    expected = database.sql(statement("loose/base_events")).to_arrow_table()
    actual = with_parsed_payloads(result_of("base_events"), "line_id")
    assert actual == with_parsed_payloads(expected, "line_id")


def test_unknown_events_preserve_type_and_payload(result_of, database):
    expected = database.sql(statement("loose/unknown_events")).to_arrow_table()
    assert_rows(result_of("unknown_events"), collect_tuples(expected))
