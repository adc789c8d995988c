"""Normalize validated events of any type into wide rows, and extract each table's rows from them."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.json_values import Json, with_json
from forgelens.functions.logins import BOT_PATTERNS, looks_like_bot
from forgelens.ingest.envelope import EVENT_FIELDS
from forgelens.ingest.event_types import BUILT_IN_HANDLERS
from forgelens.ingest.handlers import (
    COMMIT_LIST_SCHEMA,
    CONTRIBUTION_LIST_SCHEMA,
    Handler,
    HandlerRegistry,
    Payload,
)
from forgelens.tables import EVENTS
from forgelens.vocabulary import FUNNEL_TYPES

_COMMON_COLUMNS = (*EVENT_FIELDS, "is_bot")


@dataclass(frozen=True, eq=False)
class _Route:
    applies: Column
    handler: Handler
    fields_column: str

    @property
    def payload(self) -> Payload:
        return Payload(Json("_payload"), F.col(self.fields_column))


@dataclass(frozen=True, eq=False)
class Normalizer:
    """Applies a set of handlers and a list of bot patterns to events."""

    handlers: HandlerRegistry = BUILT_IN_HANDLERS
    bot_patterns: Sequence[str] = BOT_PATTERNS

    def __call__(self, events: DataFrame) -> DataFrame:
        """Add the columns extracted by the handlers, preserving all input rows and columns.

        Adds ``is_bot``, the handlers' event columns, the ``commits`` and ``contributions`` arrays,
        the ``handler`` name, and ``bad_path``, which is set for malformed payloads.
        """
        return (
            with_json(events, "_payload", self._payload_to_parse)
            .withColumns(self._declared_fields)
            .withColumn("bad_path", self._bad_path)
            .withColumns(self._extracted)
            .drop("_payload", *self._declared_fields)
        )

    @property
    def event_columns(self) -> list[str]:
        """The columns written to the events table."""
        return [*_COMMON_COLUMNS, *self._typed_columns]

    @cached_property
    def _routes(self) -> list[_Route]:
        return [
            _Route(*route, f"_fields_{i}")
            for i, route in enumerate(self.handlers.routes())
        ]

    @cached_property
    def _payload_to_parse(self) -> Column:
        payload_routes = [
            route for route in self._routes if route.handler.reads_payload
        ]
        return _first_matching_case(
            ((route.applies, F.col("raw_payload")) for route in payload_routes),
            "string",
        )

    @cached_property
    def _declared_fields(self) -> dict[str, Column]:
        return {
            route.fields_column: F.when(
                route.applies, route.payload.json.read(f"struct<{schema}>")
            )
            for route in self._routes
            if (schema := route.handler.schema)
        }

    def _hook_results(self, hook_name: str) -> Iterator[tuple[Column, Any]]:
        for route in self._routes:
            if hook := getattr(route.handler, hook_name):
                yield route.applies, hook(route.payload)

    @cached_property
    def _bad_path(self) -> Column:
        return _first_matching_case(self._hook_results("bad_path"), "string")

    @cached_property
    def _typed_columns(self) -> dict[str, Column]:
        cases_by_column = defaultdict(list)
        for condition, columns in self._hook_results("columns"):
            for name, value in columns.items():
                cases_by_column[name].append((condition, value))
        null_defaults = {
            column.name: F.lit(None).cast(column.dataType)
            for column in EVENTS.schema
            if column.name not in _COMMON_COLUMNS
        }
        return null_defaults | {
            name: _first_matching_case(cases) for name, cases in cases_by_column.items()
        }

    @cached_property
    def _extracted(self) -> dict[str, Column]:
        payload_columns = {
            **self._typed_columns,
            "commits": _first_matching_case(
                self._hook_results("commits"), COMMIT_LIST_SCHEMA
            ),
            "contributions": _first_matching_case(
                self._hook_results("contributions"), CONTRIBUTION_LIST_SCHEMA
            ),
        }
        is_well_formed = F.col("bad_path").isNull()
        return {
            "is_bot": looks_like_bot("actor_login", self.bot_patterns),
            "handler": _first_matching_case(
                (r.applies, F.lit(r.handler.name)) for r in self._routes
            ),
            **{
                name: F.when(is_well_formed, value)
                for name, value in payload_columns.items()
            },
        }


def _first_matching_case(
    cases: Iterable[tuple[Column, Column]], data_type: str = "void"
) -> Column:
    """Build a CASE WHEN expression that returns the first matching value, or null."""
    result = F.when(F.lit(False), F.lit(None).cast(data_type))
    for condition, value in cases:
        result = result.when(condition, value)
    return result


normalize = Normalizer()


def extract_commit_rows(normalized: DataFrame) -> DataFrame:
    """Explode events into one row per commit, without deduplicating."""
    return normalized.select(
        "arrival",
        "event_id",
        "repo_id",
        "repo_name",
        F.col("actor_login").alias("pusher_login"),
        F.col("created_at").alias("pushed_at"),
        # With plain ``inline``, Catalyst infers a filter that evaluates the array two more times.
        F.inline_outer("commits"),
    ).filter(F.col("commit_pos").isNotNull())


def extract_contribution_rows(normalized: DataFrame) -> DataFrame:
    """Explode events into one login-to-repository edge per contribution, without deduplicating."""
    return normalized.select(
        "arrival",
        "repo_id",
        "repo_name",
        F.col("created_at").alias("first_contributed"),
        F.inline_outer("contributions"),
    ).filter(F.col("contribution_type").isNotNull())


def extract_funnel_rows(normalized: DataFrame) -> DataFrame:
    """Select star, fork and pull request events, attributed to their actor, without deduplicating."""
    return normalized.filter(F.col("event_type").isin(*FUNNEL_TYPES)).select(
        "arrival",
        "actor_login",
        "repo_id",
        "repo_name",
        "event_type",
        F.col("created_at").alias("occurred_at"),
        "pr_action",
    )
