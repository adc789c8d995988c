"""Extensible extraction rules for each event type, defined as column expressions.

A hook receives the :class:`Payload` and may also reference the event's own columns, such as
``actor_login``. All hooks are combined into a single projection, so custom types need no extra
pass over the data and no Python UDFs::

    def review_columns(payload):
        return {"review_state": payload.json["review.state"].string()}

    handlers = BUILT_IN_HANDLERS.register(REVIEW, Handler("review", columns=review_columns))
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelens.functions.json_values import Json

COMMIT_LIST_SCHEMA = """array<struct<commit_pos int, sha string, author_name string, author_email string,
    forced boolean>>"""
CONTRIBUTION_LIST_SCHEMA = "array<struct<actor_login string, contribution_type string>>"

# Schema of the commits array in a raw payload.
PAYLOAD_COMMITS_SCHEMA = (
    "array<struct<sha string, author struct<name string, email string>>>"
)


@dataclass(frozen=True)
class Payload:
    """An event payload, exposed as both a variant and a struct.

    ``json`` can access any value with its exact JSON type, at the cost of a lookup per access.
    ``fields`` is a struct parsed once with the handler's ``schema``. Its string fields coerce any
    value to text, and its struct and array fields are null unless the JSON type matches.
    """

    json: Json
    fields: Column


@dataclass(frozen=True)
class Handler:
    """Extraction hooks for one event type. Without hooks, an event has only the common columns.

    ``columns`` returns additional event columns by name. ``commits`` returns a column matching
    ``COMMIT_LIST_SCHEMA``, and ``contributions`` one matching ``CONTRIBUTION_LIST_SCHEMA``.
    ``bad_path`` returns the JSON path at which a payload has an invalid structure; the other hooks
    are skipped for rows where it is not null.
    """

    name: str
    schema: str | None = None
    columns: Callable[[Payload], Mapping[str, Column]] | None = None
    commits: Callable[[Payload], Column] | None = None
    contributions: Callable[[Payload], Column] | None = None
    bad_path: Callable[[Payload], Column] | None = None

    @property
    def reads_payload(self) -> bool:
        return any((self.columns, self.commits, self.contributions, self.bad_path))


@dataclass(frozen=True, eq=False)
class HandlerRegistry:
    """Handlers keyed by exact event type, with a fallback for all other types."""

    by_type: Mapping[str, Handler]
    fallback: Handler

    def register(self, event_type: str, handler: Handler) -> HandlerRegistry:
        """Return a copy with ``handler`` registered for the type, replacing any existing one."""
        return HandlerRegistry({**self.by_type, event_type: handler}, self.fallback)

    def with_fallback(self, handler: Handler) -> HandlerRegistry:
        return HandlerRegistry(self.by_type, handler)

    def knows_type(self) -> Column:
        return F.col("event_type").isin(*self.by_type)

    def routes(self) -> list[tuple[Column, Handler]]:
        """Return a ``(condition, handler)`` pair for every handler, including the fallback."""
        registered_routes = [
            (F.col("event_type") == name, handler)
            for name, handler in self.by_type.items()
        ]
        return [*registered_routes, (~self.knows_type(), self.fallback)]


def build_commit_list(commits: Column, forced: Column) -> Column:
    """Convert a ``PAYLOAD_COMMITS_SCHEMA`` array to an array of commit structs.

    Elements that are not objects are dropped, but still count towards ``commit_pos``.
    """

    def to_commit_struct(commit: Column, position: Column) -> Column:
        row = F.struct(
            position.alias("commit_pos"),
            commit["sha"].alias("sha"),
            commit["author"]["name"].alias("author_name"),
            commit["author"]["email"].alias("author_email"),
            forced.alias("forced"),
        )
        return F.when(commit.isNotNull(), row)

    return F.filter(F.transform(commits, to_commit_struct), lambda row: row.isNotNull())


def build_contribution_list(login: Column, contribution_type: str) -> Column:
    """Return an array with one contribution to the event's repository.

    Returns null if the login is null or empty.
    """
    row = F.struct(
        login.alias("actor_login"), F.lit(contribution_type).alias("contribution_type")
    )
    return F.when(login != "", F.array(row))
