"""Optional handlers, which also demonstrate how to extend the loader without modifying it.

To enable them, pass ``Loader(Normalizer(EXTENDED_HANDLERS))`` to a load. This adds a ``detail``
column to the events table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.numbers import zero_if_null
from forgelens.ingest.event_types import BUILT_IN_HANDLERS
from forgelens.ingest.handlers import (
    PAYLOAD_COMMITS_SCHEMA,
    Handler,
    HandlerRegistry,
    Payload,
    build_commit_list,
    build_contribution_list,
)
from forgelens.ingest.normalize import Normalizer
from forgelens.vocabulary import RELEASE, REVIEW


def _make_detail_extractor(path: str) -> Callable[[Payload], dict[str, Column]]:
    return lambda payload: {"detail": payload.json[path].string()}


REVIEW_HANDLER = Handler(
    "review",
    columns=_make_detail_extractor("review.state"),
    contributions=lambda _: build_contribution_list(
        F.col("actor_login"), "review_author"
    ),
)

MIRROR_HANDLER = Handler(
    "mirror",
    schema=f"commits {PAYLOAD_COMMITS_SCHEMA}",
    commits=lambda payload: build_commit_list(
        payload.fields["commits"], forced=F.lit(False)
    ),
)

EXTENDED_HANDLERS = (
    BUILT_IN_HANDLERS.register(REVIEW, REVIEW_HANDLER)
    .register("MirrorSyncEvent", MIRROR_HANDLER)
    .register(
        RELEASE, Handler("release", columns=_make_detail_extractor("release.tag_name"))
    )
    .with_fallback(Handler("other", columns=_make_detail_extractor("action")))
)


def has_custom_handler(handlers: HandlerRegistry = EXTENDED_HANDLERS) -> Column:
    """Check whether an event's type is routed to a handler other than the built-in one."""
    built_in_types = [
        event_type
        for event_type, handler in handlers.by_type.items()
        if handler == BUILT_IN_HANDLERS.by_type.get(event_type)
    ]
    return ~F.col("event_type").isin(built_in_types)


def preview_handlers(
    events: DataFrame, handlers: HandlerRegistry = EXTENDED_HANDLERS
) -> DataFrame:
    """Preview the output of the custom handlers, with one row per event routed to them.

    Includes the handlers' columns and the number of commits and contributions they would add.
    """
    normalized_df = Normalizer(handlers)(events.filter(has_custom_handler(handlers)))
    return normalized_df.withColumns(
        {
            "commit_rows": zero_if_null(F.array_size("commits")).cast("bigint"),
            "contribution_rows": zero_if_null(F.array_size("contributions")).cast(
                "bigint"
            ),
        }
    )
