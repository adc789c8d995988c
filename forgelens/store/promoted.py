"""Promotion of payload fields to typed columns of the events table."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame

from forgelens.functions.json_values import Json, with_json
from forgelens.store.layout import rewrite_events
from forgelens.store.versions import Store
from forgelens.tables import EVENTS

_PROMOTED_FIELDS_PROPERTY = "promoted_fields"

# Maps each supported field type to its JSON extractor.
EXTRACTORS_BY_KIND = {
    "string": Json.string,
    "integer": Json.integer,
    "boolean": Json.boolean,
}


@dataclass(frozen=True)
class PayloadField:
    """A field at a dotted JSON ``path``, read if it matches ``kind``: string, integer or boolean."""

    column: str
    path: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in EXTRACTORS_BY_KIND:
            raise ValueError(
                f"kind must be one of {', '.join(EXTRACTORS_BY_KIND)}, not {self.kind!r}"
            )


COMMON_FIELDS = (
    PayloadField("payload_action", "action", "string"),
    PayloadField("git_ref", "ref", "string"),
    PayloadField("release_tag", "release.tag_name", "string"),
    PayloadField("push_size", "size", "integer"),
    PayloadField("issue_number", "issue.number", "integer"),
)


def with_payload_fields(events: DataFrame, fields: Sequence[PayloadField]) -> DataFrame:
    """Add a column for each field, extracted from ``raw_payload``."""
    if not fields:
        return events
    payload = Json("_payload")
    columns = {
        field.column: EXTRACTORS_BY_KIND[field.kind](payload[field.path])
        for field in fields
    }
    return (
        with_json(events, "_payload", "raw_payload")
        .withColumns(columns)
        .drop("_payload")
    )


def get_promoted_fields(properties: Mapping[str, Any]) -> list[PayloadField]:
    """Return the store's promoted fields, which the loader populates for new events."""
    return [
        PayloadField(**entry) for entry in properties.get(_PROMOTED_FIELDS_PROPERTY, [])
    ]


def promote_fields(
    store: Store, fields: Sequence[PayloadField] = COMMON_FIELDS
) -> None:
    """Add any missing columns to the events table and backfill them from the raw payloads."""
    with store.change() as change:
        events = change.read(EVENTS)
        missing_fields = [
            field for field in fields if field.column not in events.columns
        ]
        if missing_fields:
            rewrite_events(change, with_payload_fields(events, missing_fields))
            promoted_fields = [*get_promoted_fields(change.properties), *missing_fields]
            change.properties[_PROMOTED_FIELDS_PROPERTY] = [
                asdict(field) for field in promoted_fields
            ]
