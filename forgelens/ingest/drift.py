"""Schema drift detection: event types without a handler, and new payload fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.json_values import Json, with_json
from forgelens.ingest.event_types import BUILT_IN_HANDLERS
from forgelens.ingest.handlers import HandlerRegistry


def unknown_events(
    events: DataFrame, handlers: HandlerRegistry = BUILT_IN_HANDLERS
) -> DataFrame:
    """Return events whose type has no handler, with their raw payload and its sorted keys."""
    unknown_events = with_json(
        events.filter(~handlers.knows_type()), "payload", "raw_payload"
    )
    payload_keys = F.coalesce(
        F.sort_array(F.map_keys(Json("payload").fields())), F.array()
    )
    return unknown_events.select(
        "event_id",
        "event_type",
        "created_at",
        "actor_login",
        "repo_id",
        payload_keys.alias("payload_keys"),
        "raw_payload",
    )


def _explode_payload_fields(events: DataFrame) -> DataFrame:
    return with_json(events, "payload", "raw_payload").select(
        "event_type",
        "created_at",
        F.explode(Json("payload").fields()).alias("field_name", "value"),
    )


def detect_payload_drift(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Profile the top-level payload fields of the incoming events, by event type.

    Each row lists the field's observed JSON types. ``is_new`` is true if no event of the same type
    in ``history`` has the field.
    """
    key_cols = ["event_type", "field_name"]
    incoming_fields = (
        _explode_payload_fields(incoming)
        .groupBy(*key_cols, Json("value").kind().alias("json_type"))
        .agg(F.count("*").alias("events"), F.min("created_at").alias("first_seen"))
        .groupBy(*key_cols)
        .agg(
            F.sum("events").alias("event_count"),
            F.min("first_seen").alias("first_seen"),
            F.sort_array(F.collect_list("json_type")).alias("json_types"),
        )
    )
    known_fields = (
        _explode_payload_fields(history)
        .select(*key_cols)
        .distinct()
        .withColumn("is_new", F.lit(False))
    )
    return incoming_fields.join(known_fields, key_cols, "left").fillna(True, ["is_new"])
