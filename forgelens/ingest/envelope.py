"""JSON line parsing and validation of the envelope shared by all event types.

A valid line is an object with the strings ``id`` and ``type``, an ISO 8601 ``created_at``, and a
``repo`` with an integer ``id`` and a string ``name``. ``actor`` and ``payload`` are objects or
absent. Actor and repository ids may be strings of digits. Extra keys are allowed.

Every line is first parsed against the declared schema. That pass coerces values to strings and
cannot distinguish null from absent. The few lines it leaves ambiguous are parsed again as
variants to check their JSON types.
"""

from functools import cache, reduce
from operator import and_, getitem, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.functions.evaluation import evaluate_once
from forgelens.functions.json_values import (
    STRICT_JSON_OPTIONS,
    Json,
    may_not_be_string,
    parse_integer,
    with_json,
)
from forgelens.functions.utc import parse_instant
from forgelens.vocabulary import INVALID_ENVELOPE, NOT_JSON

ENVELOPE_SCHEMA = """
    id variant, type string, created_at string,
    actor struct<id string, login string, display_login string, gravatar_id string, url string,
                 avatar_url string>,
    repo struct<id string, name string, url string>,
    payload string"""

_WRAPPER_SCHEMA = f"box array<struct<{ENVELOPE_SCHEMA}>>, unreadable string"

# Regexes for a JSON float (a number with a fraction or an exponent) and the text between floats.
_FLOAT_PATTERN = r"-?[0-9]++[.eE][-+.0-9eE]*+"
_UP_TO_FLOAT_PATTERN = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+'

# Fields that are validated but not stored. Each must be absent, null or a string.
_OPTIONAL_STRINGS = (
    "actor.display_login",
    "actor.gravatar_id",
    "actor.url",
    "actor.avatar_url",
    "repo.url",
)

# Columns extracted from a valid line.
EVENT_FIELDS = (
    "event_id",
    "event_type",
    "created_at",
    "actor_login",
    "actor_id",
    "repo_id",
    "repo_name",
    "raw_payload",
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the trimmed ``line`` column, adding ``reject_reason`` and the ``EVENT_FIELDS``.

    Valid rows get their event fields and a null ``line``. Invalid rows keep ``line`` and get a
    reject reason. Rows whose ``line`` is already null pass through with neither.
    """
    df = lines.withColumn(
        "_read",
        F.from_json(_wrap_line_in_sentinels(), _WRAPPER_SCHEMA, STRICT_JSON_OPTIONS),
    )
    df = evaluate_once(
        df.select(*lines.columns, *_flatten_fields()), **_parse_typed_values()
    )
    df = with_json(
        df, "_document", F.when(F.col("_in_doubt"), _wrap_line_in_sentinels())
    )
    df = evaluate_once(df, reject_reason=_reject_reason())
    parsed_df = df.select(*lines.columns, "reject_reason", *_extract_event_fields())
    return parsed_df.withColumn(
        "line", F.when(F.col("reject_reason").isNotNull(), F.col("line"))
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that contain a valid event."""
    return parsed_df.filter(F.col("event_id").isNotNull())


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that failed validation and should be quarantined."""
    return parsed_df.filter(F.col("reject_reason").isNotNull())


def _build_sentinel(prefix: str = "", suffix: str = "") -> Column:
    """Build a sentinel from the line's own hash, which the line is extremely unlikely to contain."""
    return F.concat(F.lit(prefix), F.hex(F.xxhash64("line")), F.lit(suffix))


def _wrap_line_in_sentinels() -> Column:
    """Wrap the line in a JSON array between two sentinels to detect trailing content.

    Spark ignores text after a JSON value, which would silently drop a second event on the line.
    The sentinels parse as the first and third elements only if the line is exactly one value,
    regardless of any brackets it closes or opens.
    """
    sentinel = _build_sentinel('{"type":"', '"}')
    return F.concat(
        F.lit('{"box":['),
        sentinel,
        F.lit(","),
        "line",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )


def _sentinels_match(leading: Column, trailing: Column) -> Column:
    return leading.eqNullSafe(_build_sentinel()) & trailing.eqNullSafe(leading)


def _flat_name(path: str) -> str:
    return f"_read_{path.replace('.', '_')}"


def _field(path: str) -> Column:
    return F.col(_flat_name(path))


@cache
def _flatten_fields() -> list[Column]:
    paths = []
    for field in StructType.fromDDL(ENVELOPE_SCHEMA):
        nested_names = (
            field.dataType.names if isinstance(field.dataType, StructType) else []
        )
        paths += [f"{field.name}.{name}" for name in nested_names] or [field.name]
    leading, event, trailing = (F.get("_read.box", index) for index in range(3))
    fields = [
        reduce(getitem, path.split("."), event).alias(_flat_name(path))
        for path in paths
    ]
    matches_schema = (
        _sentinels_match(leading["type"], trailing["type"])
        & F.col("_read.unreadable").isNull()
    )
    return [*fields, matches_schema.alias("_fits")]


@cache
def _parse_typed_values() -> dict[str, Column]:
    return {
        "_created_at": parse_instant(_field("created_at")),
        "_actor_id": parse_integer(_field("actor.id")),
        "_repo_id": parse_integer(_field("repo.id")),
        "_in_doubt": _needs_type_check(),
    }


def _needs_type_check() -> Column:
    """Return true unless the first pass proves that every field has an allowed JSON type."""
    line = F.col("line")
    is_complete = (
        F.col("_fits")
        & (F.schema_of_variant(_field("id")) == "STRING")
        & _field("actor.login").isNotNull()
        & _field("payload").startswith("{")
    )
    may_not_be_strings = [
        may_not_be_string(_field(path)).eqNullSafe(True)
        for path in ("type", "actor.login", "repo.name", *_OPTIONAL_STRINGS)
    ]
    # A payload starting with a brace must be an object, unless a string in the line starts with one.
    may_not_be_object = line.contains('"{') | line.contains("\\u007")
    return reduce(
        or_, [~is_complete.eqNullSafe(True), *may_not_be_strings, may_not_be_object]
    )


def _has_allowed_types(event: Json) -> Column:
    login = event["actor.login"]
    optional_fields = [event[path] for path in _OPTIONAL_STRINGS]
    rules = [
        *(event[path].is_string() for path in ("id", "type", "repo.name")),
        *(
            event[path].is_object() | event[path].is_absent()
            for path in ("actor", "payload")
        ),
        login.is_absent() | login.is_string(),
        *(value.text().isNull() | value.is_string() for value in optional_fields),
    ]
    return reduce(and_, rules)


@cache
def _reject_reason() -> Column:
    needs_type_check = F.col("_in_doubt")
    document = Json("_document")
    is_single_value = _sentinels_match(
        document["box[0].type"].text(), document["box[2].type"].text()
    )
    has_invalid_field = (
        _field("type").isNull()
        | F.col("_created_at").isNull()
        | F.col("_repo_id").isNull()
        | _field("repo.name").isNull()
        | (F.col("_actor_id").isNull() & _field("actor.id").isNotNull())
    )
    return (
        F.when(F.col("line").isNull(), F.lit(None))
        .when(needs_type_check & ~is_single_value, NOT_JSON)
        .when(has_invalid_field, INVALID_ENVELOPE)
        .when(
            needs_type_check & ~_has_allowed_types(document["box[1]"]), INVALID_ENVELOPE
        )
    )


def _payload() -> Column:
    """Extract the payload JSON, preserving float literals exactly as written.

    Spark round-trips floats through a double, which can change them. Lines that contain floats are
    parsed again with each float quoted between sentinels, which are then stripped from the result.
    """
    line = F.col("line")
    start_sentinel = _build_sentinel('"<', "<")
    end_sentinel = _build_sentinel(">", '>"')
    replacement = F.concat(F.lit("$1"), start_sentinel, F.lit("$2"), end_sentinel)
    escaped_line = F.regexp_replace(
        line, F.lit(rf"\G({_UP_TO_FLOAT_PATTERN})({_FLOAT_PATTERN})"), replacement
    )
    escaped_payload = F.from_json(escaped_line, "payload string", STRICT_JSON_OPTIONS)[
        "payload"
    ]
    restored_payload = F.replace(
        F.replace(escaped_payload, start_sentinel), end_sentinel
    )
    has_float = line.rlike(rf"[:,\[]\s*+{_FLOAT_PATTERN}\s*+[,\]}}]")
    return F.when(has_float, restored_payload).otherwise(_field("payload"))


@cache
def _extract_event_fields() -> list[Column]:
    is_valid = F.col("line").isNotNull() & F.col("reject_reason").isNull()
    values = {
        "event_id": _field("id").try_cast("string"),
        "event_type": _field("type"),
        "created_at": F.col("_created_at"),
        "actor_login": F.coalesce(_field("actor.login"), F.lit("")),
        "actor_id": F.col("_actor_id"),
        "repo_id": F.col("_repo_id"),
        "repo_name": _field("repo.name"),
        "raw_payload": F.coalesce(_payload(), F.lit("{}")),
    }
    return [F.when(is_valid, values[name]).alias(name) for name in EVENT_FIELDS]
