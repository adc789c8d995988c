"""Type-safe accessors for JSON with an untrusted schema.

Spark's built-in casts are lenient: they coerce ``1.5`` to the integer 1 and ``7`` to the string
"7". These accessors check the JSON type first and return null instead of coercing or raising.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.evaluation import evaluate_once
from forgelens.session import overridden

# Falsy JSON values, as serialized by Spark.
_FALSY_LITERALS = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Make ``from_json`` accept only standard JSON and put corrupt records in ``unreadable``.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# JSON text up to this size cannot exceed the variant size limits.
_SAFE_VARIANT_BYTES = 16 << 20


def with_json(df: DataFrame, name: str, text: Column | str) -> DataFrame:
    """Add a column with ``text`` parsed as a variant, or null if it is not valid JSON.

    If an object has duplicate keys, the last value is kept.
    """
    text = F.col(text) if isinstance(text, str) else text
    # ``try_parse_json`` accepts duplicate keys only if the session allows them at execution time.
    # ``from_json`` captures the setting when it is built, but must not be given malformed JSON.
    is_object = (
        text.rlike(r"\A\s*\{")
        & (F.octet_length(text) <= _SAFE_VARIANT_BYTES)
        & F.from_json(text, "any string, unreadable string", STRICT_JSON_OPTIONS)[
            "unreadable"
        ].isNull()
    )
    with overridden(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        parsed = F.coalesce(
            F.try_parse_json(text), F.when(is_object, F.from_json(text, "variant"))
        )
        return evaluate_once(df, **{name: parsed})


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a decimal integer string, returning null for any other text or on overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def may_not_be_string(text: Column) -> Column:
    """Check whether a value read as a string could be a JSON number, boolean, array or object."""
    looks_numeric = (text >= "-") & (text < ":")
    return (
        looks_numeric
        | text.startswith("[")
        | text.startswith("{")
        | text.isin("true", "false")
    )


class Json:
    """A path into a parsed JSON document, such as ``Json("payload")["issue.user.login"]``.

    The ``is_`` predicates never return null. The other accessors return null if the value is
    missing or has the wrong type.
    """

    def __init__(self, document: Column | str, path: str = "$") -> None:
        self._document = F.col(document) if isinstance(document, str) else document
        self._path = path

    def __getitem__(self, subpath: str) -> Json:
        return Json(self._document, f"{self._path}.{subpath}")

    def read(self, data_type: str) -> Column:
        """Extract the value with Spark's built-in cast, which can read a whole struct at once."""
        return F.try_variant_get(self._document, self._path, data_type)

    def _has_type(self, spark_type: str) -> Column:
        return F.schema_of_variant(self.read("variant")).eqNullSafe(spark_type)

    def is_absent(self) -> Column:
        return self.read("variant").isNull()

    def is_null(self) -> Column:
        """Check whether the key is present with an explicit JSON null."""
        return F.is_variant_null(self.read("variant"))

    def is_string(self) -> Column:
        return self._has_type("STRING")

    def is_object(self) -> Column:
        return self.read("struct<>").isNotNull()

    def is_array(self) -> Column:
        return self.read("array<struct<>>").isNotNull()

    def is_truthy(self) -> Column:
        """Return false for a missing value, null, false, zero or an empty string, array or object."""
        return ~F.coalesce(F.to_json(self.read("variant")), F.lit("null")).isin(
            *_FALSY_LITERALS
        )

    def kind(self) -> Column:
        """Return the JSON type: object, array, string, boolean, null or number."""
        return (
            F.when(self.is_object(), "object")
            .when(self.is_array(), "array")
            .when(self.is_string(), "string")
            .when(self._has_type("BOOLEAN"), "boolean")
            .when(self.is_null(), "null")
            .when(~self.is_absent(), "number")
        )

    def string(self) -> Column:
        return F.when(self.is_string(), self.text())

    def text(self) -> Column:
        """Return a string unchanged, or any other non-null value serialized as JSON."""
        return self.read("string")

    def boolean(self) -> Column:
        return F.when(self._has_type("BOOLEAN"), self.read("boolean"))

    def integer(self, data_type: str = "bigint") -> Column:
        """Return the value if it is a JSON number written without a fraction or an exponent."""
        return F.when(self._has_type("BIGINT"), self.read("bigint").try_cast(data_type))

    def identifier(self, data_type: str = "bigint") -> Column:
        """Return an integer encoded as either a JSON number or a string of digits."""
        return F.coalesce(
            self.integer(data_type), parse_integer(self.string(), data_type)
        )

    def elements(self) -> Column:
        """Return a JSON array as an array of variants."""
        return self.read("array<variant>")

    def fields(self) -> Column:
        """Return a JSON object as a map from key to variant."""
        return self.read("map<string,variant>")
