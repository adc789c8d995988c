"""Column expressions and DataFrame transformations shared by the operators."""

from collections.abc import Callable, Iterable, Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.store.scratch import MaterializedResult, save

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Outputs = Callable[[Column], Mapping[str, Column]]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def id_nulls_last() -> Column:
    """Return ``doc_id`` with nulls replaced by the maximum bigint, so that they sort last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` reads it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def fields(*names: str) -> Outputs:
    return lambda struct_col: {name: struct_col[name] for name in names}


def unused_column_name(existing_columns: Iterable[str]) -> str:
    """Return a column name that does not collide with ``existing_columns``, ignoring case."""
    lowercase_names = {column.lower() for column in existing_columns}
    name = "_work"
    while name in lowercase_names:
        name += "_"
    return name


def extend(df: DataFrame, expression: Column, outputs: Outputs) -> DataFrame:
    """Add or replace the columns that ``outputs`` derives from ``expression``, keeping all others."""
    temp_col = unused_column_name(df.columns)
    # Catalyst inlines a projection into every downstream filter on it, but never inlines a generator.
    computed_df = df.withColumn(temp_col, F.explode(F.array(expression)))
    return computed_df.withColumns(dict(outputs(F.col(temp_col)))).drop(temp_col)


def extend_by_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, outputs: Outputs
) -> DataFrame:
    """Like ``extend``, but from a left join of ``join_key`` to the first column of ``lookup_df``.

    The join is null-safe, and AQE can split a skewed key, as in ``operators.joins.lookup_join``.
    """
    temp_col = unused_column_name(df.columns)
    struct_df = lookup_df.select(F.struct("*").alias(temp_col))
    joined_df = df.join(
        struct_df, join_key.eqNullSafe(F.col(temp_col)[lookup_df.columns[0]]), "left"
    )
    return joined_df.withColumns(dict(outputs(F.col(temp_col)))).drop(temp_col)


def compute_num_groups(total: float | None, per_group: int) -> int:
    return max(1, ceil((total or 0) / per_group))


def hash_bucket(num_buckets: int | Column, *key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a deterministic bucket ID in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))


def save_and_release_shuffles(
    df: DataFrame, /, **metrics: Column
) -> MaterializedResult:
    """Materialise ``df`` and immediately delete its upstream shuffle files.

    Spark otherwise keeps them until the next garbage collection, so disk usage accumulates
    across the phases of a job.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return save(df, **metrics)
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
