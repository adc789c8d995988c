"""Join helpers for skewed keys and large history tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit key hashes to broadcast when prefiltering a large table.
MAX_BROADCAST_HASHES = 2_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with one or a few rows per key.

    ``how`` is inner, left, left_semi or left_anti. The join is null-safe.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A plain join to an aggregate on
    the same key does not qualify and sends the whole hot key to one task. A null-safe join has its
    own shuffle keys, so it always qualifies. A lookup table that proves small is still broadcast.
    """
    aliases = {
        name: f"_key_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the input, so neither side is broadcast.

    Spark broadcasts any table that is small when compressed, which may be a million rows, and
    collects it on the driver again for every query. Across loop iterations or micro-batches, that
    adds up to many times the input size. A sort-merge join stays on the executors and can spill.
    """
    return df.hint("merge")


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Return a superset of the ``history`` rows whose key is in ``batch``, without a shuffle.

    For a small batch, the key hashes are broadcast, so that a subsequent join shuffles only the
    matching history. For a larger batch, ``history`` is returned unfiltered.
    """
    if batch_row_count > MAX_BROADCAST_HASHES:
        return history
    key_hashes = F.broadcast(batch.select(F.xxhash64(*key).alias("_key_hash")))
    return history.join(key_hashes, F.xxhash64(*key) == F.col("_key_hash"), "left_semi")
