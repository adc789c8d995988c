"""Forward as-of join: match each key and timestamp to the first follow-up at or after it.

An interval join would pair every timestamp of a key with every follow-up, and a window partitioned
by key would sort a hot key in one task. Instead, time is split into buckets that are searched
independently. Only one summary row per bucket passes through the cross-bucket window.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.utc import to_micros, micros_between, period_number
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_key

TIME_BUCKET_SIZE = timedelta(minutes=10)


def find_next_follow_up(
    moments: DataFrame,
    follow_ups: DataFrame,
    key: Sequence[str],
    time_col: str,
    follow_up_time_col: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Return each key and timestamp in ``moments`` with its first follow-up's columns, or nulls.

    Both inputs must be unique by key and timestamp; use ``asof_join`` if they may have duplicates.
    The ``tolerance`` bound is inclusive.
    """
    value_columns = [
        name for name in follow_ups.columns if name not in (*key, follow_up_time_col)
    ]
    candidates = follow_ups.select(
        *key,
        F.col(follow_up_time_col).alias(time_col),
        F.struct(follow_up_time_col, *value_columns).alias("_next")
    )
    timeline = (
        moments.select(*key, time_col)
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("_slice", period_number(time_col, TIME_BUCKET_SIZE))
        # Both branches below read all columns of this shuffle, so the inputs are computed once.
        .repartition(*key, "_slice")
    )
    is_left_row = F.col("_next").isNull()

    buckets_desc = Window.partitionBy(*key).orderBy(F.desc("_slice"))
    later_buckets = buckets_desc.rowsBetween(Window.unboundedPreceding, -1)
    first_after_bucket = (
        timeline.groupBy(*key, "_slice")
        .agg(
            F.min("_next").alias("_first"),
            F.min(F.when(is_left_row, F.col(time_col))).alias("_moment"),
        )
        .withColumn("_next", F.min("_first").over(later_buckets))
        .dropna(subset=["_moment", "_next"])
        .select(
            *key, F.col("_next")[follow_up_time_col].alias(time_col), "_next", "_slice"
        )
    )

    # The default range frame includes follow-ups with the same timestamp.
    match = F.min("_next").over(
        Window.partitionBy(*key, "_slice").orderBy(F.desc(time_col))
    )
    matched = (
        timeline.unionByName(first_after_bucket)
        .withColumn("_match", match)
        .filter(is_left_row)
    )
    if tolerance is not None:
        within_tolerance = micros_between(
            time_col, F.col("_match")[follow_up_time_col]
        ) <= to_micros(tolerance)
        matched = matched.withColumn(
            "_match", F.when(within_tolerance, F.col("_match"))
        )
    return matched.select(*key, time_col, "_match.*")


def asof_join(
    df: DataFrame,
    follow_ups: DataFrame,
    key: Sequence[str],
    time_col: str,
    follow_up_time_col: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Left join each row to its first follow-up at or after the row's timestamp.

    Ties between follow-ups are broken by the remaining columns, in column order. The search runs
    over distinct timestamps, so many rows with the same timestamp do not cause skew.
    """
    order_columns = [name for name in follow_ups.columns if name not in key]
    unique_follow_ups = first_per_key(
        follow_ups, [*key, follow_up_time_col], order_columns
    )
    moments = df.select(*key, time_col).distinct()
    matches = find_next_follow_up(
        moments, unique_follow_ups, key, time_col, follow_up_time_col, tolerance
    )
    return lookup_join(
        df,
        matches.filter(F.col(follow_up_time_col).isNotNull()),
        [*key, time_col],
        "left",
    )
