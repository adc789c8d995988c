"""Top-N selection and ranking, per group and globally.

Spark turns a filter on ``row_number`` into a limit that every task applies before the shuffle,
so each map task sends at most ``n`` rows per group, however large the group is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.store.scratch import materialize


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in the bigint column ``rank_col``."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    top_rows = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def first_per_key(
    df: DataFrame, key_cols: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``.

    ``dropDuplicates`` would keep an arbitrary row.
    """
    return top_per_group(df, key_cols, order_by, 1, "_place").drop("_place")


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the global top ``n`` rows, ranked from 1.

    The limit is applied first, so the unpartitioned window processes at most ``n`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number.cast("bigint"))
    )


def rank_all(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Assign every row a global rank, starting at 1.

    Rows are numbered within each range partition, then offset by the row count of the preceding
    partitions.
    """
    repartitioned = df.repartitionByRange(*order_by)
    # Range bounds are sampled, so materialize to give both consumers below the same partitioning.
    with_partition_id = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        with_partition_id.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_earlier"))
    )
    global_rank = F.col("_earlier") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    with_offsets = with_partition_id.join(F.broadcast(offsets), "_range")
    return with_offsets.withColumn(rank_col, global_rank).drop("_range", "_earlier")
