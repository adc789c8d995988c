"""Skew-resistant detection of runs of consecutive equal values per key (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.operators.joins import lookup_join
from forgelens.store.scratch import materialize


def find_value_runs(
    df: DataFrame, key_col: str, time_col: str, tie_break_col: str, value_col: str
) -> DataFrame:
    """Return one row per key and maximal run of consecutive rows with the same non-null value.

    Each run has a ``run_no`` from 1, its earliest time as ``started_at``, and its ``row_count``.

    Rows are range-partitioned, so a hot key is spread over many tasks. Runs are found within each
    partition, then renumbered and merged using one summary row per key and partition.
    """
    repartitioned = df.repartitionByRange(key_col, time_col, tie_break_col)
    partition_window = Window.partitionBy(key_col, "_range").orderBy(
        time_col, tie_break_col
    )
    is_run_start = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(partition_window))
    # Range bounds are sampled, so materialize to give both consumers below the same partitioning.
    partial_runs = materialize(
        repartitioned.select(
            key_col,
            time_col,
            tie_break_col,
            value_col,
            F.spark_partition_id().alias("_range"),
        )
        .withColumn("_starts", is_run_start.cast("bigint"))
        .withColumn("_piece", F.sum("_starts").over(partition_window))
        .groupBy(key_col, "_range", "_piece", value_col)
        .agg(F.min(time_col).alias("started_at"), F.count("*").alias("row_count"))
    )

    key_window = Window.partitionBy(key_col).orderBy("_range")
    continues_previous_run = F.col("_first").eqNullSafe(F.lag("_last").over(key_window))
    offsets = (
        partial_runs.groupBy(key_col, "_range")
        .agg(
            F.max("_piece").alias("_pieces"),
            F.min_by(value_col, "_piece").alias("_first"),
            F.max_by(value_col, "_piece").alias("_last"),
        )
        .withColumn(
            "_new_runs", F.col("_pieces") - continues_previous_run.cast("bigint")
        )
        .withColumn("_offset", F.sum("_new_runs").over(key_window) - F.col("_pieces"))
        .select(key_col, "_range", "_offset")
    )
    return (
        lookup_join(partial_runs, offsets, [key_col, "_range"])
        .groupBy(
            key_col, (F.col("_offset") + F.col("_piece")).alias("run_no"), value_col
        )
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("row_count").alias("row_count"),
        )
    )
