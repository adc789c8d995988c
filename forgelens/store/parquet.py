"""Helpers for writing Parquet with observed metrics and reading it back."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class WriteResult:
    """The rows read back from ``path``, with their row count and observed metrics."""

    path: str
    rows: DataFrame
    count: int
    metrics: Mapping[str, Any]


@dataclass(frozen=True)
class WriteLayout:
    """The partition columns and the sort order within each file."""

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


DEFAULT_LAYOUT = WriteLayout()


def write_measured(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    layout: WriteLayout = DEFAULT_LAYOUT,
) -> WriteResult:
    """Write Parquet to ``path``, which must not exist, computing ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_rows"), *aggregates)
    if layout.sort_by:
        observed_df = observed_df.sortWithinPartitions(
            *layout.partition_by, *layout.sort_by
        )
    writer = observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(layout.partition_by) or None)
    metric_values = dict(observation.get)
    count = metric_values.pop("_rows")
    written_df = read_parquet_paths(
        rows.sparkSession, rows.schema, [path] if count else []
    )
    return WriteResult(path, written_df, count, metric_values)


def read_parquet_paths(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet with an explicit schema. Columns missing from a file are read as null.

    If ``paths`` is empty, return an empty relation whose joins Catalyst can optimize away.
    """
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    null_row = F.lit(None).cast(schema.toNullable()).alias("row")
    return spark.range(0).select(null_row).select("row.*").limit(0)
