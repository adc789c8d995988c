"""Partition layout for compacted events: ``run=.../activity_day=.../type_folder=...``.

Event types are external input, so they may be empty, very long, or differ only in case, which
makes them unsafe as directory names. Alphabetic types of up to 64 characters are used verbatim,
with a checksum suffix to avoid case-insensitive collisions. All others share one partition.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.functions.utc import utc_day

RUN_PREFIX = "run="
DAY_PREFIX = "activity_day="

_OTHER_TYPE_PARTITION = "other"
_PARTITION_SCHEMA = "run string, activity_day string, type_folder string"


def build_partition_columns() -> dict[str, Column]:
    event_type = F.col("event_type")
    encoded_type = F.concat(
        event_type, F.lit("_"), F.hex(F.crc32(event_type.cast("binary")))
    )
    return {
        "activity_day": utc_day("created_at").cast("string"),
        "type_folder": F.when(
            event_type.rlike(r"\A[A-Za-z]{1,64}\z"), encoded_type
        ).otherwise(_OTHER_TYPE_PARTITION),
    }


def parse_partition_day(path: str) -> str:
    return path.rpartition(DAY_PREFIX)[2]


def read_day_partitions(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> Iterator[DataFrame]:
    """Yield DataFrames whose union contains the events in the given day partitions.

    Where possible, ``event_type`` is derived from the partition value, so any downstream filter
    on it benefits from partition pruning.
    """
    paths_by_base = defaultdict(list)
    for path in paths:
        paths_by_base[path.rsplit("/", 2)[0]].append(path)
    partitioned_schema = StructType([*schema, *StructType.fromDDL(_PARTITION_SCHEMA)])
    for base_path, day_paths in paths_by_base.items():
        events = (
            spark.read.schema(partitioned_schema)
            .option("basePath", base_path)
            .parquet(*day_paths)
        )
        is_other = F.col("type_folder") == _OTHER_TYPE_PARTITION
        with_derived_type = events.withColumn(
            "event_type", F.substring_index("type_folder", "_", 1)
        )
        yield with_derived_type.filter(~is_other).select(schema.fieldNames())
        yield events.filter(is_other).select(schema.fieldNames())
