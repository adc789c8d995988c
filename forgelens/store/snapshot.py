"""Immutable snapshots of a set of tables, recording each table's schema and Parquet paths."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.store.day_folders import read_day_partitions
from forgelens.store.parquet import read_parquet_paths
from forgelens.tables import Table

# Metadata columns of upserted tables: the store version that wrote the row, and a delete marker.
REVISION_COLUMN = "_revision"
TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Part:
    """An immutable Parquet file or directory. A partitioned part holds one day of events."""

    path: str
    partitioned: bool = False


@dataclass(frozen=True)
class TableMetadata:
    """The metadata needed to read a table, including columns added by schema evolution."""

    schema: StructType
    key: tuple[str, ...]
    upserted: bool
    parts: tuple[Part, ...]

    @classmethod
    def of(cls, table: Table, *parts: Part) -> TableMetadata:
        return cls(table.schema, table.key, table.upserted, parts)


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of the tables at one version, isolated from later commits."""

    spark: SparkSession
    version: int = 0
    tables: Mapping[str, TableMetadata] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    def table(self, name: str) -> Table:
        """Build the definition of a table known only by name, such as a published report."""
        metadata = self.tables[name]
        return Table(name, metadata.schema.toDDL(), metadata.key, metadata.upserted)

    def contents(self, table: Table | str) -> TableMetadata:
        if isinstance(table, str):
            return self.tables[table]
        return self.tables.get(table.name) or TableMetadata.of(table)

    def read(
        self,
        table: Table | str,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read a table by name or definition. A missing table given by definition reads as empty.

        ``prefilter`` is applied at scan time, before an upserted table is shuffled to find each
        key's latest revision. If it keeps a row, it must keep all later revisions of that key.
        """
        metadata = self.contents(table)
        unpartitioned_paths = [
            part.path for part in metadata.parts if not part.partitioned
        ]
        df = read_parquet_paths(self.spark, metadata.schema, unpartitioned_paths)
        if day_paths := [part.path for part in metadata.parts if part.partitioned]:
            df = reduce(
                DataFrame.unionByName,
                read_day_partitions(self.spark, metadata.schema, day_paths),
                df,
            )
        if prefilter:
            df = prefilter(df)
        if not metadata.upserted:
            return df
        if len(metadata.parts) > 1:
            tombstone = (
                F.col(TOMBSTONE_COLUMN)
                if TOMBSTONE_COLUMN in metadata.schema.names
                else F.lit(None)
            )
            key_window = Window.partitionBy(*metadata.key)
            latest_first = key_window.orderBy(
                F.desc(REVISION_COLUMN), tombstone.isNotNull()
            )
            df = df.withColumn("_age", F.rank().over(latest_first))
            df = df.filter((F.col("_age") == 1) & tombstone.isNull())
        return df.drop("_age", REVISION_COLUMN, TOMBSTONE_COLUMN)

    def only(self, table: Table, predicate: Callable[[Part], bool]) -> Snapshot:
        """Return a copy of this snapshot with the table's parts filtered by ``predicate``."""
        metadata = self.contents(table)
        filtered_metadata = replace(
            metadata, parts=tuple(filter(predicate, metadata.parts))
        )
        return replace(self, tables={**self.tables, table.name: filtered_metadata})

    def added_since(self, previous: Snapshot, table: Table) -> DataFrame:
        """Return the rows written to the table since the ``previous`` snapshot."""
        previous_parts = set(previous.contents(table).parts)
        return self.only(table, lambda part: part not in previous_parts).read(table)
