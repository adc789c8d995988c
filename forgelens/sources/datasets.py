"""Open tables from a versioned store or a plain folder of ``NAME.parquet`` files."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.store.snapshot import TableMetadata, Part, Snapshot
from forgelens.store.versions import Store
from forgelens.tables import (
    ACTIVITY_TABLES,
    INGESTION_TABLES,
    LOADER_TABLES,
    SCREENING_TABLES,
    Table,
)


def open_tables(spark: SparkSession, location: str, *tables: Table) -> Snapshot:
    """Return the location's current snapshot. In a plain folder, ``tables`` limits the lookup."""
    store = Store(spark, location)
    if (snapshot := store.snapshot()).version:
        return snapshot
    metadata_by_table = {}
    for table in tables or (
        *INGESTION_TABLES,
        *ACTIVITY_TABLES,
        *LOADER_TABLES,
        *SCREENING_TABLES,
    ):
        if store.folder.has(filename := f"{table.name}.parquet"):
            metadata_by_table[table.name] = TableMetadata.of(
                table, Part(store.folder.url_of(filename))
            )
    return Snapshot(spark, tables=metadata_by_table)


def open_required_tables(
    spark: SparkSession, location: str, *tables: Table
) -> Snapshot:
    """Like ``open_tables``, but raise on a missing table instead of treating it as empty."""
    snapshot = open_tables(spark, location, *tables)
    if missing := [table.name for table in tables if table.name not in snapshot.tables]:
        raise FileNotFoundError(f"{location} has no table {', '.join(missing)}")
    return snapshot


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read the tables from a single consistent snapshot, raising if any is missing."""
    snapshot = open_required_tables(spark, location, *tables)
    return [snapshot.read(table) for table in tables]


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a single table, raising if it is missing."""
    return read_tables(spark, location, table)[0]


def create_working_copy(spark: SparkSession, location: str, *tables: Table) -> Store:
    """Create a scratch store from the location's tables, leaving the originals unmodified."""
    return Store.copy_of(open_tables(spark, location, *tables))
