"""Helpers for converting small tables between Python and Spark. All timestamps are UTC."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a table definition or DDL string."""
    struct = StructType.fromDDL(getattr(schema, "ddl", schema)).toNullable()
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(directory: Path, table, rows) -> None:
    """Write a table to Parquet without ``commit_pos``, as an external source would supply it."""
    columns = [name for name in table.columns if name != "commit_pos"]
    pq.write_table(
        make_arrow_table(table, rows).select(columns),
        directory / f"{table.name}.parquet",
    )


def load_table(directory, table) -> list[dict]:
    return pq.read_table(Path(directory) / f"{table.name}.parquet").to_pylist()


def collect_dicts(result) -> list[dict]:
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def collect_tuples(result, *columns) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list of dicts as tuples, preserving order."""
    rows = result if isinstance(result, list) else collect_dicts(result)
    return [tuple(_to_comparable(row[name]) for name in columns or row) for row in rows]


def collect_multiset(result, *columns) -> Counter:
    return Counter(collect_tuples(result, *columns))


def assert_rows(result, expected, *columns) -> None:
    """Assert that the result contains exactly the expected tuples, ignoring order."""
    expected_counts = Counter(tuple(map(_to_comparable, row)) for row in expected)
    actual_counts = collect_multiset(result, *columns)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        actual_counts == expected_counts
    ), f"extra: {extra[:5]}, missing: {missing[:5]}"


def get_physical_plan(df) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df) -> int:
    """Execute ``df`` and count the rows its file scans output. Requires AQE to be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
