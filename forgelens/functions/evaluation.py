"""Avoid repeated evaluation of expensive Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how often they are referenced.

    With ``withColumns``, Catalyst inlines a column's expression into every filter that references
    it, so a line would be parsed once per predicate. A generator acts as an optimization barrier.

    The expressions should not extract fields from a struct column: Spark 4.1 can fail to resolve
    those references between two generators.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
