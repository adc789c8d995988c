"""Ready-to-run queries and jobs that take a SparkSession and a location and return a DataFrame.

The location is a store or a directory of ``NAME.parquet`` tables, and is never modified. A plan
that writes uses a shallow copy in scratch space, which shares the original's files, and returns the
result read back from it. To persist changes to a store, call the plan's underlying function or use
the CLI.
"""
