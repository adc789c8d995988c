from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark import inheritable_thread_target

from forgelens.plans.catalog import PLANS
from forgelens.tables import (
    ACTIVITY_TABLES,
    INGESTION_TABLES,
    MANIFEST,
    SCREENING_TABLES,
)
from tests.support.awkward import write_edge_case_tables
from tests.support.frames import write_table

INPUT_TABLES = (*INGESTION_TABLES, *ACTIVITY_TABLES, MANIFEST, *SCREENING_TABLES)


@pytest.fixture(scope="package", params=["sample", "awkward", "empty"])
def location(request, spark, test_data, tmp_path_factory):
    if request.param == "sample":
        return test_data / "sf0.01"
    data_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        write_edge_case_tables(data_dir)
    else:
        for table in INPUT_TABLES:
            write_table(data_dir, table, [])
    return data_dir


@pytest.fixture(scope="package")
def result_of(spark, location):
    """Yield a function that returns a plan's result for the dataset as an Arrow table.

    On tables this small, one plan leaves most cores idle, so the other plans are precomputed
    in a thread pool.
    """

    def run_plan(name):
        return PLANS[name](spark, str(location)).toArrow()

    pool = ThreadPoolExecutor(5)
    futures = {
        name: pool.submit(inheritable_thread_target(spark)(run_plan), name)
        for name in PLANS
    }
    yield lambda name: (
        run_plan(name) if futures[name].cancel() else futures[name].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def database(location):
    """Yield a DuckDB connection with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = location / f"{table.name}.parquet"
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{path}'")
        yield connection
