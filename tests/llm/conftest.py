import pyarrow.parquet as pq
import pytest
from hypothesis import settings

# Disable Hypothesis deadlines: Spark's load on the machine makes per-example timings unreliable.
settings.register_profile("untimed", deadline=None, database=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in sample_rows]


@pytest.fixture(scope="session")
def sample_quality(sample) -> dict[int, int]:
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )
