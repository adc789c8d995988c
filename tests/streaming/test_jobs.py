"""Tests for streaming jobs with out-of-order batches and failures."""

import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from forgelens.ingest.loader import ingest_archive
from forgelens.sources.datasets import read_table
from forgelens.store.scratch import save
from forgelens.streaming import collaborators
from forgelens.streaming.jobs import StreamJob
from forgelens.tables import (
    ACTIVITY_TABLES,
    CONTRIBUTIONS,
    EVENTS,
    FEED_LINES,
    FILE_FETCHES,
    FUNNEL,
    RAW_EVENTS,
)
from forgelens.vocabulary import FORK, STAR
from tests.support.builders import (
    at,
    make_contribution,
    make_envelope,
    gzip_lines,
    make_raw_event,
    make_funnel_event,
)
from tests.support.frames import make_arrow_table, collect_multiset, make_df


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes rows to a new Parquet file in the source directory.

    The function returns a stream over that directory that reads one file per micro-batch.
    """

    def write_batch(table, *rows):
        file_number = len(list(tmp_path.iterdir())) + 1
        path = tmp_path / f"{file_number}.parquet"
        pq.write_table(make_arrow_table(table, rows), path)
        os.utime(path, (file_number, file_number))
        return spark.readStream.load(
            str(tmp_path), "parquet", table.schema, maxFilesPerTrigger=1
        )

    return write_batch


def with_failure_after_apply(job: StreamJob) -> StreamJob:
    def apply_then_fail(change, batch):
        job.apply(change, batch)
        raise OSError("lost contact")

    return replace(job, apply=apply_then_fail)


def test_new_edge_recounts_only_affected_collaborators(spark):
    background_edges = [
        make_contribution(f"fan-{n}", repo) for n in range(300) for repo in (0, 1)
    ]
    team_edges = [
        make_contribution(login, repo)
        for login in ("ida", "joe")
        for repo in (0, 1, 2, 3)
    ]
    edges_df = make_df(
        spark,
        CONTRIBUTIONS,
        [
            *background_edges,
            *team_edges,
            make_contribution("kim", 2),
            make_contribution("joe", 9),
        ],
    )

    def count_affected_edges(*new_edges):
        new_edges_df = save(make_df(spark, CONTRIBUTIONS, new_edges))
        return collect_multiset(
            collaborators.find_edges_to_recount(edges_df, new_edges_df, 3),
            "actor_login",
        )

    assert count_affected_edges(make_contribution("ida", 3)) == {
        ("ida",): 4,
        ("joe",): 4,
    }
    assert count_affected_edges(make_contribution("ida", 0)) == {
        ("ida",): 4,
        ("joe",): 4,
        ("kim",): 1,
    }
