import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forgelens.cli import main
from forgelens.plans.catalog import PLANS
from tests.support.builders import make_envelope, gzip_lines, make_pull_request_payload
from tests.support.frames import collect_tuples


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def make_merged_pr_archive(hour: int) -> bytes:
    payload = make_pull_request_payload()
    return gzip_lines(
        *(make_envelope(f"{hour}-{n}", "PullRequestEvent", payload) for n in range(2))
    )


def test_end_to_end_from_input_files_to_query_output(run, tmp_path):
    input_dir = tmp_path / "files"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    source_args = ("--files", input_dir, "--window", "2025-03-01/2025-03-01T04:00")
    # Synthetic bad inputs: the second file is truncated and the third has no hour in its filename.
    (input_dir / "2025-03-01-0.json.gz").write_bytes(make_merged_pr_archive(0))
    (input_dir / "2025-03-01-1.json.gz").write_bytes(make_merged_pr_archive(1)[:20])
    (input_dir / "notes.json.gz").write_bytes(make_merged_pr_archive(9))
    stream_report = json.loads(
        run("stream", store_dir, *source_args, "--files-per-batch", 1)
    )
    assert (
        stream_report["files"] == {"done": 1, "truncated": 1}
        and stream_report["version"] == 2
    )

    (input_dir / "2025-03-01-1.json.gz").write_bytes(make_merged_pr_archive(1))
    assert (
        json.loads(run("stream", store_dir, *source_args))["totals"]["total_files"] == 3
    )
    assert "truncated" not in run("backfill", store_dir, *source_args)
    assert "push_commits" not in run("repair", store_dir)
    run("compact", store_dir)
    status = json.loads(run("status", store_dir))
    assert status["rows"]["stored_events"] == 4
    assert status["marks"]["newest"] == "2025-03-01 01:00:00+00:00"

    run(
        "run",
        "top_languages",
        store_dir,
        "--min-merges",
        4,
        "--output",
        tmp_path / "answer",
    )
    assert collect_tuples(pq.read_table(tmp_path / "answer")) == [("bo", "Go", 4)]


def test_only_pending_hours_are_downloaded(run, tmp_path):
    store_dir = tmp_path / "store"
    source_args = ("--url", tmp_path.as_uri(), "--window")
    for hour in (0, 1):
        (tmp_path / f"2020-03-01-{hour}.json.gz").write_bytes(
            make_merged_pr_archive(hour)
        )
        report = json.loads(
            run(
                "ingest",
                store_dir,
                *source_args,
                f"2020-03-01/2020-03-01T0{hour + 1}:00",
            )
        )
        assert (
            report["counters"]["deliveries"],
            report["inserted"]["stored_events"],
        ) == (1, 2)


def test_imported_tables_can_be_compacted_published_and_queried(
    run, tmp_path, test_data
):
    row_counts = json.loads(run("adopt", tmp_path, test_data / "sf0.001"))["rows"]
    assert (
        json.loads(run("compact", tmp_path, "--tables", *row_counts))["rows"]
        == row_counts
    )
    run("publish", tmp_path)
    assert "| 10|" in run(
        "sql", tmp_path, "SELECT count(*) AS n FROM collaborator_pairs"
    )


def test_invalid_store_path_exits_with_error(run, tmp_path):
    for command in (["status"], ["run", "top_languages"], ["run", "reflag_bots"]):
        with pytest.raises(SystemExit, match="1"):
            run(*command, tmp_path)


def test_every_plan_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert re.findall(r"^### `(\w+)`", text, re.MULTILINE) == list(PLANS)
