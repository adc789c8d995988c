"""Tests for the cost of streaming from a directory with a backlog of files."""

import pytest
from pyspark.sql import functions as F

from forgelens.sources import hour_files
from forgelens.tables import EVENTS, MANIFEST
from tests.support.builders import make_envelope, gzip_lines
from tests.support.frames import assert_rows


def write_hour_file(base_dir, feed_id, hour, body):
    (base_dir / f"feed-{feed_id}").mkdir(exist_ok=True)
    (base_dir / f"feed-{feed_id}" / f"2024-01-15-{hour}.json.gz").write_bytes(body)


@pytest.mark.parametrize("sizes", [(0, 5, 2 << 20), (0,), ()])
def test_reads_full_body_for_any_file_size(spark, tmp_path, sizes):
    for feed_id, size in enumerate(sizes):
        write_hour_file(tmp_path, feed_id, 0, bytes(size))
    files_df = hour_files.with_bodies(hour_files.list_hour_files(spark, str(tmp_path)))
    assert_rows(files_df.select("feed_id", F.octet_length("body")), enumerate(sizes))
