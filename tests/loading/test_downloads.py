"""Tests for downloads, using local files and a mocked ``urlopen`` with fake responses."""

from contextlib import nullcontext
from http.client import IncompleteRead
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from forgelens.sources import http_get
from forgelens.sources.downloads import download
from forgelens.tables import FILE_FETCHES
from tests.support.frames import assert_rows, make_df


def make_http_error(status):
    return HTTPError("https://files.example", status, "", {}, None)


def mock_response(read_result):
    return nullcontext(
        Mock(headers={"Content-Length": "5"}, read=Mock(side_effect=[read_result]))
    )


@pytest.mark.parametrize(
    "answers, expected",
    [
        (
            [make_http_error(503), TimeoutError(), mock_response(b"whole")],
            (200, 5, b"whole"),
        ),
        (
            [make_http_error(503), make_http_error(503), ConnectionResetError()],
            (503, None, None),
        ),
        ([make_http_error(404)], (404, None, None)),
        ([mock_response(IncompleteRead(b"who"))], (200, 5, b"who")),
    ],
    ids=["outage that ends", "outage that lasts", "not ready", "cut"],
)
def test_retries_only_server_and_connection_errors(monkeypatch, answers, expected):
    monkeypatch.setattr(http_get, "urlopen", Mock(side_effect=answers))
    assert http_get.get("https://files.example", timeout=1, pauses=[0, 0]) == expected
    assert http_get.urlopen.call_count == len(answers)


def test_downloads_each_feed_from_its_own_url(spark, tmp_path):
    filename = "2024-01-15-3.json.gz"
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / filename).write_bytes(b"body")
    requests_df = make_df(
        spark, "feed_id bigint, filename string", [(7, filename), (8, filename)]
    )
    fetches_df = download(
        requests_df, f"{tmp_path.as_uri()}/{{feed_id}}/", connections=2, pauses=[]
    )
    assert fetches_df.schema == FILE_FETCHES.schema.toNullable()
    expected = [(7, 200, 4, b"body"), (8, 503, None, None)]
    assert_rows(
        fetches_df, expected, "feed_id", "http_status", "content_length", "body"
    )
