"""Requesting files inside tasks. Like ``gzip_text``, this module is sent to executors by value."""

import time
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException, IncompleteRead
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa

HttpResult = tuple[int, int | None, bytes | None]

_RESPONSE_FIELDS = (
    pa.field("fetched_at", pa.timestamp("us", "UTC")),
    pa.field("http_status", pa.int32()),
    pa.field("content_length", pa.int64()),
    pa.field("body", pa.binary()),
)


def _get_once(url: str, timeout: float) -> HttpResult:
    try:
        with urlopen(url, timeout=timeout) as response:
            announced = response.headers.get("Content-Length", "")
            try:
                body = response.read()
            except IncompleteRead as cut:
                body = cut.partial
    except HTTPError as refusal:
        return refusal.code, None, None
    except (OSError, HTTPException):
        return HTTPStatus.SERVICE_UNAVAILABLE, None, None
    return HTTPStatus.OK, int(announced) if announced.isdigit() else None, body


def get(url: str, timeout: float, pauses: Iterable[float]) -> HttpResult:
    """The status, announced size and body. An outage is retried after each of the pauses.

    No answer at all counts as an outage. A transfer that breaks off gives what had arrived.
    """
    answer = _get_once(url, timeout)
    for seconds in pauses:
        if answer[0] < HTTPStatus.INTERNAL_SERVER_ERROR:
            break
        time.sleep(seconds)
        answer = _get_once(url, timeout)
    return answer


def get_batches(
    batches: Iterable[pa.RecordBatch], timeout: float, pauses: tuple[float, ...]
) -> Iterator[pa.RecordBatch]:
    """Replace the column ``url`` with the answer, holding one body at a time."""
    for requests in batches:
        for index, url in enumerate(requests["url"].to_pylist()):
            row = requests.slice(index, 1).drop_columns("url")
            values = (datetime.now(UTC), *get(url, timeout, pauses))
            for column, value in zip(_RESPONSE_FIELDS, values):
                row = row.append_column(column, pa.array([value], column.type))
            yield row
