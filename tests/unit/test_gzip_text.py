"""Tests for gzip decompression. All corrupt and truncated inputs are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.sources import gzip_text
from tests.support import by_hand

VALID_GZIP = gzip.compress(b"one\ntwo\n")


def decompress_status_and_lines(body) -> tuple[str, list[tuple[int, str]]]:
    input_batch = pa.record_batch(
        {"fetch_id": [1], "body": pa.array([body], pa.binary())}
    )
    batches = gzip_text.unpack_batches([input_batch], ("done", "truncated"))
    summary, *blocks = (row for batch in batches for row in batch.to_pylist())
    lines = [
        (line_no, line.strip(" \t\r\x0b\x0c"))
        for block in blocks
        for line_no, line in enumerate(block["lines"], block["first_line_no"])
    ]
    return summary["status"], [(line_no, line) for line_no, line in lines if line]


@pytest.mark.parametrize(
    "body, status",
    [
        (VALID_GZIP, "done"),
        (VALID_GZIP + VALID_GZIP, "done"),
        (gzip.compress(b""), "done"),
        (None, "truncated"),
        (b"", "truncated"),
        (VALID_GZIP[:1], "truncated"),
        (VALID_GZIP[:-1], "truncated"),
        (VALID_GZIP + VALID_GZIP[:5], "truncated"),
        (b"<", "corrupt"),
        (b"<html>try later</html>", "corrupt"),
        (VALID_GZIP[:-8] + bytes(8), "corrupt"),
        (VALID_GZIP + b"\0", "corrupt"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_decompression_status(body, status):
    assert decompress_status_and_lines(body)[0] == status


def test_truncated_trailer_preserves_all_lines():
    assert decompress_status_and_lines(gzip.compress(b"one\ntwo")[:-3]) == (
        "truncated",
        [(1, "one"), (2, "two")],
    )


def test_corrupt_gzip_member_discards_earlier_members():
    assert decompress_status_and_lines(VALID_GZIP + VALID_GZIP[:-8] + bytes(8)) == (
        "corrupt",
        [],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.binary(max_size=12)), min_size=1, max_size=3),
    st.integers(0, 200),
)
def test_arbitrary_truncation_matches_reference_implementation(members, dropped_bytes):
    body = b"".join(gzip.compress(b"\n".join(lines)) for lines in members)[
        : -dropped_bytes or None
    ]
    status, text = by_hand.decompress_body(body)
    assert decompress_status_and_lines(body) == (
        status,
        by_hand.split_numbered_lines(text),
    )


@pytest.mark.parametrize("kept_part", [1.0, 0.7])
def test_large_input_is_decompressed_once_and_read_in_blocks(monkeypatch, kept_part):
    for name in ("BLOCK_BYTES", "_INPUT_BYTES", "_OUTPUT_BATCH_BYTES"):
        monkeypatch.setattr(gzip_text, name, 101)
    calls, original_inflate = [], gzip_text.inflate
    monkeypatch.setattr(
        gzip_text, "inflate", lambda body: calls.append(1) or original_inflate(body)
    )
    lengths = random.Random(1).choices([0, 3, 40, 1000], k=500)
    compressed = gzip.compress(
        "\n".join(f"{n}{'é' * size}" for n, size in enumerate(lengths)).encode()
    )
    body = (compressed * 2)[: int(2 * len(compressed) * kept_part)]
    status, text = by_hand.decompress_body(body)
    assert decompress_status_and_lines(body) == (
        status,
        by_hand.split_numbered_lines(text),
    )
    assert len(calls) == 1
