"""Standard-library reference implementations of file and line parsing, to verify Spark results."""

import gzip
import json
import re
import zlib
from datetime import UTC, datetime


def decompress_body(body: bytes | None) -> tuple[str, bytes]:
    """Decompress a gzip body and return its status and any recoverable text."""
    remaining, text = body or b"", b""
    while True:
        if not gzip.compress(b"").startswith(remaining[:3]):
            return "corrupt", b""
        decompressor = zlib.decompressobj(31)
        try:
            text += decompressor.decompress(remaining)
        except zlib.error:
            return "corrupt", b""
        if not (remaining := decompressor.unused_data):
            return "done" if decompressor.eof else "truncated", text


def split_numbered_lines(text: bytes) -> list[tuple[int, str]]:
    stripped_lines = enumerate((line.strip() for line in text.split(b"\n")), start=1)
    return [
        (line_no, line.decode(errors="replace"))
        for line_no, line in stripped_lines
        if line
    ]


def parse_file_hour(filename: str) -> datetime | None:
    match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)-(\d\d?)\.json\.gz", filename)
    try:
        return datetime(*map(int, match.groups()), tzinfo=UTC) if match else None
    except ValueError:
        return None


def _is_valid_id(value) -> bool:
    return (
        bool(re.fullmatch(r"-?[0-9]+", str(value))) and -(2**63) <= int(value) < 2**63
    )


def get_rejection_reason(line: str) -> str | None:
    """Return the line's rejection reason, if any. Assumes any string ``created_at`` is valid."""
    try:
        event = json.loads(line)
    except ValueError:
        return "json"
    match event:
        case {
            "id": str(),
            "type": str(),
            "created_at": str(),
            "repo": {"name": str()} as repo,
        }:
            actor = event.get("actor", {})
            payload = event.get("payload", {})
        case _:
            return "validation"
    if not (isinstance(actor, dict) and isinstance(payload, dict)):
        return "validation"
    optional_values = [
        actor.get(key) for key in ("display_login", "gravatar_id", "url", "avatar_url")
    ]
    is_valid = (
        _is_valid_id(repo.get("id"))
        and (actor.get("id") is None or _is_valid_id(actor["id"]))
        and isinstance(actor.get("login", ""), str)
        and all(
            isinstance(value, str | None)
            for value in [*optional_values, repo.get("url")]
        )
    )
    return None if is_valid else "validation"
