"""Decompress gzip bodies in Spark tasks, the only load step with no built-in Spark function.

Spark's gzip reader either fails on a corrupt file or silently skips the corruption, whereas the
loader must detect truncated files and keep the data before the truncation point. This module is
pickled by value for the executors, so it must not import from the package.
"""

import zlib
from collections.abc import Callable, Collection, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Body statuses: complete, valid but truncated, or corrupt.
DONE = "done"
TRUNCATED = "truncated"
CORRUPT = "corrupt"

# Every gzip member starts with two magic bytes and the deflate compression method ID.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08"

# Text is processed in blocks of roughly this size, regardless of file size.
BLOCK_BYTES = 1 << 20
_INPUT_BYTES = 1 << 16
_OUTPUT_BATCH_BYTES = 8 << 20


def inflate(body: bytes | memoryview) -> Iterator[bytes]:
    """Yield the decompressed contents of all gzip members in chunks.

    Raises ``EOFError`` after the last chunk of a truncated body, and ``zlib.error`` if the body
    is corrupt.
    """
    offset = 0
    while True:
        if not _GZIP_MEMBER_HEADER.startswith(
            bytes(body[offset : offset + len(_GZIP_MEMBER_HEADER)])
        ):
            raise zlib.error("not a gzip member")
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            compressed = body[offset : offset + _INPUT_BYTES]
            chunk = decompressor.decompress(compressed, BLOCK_BYTES)
            unconsumed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            offset += len(compressed) - len(unconsumed)
            if chunk:
                yield chunk
            elif not compressed and not decompressor.eof:
                raise EOFError
        if offset == len(body):
            return


def inspect_gzip(
    body: bytes | memoryview, on_chunk: Callable[[bytes], object] = len
) -> tuple[str, int]:
    """Return the body's status and decompressed size, calling ``on_chunk`` for each chunk."""
    size = 0
    try:
        for chunk in inflate(body):
            size += len(chunk)
            on_chunk(chunk)
    except EOFError:
        return TRUNCATED, size
    except zlib.error:
        return CORRUPT, size
    return DONE, size


def _validate_and_decompress(body: bytes | memoryview) -> tuple[str, Iterator[bytes]]:
    codec, lz4_chunks = pa.Codec("lz4_raw"), []
    status, _ = inspect_gzip(
        body, lambda chunk: lz4_chunks.append((codec.compress(chunk, True), len(chunk)))
    )
    return status, (
        codec.decompress(compressed, size, asbytes=True)
        for compressed, size in lz4_chunks
    )


def iter_line_blocks(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Regroup chunks on line boundaries, yielding ``(first line number, block)`` pairs."""
    line_no, partial_line = 1, []
    for chunk in chunks:
        lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield line_no, b"".join([*partial_line, lines])
            line_no = line_no + chunk.count(b"\n")
            partial_line = []
        partial_line.append(remainder)
    if last_line := b"".join(partial_line):
        yield line_no, last_line


def _iter_bodies(files: pa.RecordBatch) -> Iterator[bytes | memoryview]:
    return (
        memoryview(body.as_buffer()) if body.is_valid else b"" for body in files["body"]
    )


def inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``body`` column with ``status`` and, for complete files, ``text_bytes``."""
    for files in batches:
        results = [inspect_gzip(body) for body in _iter_bodies(files)]
        sizes = [size if status == DONE else None for status, size in results]
        yield (
            files.drop_columns("body")
            .append_column(
                "status", pa.array([status for status, _ in results], pa.string())
            )
            .append_column("text_bytes", pa.array(sizes, pa.int64()))
        )


def unpack_batches(
    batches: Iterable[pa.RecordBatch], readable: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``body`` column with ``status``, ``first_line_no`` and ``lines``.

    Each file produces a marker row with null ``lines``, followed by one row per block if its
    status is in ``readable``. The gzip checksum comes last, so the text is buffered as LZ4 until
    it is validated. LZ4 decompresses many times faster than gzip and takes about twice the memory
    of the gzipped body.
    """
    for files in batches:
        file_metadata = files.drop_columns("body")
        rows = []
        buffered_bytes = 0
        for index, body in enumerate(_iter_bodies(files)):
            status, chunks = _validate_and_decompress(body)
            rows.append((index, status, None, None))
            if status not in readable:
                continue
            for line_no, text in iter_line_blocks(chunks):
                rows.append((index, status, line_no, text))
                buffered_bytes += len(text)
                if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                    yield _build_block_batch(file_metadata, rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _build_block_batch(file_metadata, rows)


def _build_block_batch(files: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    indexes, statuses, line_numbers, texts = zip(*rows)
    return (
        files.take(list(indexes))
        .append_column("status", pa.array(statuses, pa.string()))
        .append_column("first_line_no", pa.array(line_numbers, pa.int64()))
        .append_column("lines", pc.split_pattern(_decode_utf8(texts), "\n"))
    )


def _decode_utf8(texts: Iterable[bytes | None]) -> pa.Array:
    """Decode as UTF-8, replacing invalid bytes with U+FFFD."""
    try:
        return pa.array(texts, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text and text.decode(errors="replace") for text in texts], pa.string()
        )
