"""Executor-side helpers for Arrow/NumPy conversion and operations on flattened ragged arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent array for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    boundaries = np.append(np.flatnonzero(differs_from_previous(values)), len(values))
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. For integers, several times faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[differs_from_previous(sorted_values)]


def to_blocks(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each array into a binary value to avoid per-element overhead in transfers to the JVM."""
    offsets = np.append(0, np.cumsum(lengths)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_blocks(
    blocks: pa.ChunkedArray, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``to_blocks`` into the original values and lengths."""
    buffers = blocks.to_pylist()
    byte_sizes = np.fromiter(map(len, buffers), np.int64, len(buffers))
    return (
        np.frombuffer(b"".join(buffers), dtype),
        byte_sizes // np.dtype(dtype).itemsize,
    )


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def decode_utf8(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode binary values as UTF-8, replacing invalid bytes with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows, except the last."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``target_bytes`` of data in ``column``."""
    for batch in batches:
        offsets = start_offsets(pc.binary_length(batch[column]).to_numpy())
        yield from map(batch.slice, *find_runs(offsets // target_bytes))
