"""A distributed merge sort of truncated suffixes (Bingmann, Sanders and Schimek, 2020).

Tasks sort runs of suffixes and range-partition them on shared boundaries. The pieces are shuffled
front-coded, with their longest common prefix (LCP) lengths, and a loser tree merges the pieces of
each range. Concatenated in order, the ranges form the suffix array and its LCP array, which are
used to find duplicate and near-duplicate suffixes.

A suffix is a row of ``key`` (its bytes, of a fixed width), ``doc_id``, and ``text_no``, ``start``
and ``length``, which locate the bytes that it represents.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.arrays import (
    from_blocks,
    coalesce_batches,
    find_runs,
    splitmix64,
    to_blocks,
)
from forgelens.llm.frames import (
    compute_num_groups,
    save_and_release_shuffles,
    hash_bucket,
)
from forgelens.llm.loser_tree import (
    compute_lcps,
    front_encode,
    front_decode,
    merge_runs,
)
from forgelens.llm.sharing import broadcast_with_code
from forgelens.store.scratch import MaterializedResult

RUN_LENGTH = 150_000
# Caps the number of boundaries and the sample size. Oversized ranges are split into hash buckets.
MAX_RANGES = 100_000

_SAMPLES_PER_RANGE = 20
_SPAN_COLUMNS = ("text_no", "start", "length")
_SPAN_SCHEMA = "text_no bigint, start int, length int"
_PIECE_SCHEMA = "range bigint, lcps binary, tails binary, places binary"
_LOCATION_DTYPE = np.dtype(
    [("text_no", "i8"), ("start", "i4"), ("length", "i4"), ("doc_id", "i8")]
)
_LCP_DTYPE = np.uint16


@dataclass(frozen=True)
class PrefixGroupSearch:
    """A search within prefix groups: suffixes that share their first ``prefix`` bytes.

    ``search`` takes the keys and locations of complete groups and returns more duplicate spans.
    """

    prefix: int
    search: Callable[[np.ndarray, np.ndarray], np.ndarray]


def sort_runs(
    suffixes_df: DataFrame,
    num_suffixes: int,
    key_width: int,
    prefix: int,
    run_length: int = RUN_LENGTH,
) -> MaterializedResult:
    """Sort about ``num_suffixes`` suffixes into front-coded runs, split into one piece per range.

    Each run is deduplicated locally and its duplicates are saved as spans, so even a hot key is
    shuffled for only one document per run. If a range has several buckets, keys are assigned to
    them by a hash of their first ``prefix`` bytes, and each bucket is merged independently.
    """
    num_merges = compute_num_groups(num_suffixes, run_length)
    num_buckets = compute_num_groups(num_merges, MAX_RANGES)
    boundaries = _sample_range_boundaries(
        suffixes_df,
        num_suffixes,
        key_width,
        compute_num_groups(num_merges, num_buckets),
    )
    boundaries_bc = broadcast_with_code(suffixes_df.sparkSession, boundaries)

    def assign_ranges(keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys[:, :prefix].T:
            hashes = hashes * 257 + column
        bucket = (splitmix64(hashes) % num_buckets).view(np.int64)
        return (
            np.searchsorted(boundaries_bc.value, keys.view(f"S{key_width}").ravel())
            * num_buckets
            + bucket
        )

    def sort_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in coalesce_batches(batches, run_length):
            yield from _sort_run(run, assign_ranges, key_width).to_batches()

    return save_and_release_shuffles(
        suffixes_df.mapInArrow(sort_partition, f"{_PIECE_SCHEMA}, {_SPAN_SCHEMA}")
    )


def merge_ranges(
    runs_df: DataFrame, key_width: int, group_search: PrefixGroupSearch | None = None
) -> MaterializedResult:
    """Shuffle and merge the sorted runs, returning two kinds of rows in the suffix schema.

    Rows with a null ``key`` are duplicate spans. They cover the suffixes whose key also occurs
    under a smaller ``doc_id``, plus the matches from ``group_search``. The other rows are the
    remaining suffixes of prefix groups that may cross a range boundary and so were not searched.
    The ``keys`` metric counts those rows.
    """

    def merge_pieces(pieces: pa.Table) -> pa.Table:
        return _merge_range(pieces, key_width, group_search)

    pieces_df = runs_df.filter(F.col("range").isNotNull()).drop(*_SPAN_COLUMNS)
    duplicate_spans_df = runs_df.filter(F.col("range").isNull()).select(*_SPAN_COLUMNS)
    merged_df = pieces_df.groupBy("range").applyInArrow(
        merge_pieces, f"{_SPAN_SCHEMA}, doc_id bigint, key binary"
    )
    return save_and_release_shuffles(
        merged_df.unionByName(duplicate_spans_df, allowMissingColumns=True),
        keys=F.count("key"),
    )


def _sample_range_boundaries(
    suffixes_df: DataFrame, num_suffixes: int, key_width: int, num_ranges: int
) -> np.ndarray:
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sampled_df = suffixes_df.select("key").filter(
        hash_bucket(compute_num_groups(num_suffixes, sample_size), "key") == 0
    )
    sample = sampled_df.distinct().limit(2 * sample_size).toArrow()
    keys = np.sort(from_blocks(sample["key"], f"S{key_width}")[0])
    step = compute_num_groups(len(keys), num_ranges)
    return keys[step::step]


def is_later_duplicate(
    places: np.ndarray, lcps: np.ndarray, key_width: int
) -> np.ndarray:
    """Return a mask of the sorted suffixes whose key also occurs under a smaller ``doc_id``."""
    starts, lengths = find_runs(np.cumsum(lcps < key_width))
    return places["doc_id"] > np.repeat(
        np.minimum.reduceat(places["doc_id"], starts), lengths
    )


def _append_spans(columns: dict, duplicates: np.ndarray) -> pa.Table:
    tables = [pa.table(columns), pa.table(merge_spans(duplicates))]
    return pa.concat_tables(tables, promote_options="default")


def _sort_run(run: pa.Table, assign_ranges: Callable, key_width: int) -> pa.Table:
    run = run.sort_by("key")
    keys = from_blocks(run["key"], np.uint8)[0].reshape(-1, key_width)
    locations = np.rec.fromarrays(
        [run[name].to_numpy() for name in _LOCATION_DTYPE.names], dtype=_LOCATION_DTYPE
    )
    is_duplicate = is_later_duplicate(locations, compute_lcps(keys), key_width)

    range_ids = assign_ranges(keys)
    output_indices = np.flatnonzero(~is_duplicate)[
        np.argsort(range_ids[~is_duplicate], kind="stable")
    ]
    keys = keys[output_indices]
    range_ids = range_ids[output_indices]
    starts, lengths = find_runs(range_ids)
    lcps = compute_lcps(keys)
    lcps[starts] = 0
    pieces = {
        "range": range_ids[starts],
        "lcps": to_blocks(lcps.astype(_LCP_DTYPE), lengths),
        "tails": to_blocks(
            front_encode(keys, lcps), np.add.reduceat(key_width - lcps, starts)
        ),
        "places": to_blocks(locations[output_indices], lengths),
    }
    return _append_spans(pieces, locations[is_duplicate])


def _merge_range(
    pieces: pa.Table, key_width: int, group_search: PrefixGroupSearch | None
) -> pa.Table:
    run_lcps, lengths = (
        array.tolist() for array in from_blocks(pieces["lcps"], _LCP_DTYPE)
    )
    decoded_keys = front_decode(
        b"".join(pieces["tails"].to_pylist()), run_lcps, key_width
    )
    order, lcps = map(np.array, merge_runs(decoded_keys, run_lcps, lengths))
    keys = np.frombuffer(b"".join(decoded_keys), np.uint8).reshape(-1, key_width)[order]
    locations = from_blocks(pieces["places"], _LOCATION_DTYPE)[0][order]
    is_duplicate = is_later_duplicate(locations, lcps, key_width)
    duplicates, in_boundary_group = locations[is_duplicate], np.zeros(len(order), bool)

    if group_search:
        group_ids = np.cumsum(lcps < group_search.prefix)
        in_boundary_group = np.isin(group_ids, group_ids[[0, -1]]) & ~is_duplicate
        is_candidate = (
            (np.bincount(group_ids[lcps < key_width]) > 1)[group_ids]
            & ~is_duplicate
            & ~in_boundary_group
        )
        duplicates = np.concatenate(
            [
                duplicates,
                group_search.search(keys[is_candidate], locations[is_candidate]),
            ]
        )
    columns = {
        name: locations[name][in_boundary_group] for name in _LOCATION_DTYPE.names
    }
    columns["key"] = to_blocks(
        keys[in_boundary_group].ravel(), np.full(in_boundary_group.sum(), key_width)
    )
    return _append_spans(columns, duplicates)


def merge_spans(spans: np.ndarray | pa.Table) -> pa.RecordBatch:
    """Merge overlapping and adjacent spans, and order them by ``text_no`` and ``start``."""
    text_nos, starts, lengths = (np.asarray(spans[name]) for name in _SPAN_COLUMNS)
    unique_text_nos, text_indices = np.unique(text_nos, return_inverse=True)
    # Give each text a disjoint offset range so that starts and ends can be sorted independently.
    global_starts = (text_indices.astype(np.int64) << 32) + starts
    starts = np.sort(global_starts)
    ends = np.sort(global_starts + lengths)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return pa.record_batch(
        {
            "text_no": unique_text_nos[starts >> 32],
            "start": starts.astype(np.int32),
            "length": (ends - starts).astype(np.int32),
        }
    )
