"""Sequence packing with the best-two-fit bin packing algorithm (Friesen and Langston, 1991).

Pieces are hash-partitioned into pools of similar size. Each pool is a random sample of all lengths,
so apart from its last sequence it packs about as tightly as the full dataset would. Duplicate rows
are assigned to pools round-robin. This avoids skew from heavily duplicated rows, and keeps the
epochs of a mix in separate sequences as long as there are at least as many pools as epochs.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.llm.arrays import parent_indices, coalesce_batches, start_offsets
from forgelens.llm.frames import (
    compute_num_groups,
    unused_column_name,
    hash_bucket,
    text_bytes,
)
from forgelens.llm.tokens import tokenize_into_pieces

DEFAULT_SEQUENCE_LENGTH = 2048
POOL_SIZE = 8192

_ESTIMATED_BYTES_PER_TOKEN = 4
_PIECE_KEY = ("doc_id", "piece", "length")


class _PendingItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self._items = defaultdict(list)
        self.lengths = []
        for item in reversed(range(len(lengths))):
            self.add(item, lengths[item])

    def add(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def longest_within(self, free_space: int) -> int | None:
        num_fitting = bisect_right(self.lengths, free_space)
        return self.lengths[num_fitting - 1] if num_fitting else None

    def best_two_within(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill ``free_space``, or () if no pair fits."""
        best_pair, best_total = (), 0
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while low <= high and best_total < free_space:
            short = self.lengths[low]
            long = self.lengths[high]
            if short + long > free_space:
                high -= 1
                continue
            if short + long > best_total and (
                low < high or len(self._items[short]) > 1
            ):
                best_pair = (long, short)
                best_total = short + long
            low += 1
        return best_pair


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins, returned as lists of indices into ``lengths``.

    Each bin is filled greedily with the longest item that fits, breaking ties by lowest index. If it
    then holds several items, its shortest is swapped for the two pending items that best fill the
    freed space, provided their combined length is greater.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece of length {max(lengths)} does not fit in {capacity}")
    pending, bins = _PendingItems(lengths), []
    while pending.lengths:
        items, free_space = [], capacity
        while (length := pending.longest_within(free_space)) is not None:
            items.append(pending.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        pair = (
            pending.best_two_within(free_space + shortest)
            if free_space and len(items) > 1
            else ()
        )
        if sum(pair) > shortest:
            evicted_item = items.pop()
            items.extend(pending.take(length) for length in pair)
            pending.add(evicted_item, shortest)
        bins.append(items)
    return bins


def estimate_pool_count(
    docs: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> int:
    """Estimate the pool count that gives about ``POOL_SIZE`` pieces per pool, without tokenizing."""
    estimated_pieces = 1 + F.length(text_bytes()) / (
        _ESTIMATED_BYTES_PER_TOKEN * capacity
    )
    return compute_num_groups(
        docs.agg(F.sum(F.floor(estimated_pieces))).first()[0], POOL_SIZE
    )


def pack_pieces(
    pieces: DataFrame, num_pools: int, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset`` within it.

    Only ``doc_id``, ``piece``, ``length`` and ``copy`` are read, and ``copy`` is dropped. Other
    columns pass through the single shuffle, so drop ``ids`` first if only the layout is needed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pool_col = unused_column_name(pieces.columns)

    def pack_group(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() << 32
        # A pool is only large enough to be packed in chunks when many texts share one doc_id.
        for chunk in coalesce_batches(batches, 4 * POOL_SIZE):
            packed = _pack_pool(chunk.drop_columns(pool_col), capacity, next_id)
            next_id = packed["sequence_id"][-1].as_py() + 1
            yield from packed.to_batches()
            pa.default_memory_pool().release_unused()

    added_fields = StructType.fromDDL("sequence_id bigint, offset bigint")
    pool_id = (hash_bucket(num_pools, *_PIECE_KEY) + F.col("copy")) % num_pools
    pooled_df = pieces.withColumn(pool_col, pool_id).drop("copy")
    return pooled_df.groupBy(pool_col).applyInArrow(
        pack_group, StructType([*pooled_df.drop(pool_col).schema, *added_fields])
    )


def _pack_pool(pieces: pa.Table, capacity: int, first_sequence_id: int) -> pa.Table:
    order = pc.sort_indices(pieces, [(name, "ascending") for name in _PIECE_KEY])
    bins = best_two_fit(pieces["length"].take(order).to_pylist(), capacity)
    packed = pieces.take(order.take([item for items in bins for item in items]))
    counts = np.array([len(items) for items in bins])
    pool_offsets = start_offsets(packed["length"].to_numpy().astype(np.int64))
    offsets = pool_offsets - np.repeat(pool_offsets[start_offsets(counts)], counts)
    packed = packed.append_column(
        "sequence_id", pa.array(first_sequence_id + parent_indices(counts))
    )
    return packed.append_column("offset", pa.array(offsets))


def pack_documents(
    docs: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize all documents and pack them tightly into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``
    and ``offset``. Within a sequence, pieces are contiguous and start at offset 0.

    A null or empty text becomes the single token ``eos_id``. Only documents longer than ``capacity``
    are split. Duplicate rows are packed once per occurrence, and a null ``doc_id`` stays null. Among
    equal-length pieces in a pool, the smaller ``doc_id`` is placed first. Empty input returns no
    rows, and other columns are ignored.
    """
    pieces = tokenize_into_pieces(docs, capacity, tokenizer_path, eos_id)
    return pack_pieces(pieces, estimate_pool_count(docs, capacity), capacity)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
