"""Compute corpus-wide frequencies for the fingerprints of each text.

Copy detection generates about one fingerprint per word, and nearly all of them occur once. Exploding
them into rows for a join would take many times the size of the text. Instead, distinct texts are
hash-partitioned into chunks. Each chunk pre-aggregates its fingerprints, sends a four-byte key for
each to the bucket that owns it, and receives counts only for those that occur more than once. This
also limits skew: a fingerprint in a third of all documents reaches its bucket once per chunk.

Chunks and buckets have a bounded size, so their number grows with the corpus and each message gets
smaller. Beyond about 100 GB, scale ``chunk_bytes`` with the square root of the corpus size to keep
per-message overhead from dominating. A task needs about 100 times ``chunk_bytes`` of memory.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.arrays import from_blocks, parent_indices, find_runs, to_blocks
from forgelens.llm.frames import (
    compute_num_groups,
    id_nulls_last,
    hash_bucket,
    text_bytes,
    text_digest,
)
from forgelens.operators.ranking import first_per_key

CHUNK_BYTES = 2 << 20
# ``text_no`` is the chunk ID followed by this many bits for the text's position in the chunk.
POSITION_BITS = 32

_BYTES_PER_ROW = 100
_CHUNKS_PER_BUCKET = 3
_UINT32_MAX = 0xFFFFFFFF


@dataclass(frozen=True)
class FingerprintCounts:
    """A chunk's lookup table: the sorted keys (``cells``) with a count above 1, and their counts."""

    buckets: int
    cells: np.ndarray
    counts: np.ndarray

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the global count of each of the chunk's fingerprints, consistent across chunks.

        Counts are never underestimated. They are overestimated in the rare case of a key collision.
        """
        if not len(self.cells):
            return np.ones(fingerprints.shape, np.uint32)
        keys = _to_bucketed_keys(fingerprints, self.buckets)
        indices = np.minimum(np.searchsorted(self.cells, keys), len(self.cells) - 1)
        return np.where(self.cells[indices] == keys, self.counts[indices], 1)


def with_fingerprint_counts(
    docs: DataFrame,
    fingerprint_fn: Callable[[list[bytes]], np.ndarray],
    feature_fn: Callable[[list[bytes], FingerprintCounts], dict[str, pa.Array]],
    feature_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per distinct text: ``digest``, minimum ``doc_id``, and a unique ``text_no``.

    ``fingerprint_fn`` returns the uint64 values to count for a chunk's texts. ``feature_fn`` receives
    the texts with the counts, and returns additional columns matching the DDL in ``feature_schema``.
    Null texts are treated as empty. The texts are shuffled once, and that shuffle is read twice.
    """
    total_bytes = docs.agg(F.sum(F.length(text_bytes()) + _BYTES_PER_ROW)).first()[0]
    num_chunks = compute_num_groups(total_bytes, chunk_bytes)
    num_buckets = compute_num_groups(num_chunks, _CHUNKS_PER_BUCKET)
    chunks_df = _deduplicate_texts(docs, num_chunks)

    def count_chunk_fingerprints(texts: pa.Table) -> pa.Table:
        keys = np.sort(
            _to_bucketed_keys(fingerprint_fn(texts["text"].to_pylist()), num_buckets)
        )
        starts, counts = find_runs(keys)
        keys = keys[starts]
        bucket_starts, lengths = find_runs(keys >> 32)
        bucket_ids = (keys[bucket_starts] >> 32).astype(np.int64)
        return _build_count_messages(
            pa.repeat(texts["chunk"][0], len(bucket_starts)),
            bucket_ids,
            keys,
            counts,
            lengths,
        )

    def compute_chunk_features(texts: pa.Table, global_counts: pa.Table) -> pa.Table:
        texts = texts.sort_by("digest")
        text_numbers = (texts["chunk"][0].as_py() << POSITION_BITS) + np.arange(
            len(texts)
        )
        columns = feature_fn(
            texts["text"].to_pylist(), _decode_counts(global_counts, num_buckets)
        )
        return pa.table(
            {
                "digest": texts["digest"],
                "doc_id": texts["doc_id"],
                "text_no": text_numbers,
                **columns,
            }
        )

    message_schema = "chunk bigint, bucket bigint, cells binary, counts binary"
    partial_counts_df = chunks_df.groupBy("chunk").applyInArrow(
        count_chunk_fingerprints, message_schema
    )
    global_counts_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, message_schema
    )
    # Alias to get new column IDs: the counts derive from the chunks, so references would be ambiguous.
    aliased_df = chunks_df.select(
        *(F.col(name).alias(name) for name in chunks_df.columns)
    )
    cogrouped = aliased_df.groupBy("chunk").cogroup(global_counts_df.groupBy("chunk"))
    return cogrouped.applyInArrow(
        compute_chunk_features,
        f"digest binary, doc_id bigint, text_no bigint, {feature_schema}",
    )


def _deduplicate_texts(docs: DataFrame, num_chunks: int) -> DataFrame:
    texts_df = docs.select(
        text_digest().alias("digest"),
        id_nulls_last().alias("doc_id"),
        text_bytes().alias("text"),
    )
    locally_deduped_df = texts_df.mapInArrow(_drop_local_duplicates, texts_df.schema)
    partitioned_df = locally_deduped_df.withColumn(
        "chunk", hash_bucket(num_chunks, "digest")
    ).repartition("chunk")
    return first_per_key(partitioned_df, ["chunk", "digest"], ["doc_id"])


def _drop_local_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate before the shuffle, keeping at most one copy per batch and usually per task."""
    min_doc_ids = {}
    for batch in batches:
        selected_indices = {}
        rows = zip(batch["digest"].to_pylist(), batch["doc_id"].to_pylist())
        for index, (digest, doc_id) in enumerate(rows):
            if digest not in min_doc_ids or doc_id < min_doc_ids[digest]:
                min_doc_ids[digest], selected_indices[digest] = doc_id, index
        yield batch.take(pa.array(selected_indices.values(), pa.int64()))


def _to_bucketed_keys(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack the bucket ID into the high 32 bits and the key sent to that bucket into the low 32."""
    return ((fingerprints >> 32) * num_buckets >> 32 << 32) | (
        fingerprints & _UINT32_MAX
    )


def _build_count_messages(
    chunk_ids: pa.Array,
    bucket_ids: pa.Array,
    keys: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "chunk": chunk_ids,
            "bucket": bucket_ids,
            "cells": to_blocks(keys.astype(np.uint32), lengths),
            "counts": to_blocks(
                np.minimum(counts, _UINT32_MAX).astype(np.uint32), lengths
            ),
        }
    )


def _aggregate_bucket_counts(questions: pa.Table) -> pa.Table:
    keys, lengths = from_blocks(questions["cells"], np.uint32)
    counts, _ = from_blocks(questions["counts"], np.uint32)
    # Sorting keys packed with their indices is several times faster than argsort.
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = packed.astype(np.uint32)
    starts, run_lengths = find_runs(packed >> 32)
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.int64), run_lengths
    )
    is_repeated = totals > 1
    sizes = np.bincount(parent_indices(lengths)[is_repeated], minlength=len(lengths))
    chunk_ids = questions["chunk"]
    bucket_ids = questions["bucket"]
    return _build_count_messages(
        chunk_ids, bucket_ids, keys[is_repeated], totals[is_repeated], sizes
    ).filter(sizes > 0)


def _decode_counts(messages: pa.Table, num_buckets: int) -> FingerprintCounts:
    messages = messages.sort_by("bucket")
    keys, lengths = from_blocks(messages["cells"], np.uint32)
    bucket_ids = np.repeat(messages["bucket"].to_numpy().astype(np.uint64), lengths)
    return FingerprintCounts(
        num_buckets,
        bucket_ids << 32 | keys,
        from_blocks(messages["counts"], np.uint32)[0],
    )
