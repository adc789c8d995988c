"""Exact substring deduplication across documents, using sparse suffix arrays.

A window is ``min_length`` consecutive bytes. Sorting a suffix for every window would shuffle fifty
times the corpus size, so candidates are pruned in stages that never drop a match:

1. A window's anchor is its minimizer, the shorter substring with the smallest hash, so equal windows
   have equal anchors. Consecutive windows with the same anchor form a segment. Segments whose anchor
   occurs in no other text are filtered out (``census``).
2. The suffixes starting at the remaining anchors are sorted (``suffix_sort``), each truncated at its
   segment's end and followed by the segment's prefix. This resolves fully duplicated segments.
3. Different segments with the same anchor mark a match boundary. Only there is the suffix of every
   window sorted: locally in the task that merged them, or in a second distributed sort if the anchor
   spans range partitions and so may be very frequent.

Hashes are only used to select candidates for sorting. Between different texts, every removal is
verified by comparing the actual bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.arrays import (
    distinct,
    parent_indices,
    find_runs,
    splitmix64,
    start_offsets,
    to_blocks,
    to_lists,
)
from forgelens.llm.census import (
    CHUNK_BYTES,
    POSITION_BITS,
    FingerprintCounts,
    with_fingerprint_counts,
)
from forgelens.llm.frames import (
    extend_by_lookup,
    id_nulls_last,
    let,
    save_and_release_shuffles,
    text_bytes,
    text_digest,
)
from forgelens.llm.loser_tree import compute_lcps
from forgelens.llm.suffix_sort import (
    RUN_LENGTH,
    PrefixGroupSearch,
    merge_spans,
    is_later_duplicate,
    merge_ranges,
    sort_runs,
)

# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_REMOVED_SPANS_TYPE = "array<struct<start int, length int>>"


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments of consecutive ``window``-byte windows that share an anchor."""

    window: int

    @property
    def play(self) -> int:
        """The maximum offset of an anchor within its window, capped to fit in a byte."""
        return min(self.window * 3 // 8, 255)

    @property
    def anchor(self) -> int:
        return self.window - self.play

    @property
    def key_width(self) -> int:
        return self.window + self.play + 2

    def cut(self, text: bytes) -> np.ndarray:
        """Return one column per segment: anchor hash, anchor start, first and last window start."""
        if len(text) < self.window:
            return np.empty((4, 0), np.int64)
        hashes = _hash_substrings(text, self.anchor)
        # Store the position in the low 32 bits so that ties go to the leftmost hash.
        minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self.play + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        starts, num_windows = find_runs(minimizers)
        anchors = minimizers[starts].astype(np.uint32)
        return np.array(
            [hashes[anchors].view(np.int64), anchors, starts, starts + num_windows - 1]
        )

    def fingerprints(self, texts: list[bytes]) -> np.ndarray:
        hashes = np.concatenate([distinct(self.cut(text)[0]) for text in texts])
        return splitmix64(hashes.view(np.uint64))

    def shared_segments(
        self, texts: list[bytes], counts: FingerprintCounts
    ) -> dict[str, pa.Array]:
        segments_by_text = [self.cut(text) for text in texts]
        segments = np.hstack(segments_by_text)
        text_indices = parent_indices([s.shape[1] for s in segments_by_text])
        is_shared = counts.of(splitmix64(segments[0].view(np.uint64))) > 1
        (_, anchors, first_starts, last_starts), text_indices = (
            segments[:, is_shared],
            text_indices[is_shared],
        )
        offsets = start_offsets(np.array([len(text) for text in texts]))[text_indices]
        keys = self._keys(
            b"".join(texts),
            offsets + anchors,
            anchors - first_starts,
            anchors - last_starts,
        )
        batch = pa.record_batch(
            {
                "start": first_starts.astype(np.int32),
                "length": (last_starts + self.window - first_starts).astype(np.int32),
                "key": to_blocks(keys.ravel(), np.full(len(keys), self.key_width)),
            }
        )
        segment_counts = np.bincount(text_indices, minlength=len(texts))
        return {"segments": to_lists(batch.to_struct_array(), segment_counts)}

    def _keys(
        self,
        data: bytes,
        anchors: np.ndarray,
        max_offsets: np.ndarray,
        min_offsets: np.ndarray,
    ) -> np.ndarray:
        """Build sort keys: ``window`` bytes from the anchor, ``play`` bytes before it, two offsets.

        The offsets are the anchor's minimum and maximum positions within the segment's windows, and
        determine which bytes belong to the segment. Bytes outside the segment are zeroed.
        """
        padded = np.frombuffer(bytes(self.play) + data + bytes(self.window), np.uint8)
        context = sliding_window_view(padded, self.play + self.window)[anchors]
        positions = np.arange(-self.play, self.window)
        context *= (positions >= -max_offsets[:, None]) & (
            positions < self.window - min_offsets[:, None]
        )
        offset_bounds = np.column_stack([min_offsets, max_offsets]).astype(np.uint8)
        return np.hstack(
            [context[:, self.play :], context[:, : self.play], offset_bounds]
        )

    def later_windows(self, keys: np.ndarray, locations: np.ndarray) -> np.ndarray:
        """Return the locations of windows that also occur in a segment with a smaller ``doc_id``.

        Equal windows have the same anchor offset, so each offset is sorted separately.
        """
        context = np.hstack([keys[:, self.window : -2], keys[:, : self.window]])
        min_offsets, max_offsets = keys[:, -2:].T
        duplicate_spans = []
        for offset in range(self.play + 1):
            indices = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            windows = context[
                indices, self.play - offset : self.play - offset + self.window
            ]
            order = np.argsort(windows.view(f"S{self.window}").ravel(), kind="stable")
            indices = indices[order]
            duplicates = indices[
                is_later_duplicate(
                    locations[indices], compute_lcps(windows[order]), self.window
                )
            ]
            spans = locations[duplicates]
            spans["start"] += max_offsets[duplicates] - offset
            spans["length"] = self.window
            duplicate_spans.append(spans)
        return np.concatenate(duplicate_spans)

    def windows(self, segments: DataFrame) -> DataFrame:
        """Explode segments into one suffix row per window."""
        max_offset = F.conv(F.hex(F.substring("key", self.key_width, 1)), 16, 10).cast(
            "int"
        )
        context = F.concat(
            F.substring("key", self.window + 1, self.play),
            F.substring("key", 1, self.window),
        )
        decoded_df = segments.withColumn(
            "key", F.substring(context, self.play - max_offset + 1, "length")
        )
        shifts = F.explode(F.sequence(F.lit(0), F.col("length") - self.window))
        return decoded_df.withColumn("shift", shifts).select(
            "text_no",
            (F.col("start") + F.col("shift")).alias("start"),
            F.lit(self.window).alias("length"),
            "doc_id",
            F.substring("key", F.col("shift") + 1, self.window).alias("key"),
        )


def _hash_substrings(text: bytes, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring by combining the hashes of overlapping shorter ones."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(text) - width + 1, f"<u{width}", text, strides=(1,))
    hashes = words.astype(np.uint64) * _HASH_MULTIPLIER
    while step := min(width, length - width):
        left = hashes[:-step]
        hashes = ((left ^ (left >> 29)) + hashes[step:]) * _HASH_MULTIPLIER
        width = width + step
    return hashes


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    chunk_bytes: int = CHUNK_BYTES,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Add ``removed``, the duplicate spans in each text's UTF-8 bytes, and ``kept``, the rest.

    A byte is removed if it lies in a ``min_length``-byte substring that also occurs in the original
    text of a document with a smaller ``doc_id``. Matches never cross document boundaries, and
    repeats within a document are ignored. ``removed`` lists maximal spans by 0-based ``start`` and
    ``length``. A span can begin or end inside a multi-byte character, so ``kept`` is binary.

    A null text is treated as empty, and a null ``doc_id`` sorts last. Rows with the same ``doc_id``
    are not deduplicated against each other and are all returned. Empty input returns no rows. Other
    columns are preserved unless they share a name with an output column. Very long texts are
    searched in full, and ``chunk_bytes`` and ``run_length`` do not affect the result.
    """
    if not 1 <= min_length <= 60_000:
        raise ValueError(f"min_length must be between 1 and 60000, not {min_length}")
    repeats_df = _find_repeats_by_text(
        docs, Segmenter(min_length), chunk_bytes, run_length
    )

    def build_removed_column(lookup_row: Column) -> dict[str, Column]:
        num_bytes = F.length(text_bytes())
        is_duplicate = (id_nulls_last() > lookup_row["doc_id"]) & (
            num_bytes >= min_length
        )
        full_span = F.array(
            F.struct(F.lit(0).alias("start"), num_bytes.alias("length"))
        )
        no_spans = F.array().cast(_REMOVED_SPANS_TYPE)
        return {
            "removed": F.coalesce(
                F.when(is_duplicate, full_span), lookup_row["removed"], no_spans
            )
        }

    annotated_df = extend_by_lookup(
        docs, text_digest(), repeats_df, build_removed_column
    )
    return annotated_df.withColumn(
        "kept", _remove_spans(text_bytes(), F.col("removed"))
    )


def _find_repeats_by_text(
    docs: DataFrame, segmenter: Segmenter, chunk_bytes: int, run_length: int
) -> DataFrame:
    """Return each distinct text's ``digest``, smallest ``doc_id`` and that row's ``removed`` spans."""
    segments_schema = "segments array<struct<start int, length int, key binary>>"
    segmented_df = with_fingerprint_counts(
        docs,
        segmenter.fingerprints,
        segmenter.shared_segments,
        segments_schema,
        chunk_bytes,
    )
    # Keep the digest only on each text's first row. The outer explode ensures every text has one.
    exploded_df = segmented_df.select(
        "*", F.posexplode_outer("segments").alias("place", "segment")
    )
    digest = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("digest")).alias("digest")
    with save_and_release_shuffles(
        exploded_df.select(digest, "doc_id", "text_no", "segment.*")
    ) as staged:
        texts = save_and_release_shuffles(
            staged.rows.select("digest", "doc_id", "text_no").dropna()
        )
        segments = staged.rows.drop("digest").filter(F.col("key").isNotNull())
        runs = sort_runs(
            segments, staged.count, segmenter.key_width, segmenter.anchor, run_length
        )
    with runs:
        anchor_search = PrefixGroupSearch(segmenter.anchor, segmenter.later_windows)
        segment_pass = merge_ranges(runs.rows, segmenter.key_width, anchor_search)

    windows = segmenter.windows(segment_pass.rows.filter(F.col("key").isNotNull()))
    estimated_rows = segment_pass.metrics["keys"] * (segmenter.play // 2 + 1)
    with sort_runs(
        windows, estimated_rows, segmenter.window, segmenter.window, run_length
    ) as runs:
        window_pass = merge_ranges(runs.rows, segmenter.window)
    with texts, segment_pass, window_pass:
        spans = segment_pass.rows.unionByName(window_pass.rows).filter(
            F.col("key").isNull()
        )
        joined_df = texts.rows.join(_collect_spans_by_text(spans), "text_no", "left")
        return save_and_release_shuffles(
            joined_df.select("digest", "doc_id", "removed")
        ).rows


def _collect_spans_by_text(spans: DataFrame) -> DataFrame:
    def collect_spans(chunk: pa.Table) -> pa.Table:
        merged = merge_spans(chunk)
        starts, counts = find_runs(merged["text_no"].to_numpy())
        removed = to_lists(merged.drop_columns("text_no").to_struct_array(), counts)
        return pa.table({"text_no": merged["text_no"].take(starts), "removed": removed})

    chunk_id = F.shiftright("text_no", POSITION_BITS).alias("chunk")
    by_chunk = spans.select(chunk_id, "text_no", "start", "length").groupBy("chunk")
    return by_chunk.applyInArrow(
        collect_spans, f"text_no bigint, removed {_REMOVED_SPANS_TYPE}"
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. Joining them as strings does not alter them."""

    def concat_gaps(content: Column, sorted_spans: Column) -> Column:
        def get_gap(index: Column) -> Column:
            prev_span = F.get(sorted_spans, index - 1)
            next_span = F.get(sorted_spans, index)
            start = F.coalesce(prev_span["start"] + prev_span["length"], F.lit(0))
            end = F.coalesce(next_span["start"], F.length(content))
            return F.substring(content, start + 1, end - start).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(sorted_spans)), get_gap), ""
        )

    return let(
        data,
        lambda content: let(
            spans, lambda sorted_spans: concat_gaps(content, sorted_spans)
        ),
    ).cast("binary")
