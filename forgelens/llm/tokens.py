"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgelens.llm.arrays import (
    from_blocks,
    slice_batches_by_bytes,
    parent_indices,
    concat_ranges,
    to_blocks,
)
from forgelens.llm.frames import text_bytes
from forgelens.llm.sharing import broadcast_with_code

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, copy bigint"
)
_BYTES_PER_BATCH = 4 << 20
_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 500
# A rare word inserted between the words of one tokenizer call, to delimit their ids.
_WORD_SEPARATOR = b" \x01 "
# Contains every ASCII whitespace character, next to the kinds of text that tokenizers special-case.
_WHITESPACE_TEST_TEXT = b" One  two's\t3 4\n\n. ,\r\nfive\x0b(six)\x0cseven "


class Encoder:
    """Encodes binary arrays of UTF-8 texts to packed token ids.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so
    each word is tokenized once and cached for later texts. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = (
            self._ids(text)
            for text in (_WHITESPACE_TEST_TEXT, *_WHITESPACE_TEST_TEXT.split())
        )
        self.by_word = np.array_equal(text_ids, np.concatenate(word_ids))
        self._gap = self._ids(_WORD_SEPARATOR)
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.by_word:
            return self._one_by_one(texts)
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the small side (this batch's words) and probe it with the cache.
        matches = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        word_batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        all_ids = pa.concat_arrays(
            [self._known_ids, *map(self._merge_words, word_batches)]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _merge_words(self, words: pa.Array) -> pa.Array:
        """Tokenize the words in a single call, which takes half the time of one call per word.

        Falls back to one call per word if a word contains the separator's token id.
        """
        ids = self._ids(_WORD_SEPARATOR.join([*words.to_pylist(), b""]))
        separator_indices = np.flatnonzero(np.isin(ids, self._gap))
        if len(self._gap) == 1 and len(separator_indices) == len(words):
            return to_blocks(
                np.delete(ids, separator_indices),
                np.diff(separator_indices, prepend=-1) - 1,
            )
        return self._one_by_one(words)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text.as_py()).tobytes() for text in texts], pa.binary()
        )


def tokenize_into_pieces(
    docs_df: DataFrame,
    max_length: int,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` and ``copy``.

    A document is encoded as its token ids followed by ``eos_id``, so a null or empty text has
    length 1. Only documents longer than ``max_length`` are split, into full pieces and a remainder.
    ``start`` is the piece's token offset in the document, and ``ids`` holds its tokens as
    little-endian unsigned 32-bit integers. Every input row is a document, even if its ``doc_id`` is
    null or duplicated. ``copy`` numbers the rows of a partition with the same id and text, from 0.
    These rows are interchangeable, so a retried task gives the same pieces in any input order.

    The tokenizer is broadcast to executors. By default it is read from ``TOKENIZER_DIR``.
    """
    if max_length < 1:
        raise ValueError(f"capacity must be at least 1, not {max_length}")
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    # Workers keep broadcast values between tasks, so the word cache is reused too.
    encoder_bc = broadcast_with_code(
        docs_df.sparkSession, Encoder(tokenizer_path.read_text(encoding="utf-8"))
    )
    eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark gives a task one core, so the tokenizer must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        hash_counts = Counter()
        for batch in slice_batches_by_bytes(batches, "text", _BYTES_PER_BATCH):
            ids = pc.binary_join_element_wise(
                encoder_bc.value.encode(batch["text"]), eos_bytes, b""
            )
            yield _build_piece_batch(
                batch["doc_id"],
                _assign_copy_numbers(batch["identity"], hash_counts),
                ids,
                max_length,
            )
            pa.default_memory_pool().release_unused()

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
    )
    return texts_df.withColumn("identity", F.xxhash64("doc_id", "text")).mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def _assign_copy_numbers(row_hashes: pa.Array, hash_counts: Counter) -> pa.Array:
    copy_numbers = []
    for row_hash in row_hashes.to_numpy().tolist():
        copy_numbers.append(hash_counts[row_hash])
        hash_counts[row_hash] += 1
    return pa.array(copy_numbers, pa.int64())


def _build_piece_batch(
    doc_ids: pa.Array, copy_numbers: pa.Array, encoded_docs: pa.Array, max_length: int
) -> pa.RecordBatch:
    ids, doc_lengths = from_blocks(encoded_docs, TOKEN_ID_DTYPE)
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        max_length, doc_lengths[doc_indices] - piece_indices * max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": to_blocks(ids, lengths),
            "copy": copy_numbers.take(doc_indices),
        }
    )
