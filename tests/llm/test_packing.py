import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgelens.llm import packing, plans
from forgelens.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows, collect_dicts


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_chunks(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), encode_token_ids(chunk)


def validate_and_count_sequences(rows, capacity=2048) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_replaces_smallest_item_with_better_fitting_pair():
    # Greedy packing alone would give 5 + 4, 4 + 3 + 2 and a third bin.
    assert packing.best_two_fit([5, 4, 4, 3, 2, 2], 10) == [[0, 3, 4], [1, 2, 5]]


def test_does_not_pair_item_with_itself():
    assert packing.best_two_fit([8, 5, 3], 14) == [[0, 1], [2]]


def test_rejects_oversized_item():
    with pytest.raises(ValueError, match="does not fit"):
        packing.best_two_fit([11], 10)


@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_item_is_packed_once_within_capacity(lengths):
    bins = packing.best_two_fit(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 30 for items in bins)


@pytest.mark.parametrize(
    "name, by_word", [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_encoding_matches_full_text_tokenization(name, by_word):
    encoder = Encoder(get_tokenizer_path(name).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    assert encoder.by_word == by_word
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0́\0\1aEΣİß1.漢😀",
        "'s",
        "<|endoftext|>",
        "word",
    ]

    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=12).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        expected = [
            encode_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts).cast(pa.binary())).to_pylist() == expected

    assert_encodings_match()


def test_sample_packs_within_one_percent_of_lower_bound(spark, sample, sample_texts):
    rows = collect_dicts(plans.packed_sequences(spark, sample))
    expected = [
        (*chunk_fields, zlib.crc32(ids))
        for *chunk_fields, ids in reference_chunks(sample_texts)
    ]
    assert_rows(rows, expected, "doc_id", "piece", "start", "length", "ids_crc32")
    assert validate_and_count_sequences(rows) <= 1.01 * ceil(
        sum(row["length"] for row in rows) / 2048
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = collect_dicts(
        packing.pack_documents(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
        )
    )
    assert_rows(
        rows,
        reference_chunks(EDGE_CASE_ROWS),
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
    )
    validate_and_count_sequences(rows)


def test_packs_multiple_pools_with_skewed_doc_id(spark, monkeypatch, configure):
    monkeypatch.setattr(packing, "POOL_SIZE", 20)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    input_rows = [(n, prose(n, n % 9 + 1)) for n in range(100)] + [
        (7, "the same")
    ] * 200
    chunks_df = packing.pack_documents(
        make_documents_df(spark, input_rows), capacity=16
    )
    rows = collect_dicts(chunks_df)
    assert_rows(
        rows,
        reference_chunks(input_rows, 16),
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(packing.assemble_sequences(chunks_df))
    }
    assert len(sequences) == validate_and_count_sequences(rows, 16)
    for row in rows:
        assert sequences[row["sequence_id"]]["ids"][4 * row["offset"] :].startswith(
            row["ids"]
        )


def test_two_epochs_of_a_document_never_share_a_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_SIZE", 100)
    two_epochs_df = make_documents_df(
        spark, [(n, prose(n, n % 9 + 1)) for n in range(100)] * 2
    ).coalesce(1)
    rows = collect_dicts(packing.pack_documents(two_epochs_df, capacity=64))
    assert len(
        {(row["sequence_id"], row["doc_id"], row["piece"]) for row in rows}
    ) == len(rows)


def test_distributes_duplicates_evenly_across_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_SIZE", 100)
    rows = collect_dicts(
        packing.pack_documents(
            make_documents_df(spark, [(7, "the same")] * 300).coalesce(1)
        )
    )
    assert list(Counter(row["sequence_id"] for row in rows).values()) == [100, 100, 100]


def test_packs_distinct_texts_with_same_doc_id_in_batches(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(packing, "POOL_SIZE", 20)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    input_rows = [(7, "same" + " " * n) for n in range(200)]
    rows = collect_dicts(packing.pack_documents(make_documents_df(spark, input_rows)))
    assert len(rows) == 200 and validate_and_count_sequences(rows) == 3


def test_handles_empty_input(spark):
    assert collect_dicts(packing.pack_documents(make_documents_df(spark, []))) == []
