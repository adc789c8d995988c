import hashlib
import random
import re
from math import inf
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgelens.llm import plans, suffix_sort
from forgelens.llm.loser_tree import (
    compute_lcps,
    front_encode,
    front_decode,
    merge_runs,
)
from forgelens.llm.substrings import remove_repeated_substrings
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows, collect_dicts


def reference_substring_removal(rows, length=50):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [
        (inf if row[0] is None else row[0], (row[1] or "").encode()) for row in rows
    ]
    first_seen = {}
    for sort_key, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_seen.setdefault(text[start : start + length], sort_key)
    for row, (sort_key, text) in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_seen[text[start : start + length]] < sort_key:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        )
        yield row[0], spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_reference(result_df, rows, length=50):
    actual = [
        row | {"removed": [tuple(span.values()) for span in row["removed"]]}
        for row in collect_dicts(result_df)
    ]
    assert_rows(
        actual, reference_substring_removal(rows, length), "doc_id", "removed", "kept"
    )


KEY_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4).map(bytes)


@given(st.lists(st.lists(KEY_STRATEGY, max_size=9).map(sorted), min_size=1, max_size=7))
def test_front_coded_runs_merge_into_sorted_order_with_correct_lcps(runs):
    suffixes, lcps = b"", []
    for run in runs:
        matrix = np.frombuffer(b"".join(run), np.uint8).reshape(-1, 4)
        suffixes += front_encode(matrix, compute_lcps(matrix)).tobytes()
        lcps += compute_lcps(matrix).tolist()
    keys = front_decode(suffixes, lcps, 4)
    assert keys == [key for run in runs for key in run]
    order, merged_lcps = merge_runs(keys, lcps, [len(run) for run in runs])
    merged = [keys[index] for index in order]
    assert merged == sorted(keys) and sorted(order) == list(range(len(keys)))
    assert merged_lcps == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_merge_skips_known_common_prefix():
    # The second key of each run is corrupted within the prefix covered by its LCP.
    keys = [b"aaa1", b"zzz3", b"aaa2", b"!!!4"]
    assert merge_runs(keys, [0, 3, 0, 3], [2, 2]) == ([0, 2, 1, 3], [0, 3, 3, 3])


def test_sample_matches_brute_force(spark, sample, sample_texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in sample_texts}
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n, spans, kept_bytes in reference_substring_removal(sample_texts)
    ]
    assert_rows(plans.repeated_substrings(spark, sample), expected)


@pytest.mark.parametrize("length, ranges", [(7, 1000), (50, 1000), (50, 3)])
def test_handles_spliced_and_periodic_texts_with_small_chunks_and_runs(
    spark, monkeypatch, length, ranges
):
    monkeypatch.setattr(suffix_sort, "MAX_RANGES", ranges)
    rng = random.Random(length)
    base_text = "".join(rng.choices("ab\0é😀", k=900)) + "a" * 150 + "ab" * 80
    rows = []
    for doc_id in rng.sample(range(-50, 200), 80):
        starts = rng.choices(range(len(base_text)), k=rng.randint(1, 4))
        fragments = (
            base_text[start : start + rng.randint(1, length + 30)] for start in starts
        )
        rows.append((doc_id, str(doc_id).join(fragments)))
    docs = make_documents_df(spark, rows)
    result_df = remove_repeated_substrings(
        docs, length, chunk_bytes=2000, run_length=100
    )
    assert_matches_reference(result_df, rows, length)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    random_text = "".join(random.Random(1).choices("XYZ0123456789", k=100))
    rows = [*EDGE_CASE_ROWS, (9, f"<{LONG_TEXT[-49:]}>"), (10, f"<{LONG_TEXT[-50:]}>")]
    rows += [(0, LONG_TEXT[:70])]
    # Covers a match across a document boundary, a repeat within a document, and a duplicate doc_id.
    rows += [
        (11, random_text[:30]),
        (12, random_text[30:60]),
        (13, random_text + random_text),
        (13, random_text),
        (None, f"({random_text})"),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_matches_reference(result_df, rows)
    assert conflicting_columns_preserved(result_df, "removed", "kept")


def test_handles_empty_input(spark):
    assert collect_dicts(remove_repeated_substrings(make_documents_df(spark, []))) == []
