"""Tests for secret detection and redaction. All credentials in this module are fake."""

import hashlib
import random
import re
import string
from collections import Counter
from math import log2

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgelens.llm import plans
from forgelens.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    sliding_window_entropies,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows, collect_dicts

SAMPLE_SECRET = "q7Zp2LxV9bKd4RtY1mNs8HwC"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_secret_spans(text: str) -> list[tuple]:
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@given(st.text("abcdef012", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_per_window_computation(text, window):
    window_counts = (
        Counter(text[n : n + window]) for n in range(len(text) - window + 1)
    )
    expected = [
        -sum(c / window * log2(c / window) for c in w.values()) for w in window_counts
    ]
    assert list(sliding_window_entropies(text, window)) == pytest.approx(
        expected, abs=1e-9
    )


TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "=",
    ": ",
    '"',
    "AKIA",
    "Z9Z9Z9Z9",
    "0a1b2c3d4e5f",
    "é😀x",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_findings_match_reference(text):
    assert [
        span for span in SecretScanner().scan(text) if span[0] != "entropy"
    ] == reference_secret_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + "0123456789+/",
    ],
)
def test_entropy_detects_random_keys_for_each_alphabet(alphabet):
    rng, scanner = random.Random(1), SecretScanner()
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    assert sum(scanner.scan(f"é {key}.") == [("entropy", 2, 42)] for key in keys) >= 294


def test_sliding_window_detects_padded_key():
    padded = "A" * 300 + SAMPLE_SECRET + "_" * 300
    assert SecretScanner().scan(padded) == [("entropy", 0, len(padded))]


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2504e0-4f89-41d3-9a7c-b305e82c3316",
        "src/main/java/QuickBrownFoxJumpsOver2",
        "donaudampfschifffahrtsgesellschaftskapitaenswitwe",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        f"sha256-{SAMPLE_SECRET}",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert SecretScanner().scan(harmless) == []


def test_allow_list_is_configurable_and_never_suppresses_pattern_matches():
    assert SecretScanner(allow_list=[]).scan(f"sha256-{SAMPLE_SECRET}")
    assert SecretScanner(allow_list=[".*"]).scan(f"token: {SAMPLE_SECRET}") == [
        ("assign", 0, 31)
    ]


def test_sample_findings_match_reference_without_false_positives(
    spark, sample, sample_texts
):
    expected = []
    for doc_id, text in sample_texts:
        spans = reference_secret_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                bool(spans),
            )
        )
    rows = collect_dicts(plans.secret_findings(spark, sample))
    assert_rows([row | {"spans": bool(row["spans"])} for row in rows], expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} secret={SAMPLE_SECRET} end")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    findings_df = find_secrets(docs)
    start = len(LONG_TEXT) + 1
    spans = [
        [tuple(span.values()) for span in row["secrets"]]
        for row in collect_dicts(findings_df)
    ]
    expected_spans = [("assign", start, start + 31), ("entropy", start, start + 31)]
    assert sorted(spans) == [[]] * len(EDGE_CASE_ROWS) + [
        expected_spans
    ] and conflicting_columns_preserved(findings_df, "secrets")
    expected = [row[:2] for row in EDGE_CASE_ROWS] + [
        (9, f"{LONG_TEXT} [REDACTED] end")
    ]
    assert_rows(redact_secrets(docs), expected, "doc_id", "text")


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_dicts(find_secrets(empty_df))
        == collect_dicts(redact_secrets(empty_df))
        == []
    )
