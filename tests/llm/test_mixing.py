from collections import Counter, defaultdict
from itertools import cycle

import pytest

from forgelens.llm import plans
from forgelens.llm.mixing import plan_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.frames import collect_multiset, collect_dicts


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, remaining_budget = (
        dict(zip(sorted_sources, cycle([3, 1, 2]))),
        {},
        1.5 * sum(sizes.values()),
    )
    while True:
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 2 * sizes[source]]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_standard_mix(report: list[dict], rows: list[tuple]) -> None:
    expected_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert collect_multiset(report, "doc_id", "size", "source") == Counter(
        expected_sizes
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, size_by_doc_id = by_source[source], Counter()
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
            )
            size_by_doc_id[row["doc_id"]] += row["size"]
        deviation = abs(sum(row["taken"] for row in source_rows) - target)
        assert deviation <= max(size_by_doc_id.values()) / 2 + 1e-6


def test_sample_meets_targets_regardless_of_partitioning(spark, sample, sample_rows):
    report = collect_dicts(plans.source_mix(spark, sample))
    assert_standard_mix(
        report, [(r["doc_id"], r["text"], r["source"]) for r in sample_rows]
    )
    repartitioned_df = plans.read_corpus_table(spark, sample).repartition(5)
    assert collect_multiset(
        plans.plan_standard_mix(repartitioned_df).report()
    ) == collect_multiset(report)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources = ["a"] * 10 + ["b"] * 70 + ["c"] * 300 + ["unweighted"] * 20
    docs = make_documents_df(
        spark, [(n, "word", None, source) for n, source in enumerate(sources)]
    )
    # Splitting 400 words equally puts source a over its cap; redistributing the excess caps b too.
    mixes = [
        plan_mix(docs, {"a": 1, "b": 1, "c": 1}, seed=seed).sample(docs)
        for seed in (0, 1)
    ]
    assert collect_multiset(mixes[0], "source") == {
        ("a",): 20,
        ("b",): 140,
        ("c",): 240,
    }
    assert collect_multiset(mixes[0], "doc_id") != collect_multiset(mixes[1], "doc_id")


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = make_documents_df(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    assert collect_multiset(
        plan_mix(docs, [1], budget=9, max_epochs=3).report(), "copies"
    ) == {(3,): 2}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, None, None, "wordless"),
        (9, "x", None, ""),
        (10, "y z", None, "😀"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    mix = plans.plan_standard_mix(docs)
    report = collect_dicts(mix.report())
    mixed_df = mix.sample(docs)
    assert_standard_mix(
        report, [(doc_id, text, source) for doc_id, text, _, source in rows]
    )
    assert mixed_df.columns == docs.columns and conflicting_columns_preserved(mixed_df)
    assert mixed_df.count() == sum(row["copies"] for row in report)


def test_handles_empty_input(spark):
    assert (
        collect_dicts(plans.plan_standard_mix(make_documents_df(spark, [])).report())
        == []
    )
