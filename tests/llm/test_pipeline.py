import pytest

import corpus_pipeline
from forgelens.store.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_and_count_sequences, reference_chunks
from tests.support.frames import (
    assert_rows,
    collect_multiset,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def after(spark) -> dict:
    """Run the stages in order on input with edge cases and return each output by stage name."""
    rows = [(n, prose(n), "north", "web") for n in range(10, 40)]
    rows += [
        (40, prose(40, language="east"), None, "web"),
        (41, prose(10) + " And more.", "north", "web"),
        # Fake password, used only for testing.
        (42, prose(42) + " password=hunter2hunter2", "north", "web"),
    ]
    results = {
        "input": with_conflicting_columns(
            make_documents_df(spark, rows + EDGE_CASE_ROWS)
        )
    }
    docs = results["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, ""))
    return results


def test_all_stages_except_last_preserve_schema(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert after[name].dtypes == after[
            "input"
        ].dtypes and conflicting_columns_preserved(after[name])


def test_drops_non_alphabetic_and_foreign_language_texts(after):
    dropped_ids = collect_multiset(after["input"], "doc_id") - collect_multiset(
        after["language_id"], "doc_id"
    )
    assert dropped_ids == {(doc_id,): 1 for doc_id in (1, 2, 3, 40, None)}


def test_keeps_one_document_per_duplicate_group(after):
    dropped_ids = collect_multiset(after["language_id"], "doc_id") - collect_multiset(
        after["jaccard_join"], "doc_id"
    )
    assert dropped_ids == {(doc_id,): 1 for doc_id in (5, 6, 41)}


def test_redacts_only_the_secret(after):
    texts = collect_tuples(after["jaccard_join"], "doc_id", "text")
    redacted = [
        (n, text.replace("password=hunter2hunter2", "[REDACTED]")) for n, text in texts
    ]
    expected = [(doc_id, text, len(text)) for doc_id, text in redacted]
    assert_rows(after["secret_scan"], expected, "doc_id", "text", "n_chars")


def test_upsamples_small_sources_and_packs_every_copy(after):
    mixed_rows = collect_tuples(after["source_mix"], "doc_id", "text")
    assert collect_multiset(after["source_mix"], "doc_id")[42,] == 2
    chunks = collect_dicts(after["packing"])
    assert_rows(
        chunks,
        reference_chunks(mixed_rows),
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
    )
    validate_and_count_sequences(chunks)


def test_runs_end_to_end_on_sample(spark, test_data):
    chunks = collect_dicts(corpus_pipeline.run(spark, str(test_data / "sf0.001")))
    assert (
        validate_and_count_sequences(chunks)
        <= 1.05 * sum(row["length"] for row in chunks) / 2048
    )
    assert max(collect_multiset(chunks, "doc_id", "piece").values()) == 2


def test_runs_end_to_end_on_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
