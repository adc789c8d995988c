from itertools import pairwise, product

import numpy as np
import pytest

from forgelens.llm import line_quality, plans
from forgelens.llm.crf import Crf, fit_crf
from forgelens.llm.line_quality import fit_line_quality, score_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows, make_df, collect_dicts

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic text degraded with uppercasing and pipe separators."""
    return prose(seed, num_words).upper().replace(" ", " | ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n) if n % 2 else f"{prose(n, 5)}\n{make_low_quality_text(n)}")
        for n in range(10, 130)
    ]
    labels = [(n, n % 2) for n in range(10, 140)] + [
        (1, 0),
        (5, 1),
        (5, 1),
        (6, None),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    return fit_line_quality(docs_df, make_df(spark, LABEL_SCHEMA, labels))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 7, 2, 5])
    features = rng.normal(size=(lengths.sum(), 3))
    crf = Crf(rng.normal(size=3), rng.normal(size=(2, 2)))
    positive_probs = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for scores in np.split(features @ crf.weights, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        potentials = np.exp(
            [p @ scores + sum(crf.transitions[t] for t in pairwise(p)) for p in paths]
        )
        positive_probs.extend(potentials @ paths / potentials.sum())
        log_partition += np.log(potentials.sum())
        for path, probability in zip(paths, potentials / potentials.sum()):
            for transition in pairwise(path):
                transition_counts[transition] += probability
    marginals = crf.marginals(features, lengths)
    assert marginals.positive == pytest.approx(positive_probs)
    assert marginals.transitions == pytest.approx(transition_counts)
    assert marginals.log_partition == pytest.approx(log_partition)


def test_fitted_crf_labels_zero_feature_positions_from_neighbors():
    labels = np.repeat(np.arange(40) % 2, 5)
    features = (2.0 * labels - 1)[:, None] * (np.arange(200) % 5 != 2)[:, None]
    crf = fit_crf(features, np.full(40, 5), labels)
    assert (crf.marginals(features, np.full(40, 5)).positive.round() == labels).all()


def test_predicts_holdout_labels_on_sample_data(
    spark, sample, sample_rows, sample_quality
):
    rows = collect_dicts(plans.quality_scores(spark, sample))
    assert len(rows) == len(sample_rows)
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows
    )
    for label in (0, 1):
        holdout_rows = [
            r
            for r in rows
            if r["held_out"] and sample_quality.get(r["doc_id"]) == label
        ]
        assert (
            sum(row["predicted"] == label for row in holdout_rows)
            >= 0.9 * len(holdout_rows)
            > 0
        )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        text.replace("\n", " ")
        for text in (
            prose(1),
            prose(2),
            make_low_quality_text(3, 20),
            make_low_quality_text(4, 20),
        )
    ]
    (row,) = collect_dicts(
        score_quality(make_documents_df(spark, ["\n".join(lines)]), model)
    )
    assert [round(score) for score in row["line_scores"]] == [1, 1, 0, 0]
    weights = [len(line.replace(" ", "")) for line in lines]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=weights)
    )


def test_training_sample_respects_document_and_line_limits(spark):
    docs_df = make_documents_df(spark, ["a\nb\nc"] * 50)
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, 1) for n in range(50)])
    assert (
        line_quality._sample_training_data(docs_df, labels_df, 4, 100)[1].tolist()
        == [3] * 4
    )
    assert (
        line_quality._sample_training_data(docs_df, labels_df, 40, 10)[1].tolist()
        == [3] * 3
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [*EDGE_CASE_ROWS, (9, "A | B | C |\n" * 30_000)]
    result_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    expected = [(n, 0) for n in (1, 2, 3, 9, None)] + [
        (n, 1) for n in (4, 5, 5, 6, None)
    ]
    assert_rows(result_df, expected, "doc_id", "predicted")
    assert conflicting_columns_preserved(result_df, "score")


def test_empty_training_data_gives_neutral_line_scores(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_line_quality(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert collect_dicts(score_quality(empty_df, untrained_model)) == []
    scored_df = score_quality(make_documents_df(spark, ["word", None]), untrained_model)
    assert_rows(scored_df, [(0.5, 1), (0.0, 0)], "score", "predicted")
