import random
from collections import Counter

import pytest

from forgelens.llm import plans
from forgelens.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from forgelens.llm.quality_rules import RULES, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows, collect_dicts

RESULT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_metrics(rows):
    for doc_id, text, *_ in rows:
        text = text or ""
        words = [word.decode() for word in text.encode().split()]
        lines = [line for line in text.split("\n") if line.encode().split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
        yield (
            doc_id,
            len(words),
            sum(map(len, words)),
            sum(character in "#*$%&|<>" for character in text),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(words) < 50 or 2 * len(repeated_positions) > len(words),
        )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = [0.97, 0.9, 0.8, 0.65, 0.6]
    vote_counts = Counter()
    for _ in range(40_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        vote_counts[
            tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)
        ] += 1
    model = fit_label_model(vote_counts, 5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    # One high-accuracy rule outweighs two low-accuracy rules.
    assert model.posterior((BAD, ABSTAIN, ABSTAIN, GOOD, GOOD)) < 0.5


def test_sample_metrics_match_reference_and_predictions_match_labels(
    spark, sample, sample_texts, sample_quality
):
    rows = collect_dicts(plans.quality_verdicts(spark, sample))
    assert_rows(rows, reference_quality_metrics(sample_texts), *RESULT_COLUMNS)
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    for label in (0, 1):
        label_rows = [
            r
            for r in rows
            if not r["base_failed"] and sample_quality.get(r["doc_id"]) == label
        ]
        assert (
            sum(row["kept"] == label for row in label_rows)
            >= 0.95 * len(label_rows)
            > 0
        )


@pytest.mark.parametrize("spoilt", [0, 30])
def test_single_negative_vote_does_not_drop_good_document(spark, spoilt):
    unpunctuated = prose(0).replace(".", "")
    # Deliberately corrupt the text with symbols.
    corrupted_texts = [prose(n).replace(" ", "### ") for n in range(spoilt)]
    docs = make_documents_df(
        spark, [unpunctuated, *map(prose, range(1, 100)), *corrupted_texts]
    )
    rows = collect_dicts(evaluate_quality(docs).orderBy("doc_id"))
    assert rows[0]["votes"].count(BAD) == 1
    assert [row["kept"] for row in rows] == [True] * 100 + [False] * spoilt
    model = fit_label_model(Counter(tuple(row["votes"]) for row in rows), len(RULES))
    assert rows[0]["quality_probability"] == pytest.approx(
        model.posterior(rows[0]["votes"])
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(2)
    fragments = ["a", "a", "b", "é😀", "#", " ", " ", " ", "\n", "\r\n", "\xa0", "\0"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 70))) for n in range(10, 300)]
    half_repeated = " ".join(["x y z"] * 10 + [f"w{n}" for n in range(30)])
    rows += [*EDGE_CASE_ROWS, (8, half_repeated), (9, "a a a a")]
    result_df = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows(result_df, reference_quality_metrics(rows), *RESULT_COLUMNS)


def test_handles_empty_input(spark):
    assert collect_dicts(evaluate_quality(make_documents_df(spark, []))) == []
