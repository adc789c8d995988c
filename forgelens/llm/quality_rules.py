"""Quality filtering by weak supervision, in built-in functions only.

Rules of thumb vote for or against a document, or abstain. Instead of demanding that all of them
pass, a label model learns from their agreement how reliable each is, and weighs the votes into the
probability that the document is good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.frames import text_or_empty
from forgelens.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from forgelens.llm.text_measures import compute_text_measures
from forgelens.store.scratch import materialize

# Bounds the table of vote combinations, which has at most 3 ** rules rows.
MAX_RULES = 12


@dataclass(frozen=True)
class QualityRule:
    """A vote on the ratio of two measures.

    It is good within ``typical`` and bad outside ``tolerable``. In between, or if the ratio is
    undefined, the rule abstains. A rule without a typical range never votes good.
    """

    name: str
    count: str
    per: str
    tolerable: tuple[float, float]
    typical: tuple[float, float] | None = None

    def vote(self) -> Column:
        ratio = F.try_divide(self.count, self.per)
        vote = F.when(~ratio.between(*self.tolerable), BAD)
        if self.typical:
            vote = vote.when(ratio.between(*self.typical), GOOD)
        return vote.otherwise(ABSTAIN)


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.1), (0, 0.02)),
    QualityRule(
        "unusual_characters", "n_unusual_chars", "word_chars", (0, 0.1), (0, 0.04)
    ),
    QualityRule("capitals", "n_capitals", "word_chars", (0, 0.3), (0, 0.1)),
    QualityRule("word_length", "word_chars", "n_words", (3, 10)),
    QualityRule("sentences", "n_sentence_ends", "n_words", (0.01, 0.5), (0.03, 0.25)),
    QualityRule("stop_words", "n_stop_words", "n_words", (0.04, 0.7), (0.1, 0.6)),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", (0, 0.5)),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.3)),
)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Each ``doc_id`` with the measures of its whole text, and ``votes`` in the rules' order."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    measured = docs.select(
        "doc_id", F.inline(F.array(compute_text_measures(text_or_empty())))
    )
    return measured.withColumn("votes", F.array(*(rule.vote() for rule in rules)))


def fit_label_model_from_votes(
    voted: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Fit the label model to the votes on all documents."""
    tally = voted.groupBy("votes").count().collect()
    return fit_label_model({tuple(votes): count for votes, count in tally}, len(rules))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """The rows of ``cast_votes``, with ``quality_probability``, ``base_failed`` and ``kept``.

    A document fails outright with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in repeated phrases. Any other is kept if its probability of
    being good is ``min_probability`` or more.

    A null or empty text has all counts 0 and fails outright. Every row is judged and counts in the
    fit, even if it is repeated or its ``doc_id`` is null. An empty table gives no rows, and other
    columns are ignored. Every text, however long, is read once; only counts of votes are shuffled.
    """
    voted = materialize(apply_quality_rules(docs, rules))
    probability = fit_label_model_from_votes(voted, rules).posterior_column(
        F.col("votes")
    )
    words = F.col("n_words")
    repeated = F.col("n_repeat_words")
    failed = (words < min_words) | (100 * repeated > max_repeat_percent * words)
    judged = voted.withColumns(
        {"quality_probability": probability, "base_failed": failed}
    )
    kept = ~F.col("base_failed") & (F.col("quality_probability") >= min_probability)
    return judged.withColumn("kept", kept)
