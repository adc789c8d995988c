"""Estimate the accuracy of labelling rules without ground truth (Dawid and Skene, 1979).

Each document has a latent class, good or bad. Conditional on that class, each rule votes good, votes
bad or abstains with its own probabilities. Expectation-maximisation needs only the document count
for each combination of votes, a table whose size is independent of the corpus size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = -1, 0, 1

# Pseudo-counts per rule and class for correct, abstaining and incorrect votes. They prevent zero
# probabilities, and label switching between the two classes in a small or uniform corpus.
_PRIOR_VOTES = {1: 4.0, 0: 2.0, -1: 1.0}
_PRIOR_DOCUMENT_COUNT = sum(_PRIOR_VOTES.values())
_TOLERANCE = 1e-7

VoteCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: ``chances[rule][label, vote]`` is P(vote | true label) for that rule."""

    good_share: float
    chances: list[dict[tuple[int, int], float]]

    def accuracies(self) -> list[float]:
        """Return each rule's probability of being correct when it does not abstain."""
        class_priors = {GOOD: self.good_share, BAD: 1 - self.good_share}

        def marginal_prob(vote_probs: dict, agreement: int) -> float:
            return sum(
                prior * vote_probs[label, label * agreement]
                for label, prior in class_priors.items()
            )

        return [
            marginal_prob(probs, 1)
            / (marginal_prob(probs, 1) + marginal_prob(probs, -1))
            for probs in self.chances
        ]

    def posterior(self, votes: tuple[int, ...]) -> float:
        """Return the probability that a document with these votes is good."""
        log_likelihood_ratio = sum(
            self._evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return 1 / (1 + exp(-self._prior_log_odds() - log_likelihood_ratio))

    def posterior_column(self, votes: Column) -> Column:
        """Return ``posterior`` as a column expression over an array of votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule in range(len(self.chances)):
            log_ratios = F.lit(
                [self._evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += log_ratios[votes[rule] - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule: int, vote: int) -> float:
        return log(self.chances[rule][GOOD, vote] / self.chances[rule][BAD, vote])


def fit_label_model(vote_counts: VoteCounts, num_rules: int) -> LabelModel:
    """Run expectation-maximisation from a soft majority vote until the posteriors converge."""
    vote_counts = dict(sorted(vote_counts.items()))
    posteriors = {votes: 1 / (1 + exp(-sum(votes))) for votes in vote_counts}
    while True:
        model = _maximization_step(vote_counts, posteriors, num_rules)
        previous, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in vote_counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < _TOLERANCE
            for votes in vote_counts
        ):
            return model


def _maximization_step(
    vote_counts: VoteCounts, posteriors: Mapping[tuple, float], num_rules: int
) -> LabelModel:
    class_counts = dict.fromkeys((GOOD, BAD), _PRIOR_DOCUMENT_COUNT)
    pseudo_counts = {
        (label, label * agreement): n
        for label in class_counts
        for agreement, n in _PRIOR_VOTES.items()
    }
    rule_counts = [dict(pseudo_counts) for _ in range(num_rules)]
    for votes, count in vote_counts.items():
        expected_good = count * posteriors[votes]
        for label, weight in ((GOOD, expected_good), (BAD, count - expected_good)):
            class_counts[label] += weight
            for rule, vote in enumerate(votes):
                rule_counts[rule][label, vote] += weight
    vote_probs = [
        {key: n / class_counts[key[0]] for key, n in counts.items()}
        for counts in rule_counts
    ]
    return LabelModel(class_counts[GOOD] / sum(class_counts.values()), vote_probs)
