"""A weak-supervision label model that aggregates noisy votes without ground-truth labels.

Based on Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm" (1979): voters are conditionally independent given an item's class, and each has separate
accuracies on good and bad items. Abstentions contribute no evidence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, tanh, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior for each voter, given as a pseudo-count of votes and their accuracy. It breaks the symmetry
# between the two classes and keeps small-sample estimates away from 0 and 1.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each voter's accuracy on good and bad items."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_voters: int,
        max_iterations: int = 200,
    ) -> LabelModel:
        """Fit the model to vote pattern counts using expectation-maximisation."""
        model = cls(0.5, (_PRIOR_ACCURACY,) * n_voters, (_PRIOR_ACCURACY,) * n_voters)
        for _ in range(max_iterations):
            good_counts = {
                votes: count * model.posterior(votes)
                for votes, count in pattern_counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes]
                for votes, count in pattern_counts.items()
            }
            class_prior = (sum(good_counts.values()) + 1) / (
                sum(pattern_counts.values()) + 2
            )
            previous_model = model
            model = cls(
                class_prior,
                _estimate_accuracies(good_counts, GOOD, n_voters),
                _estimate_accuracies(bad_counts, BAD, n_voters),
            )
            if math.dist(model._parameters, previous_model._parameters) < 1e-8:
                break
        return model

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that an item is good, given its votes."""
        log_likelihood_ratio = sum(
            self._evidence(voter, vote) for voter, vote in enumerate(votes)
        )
        return 0.5 + 0.5 * math.tanh((self._prior_log_odds + log_likelihood_ratio) / 2)

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return :meth:`posterior` as a Spark column expression."""
        log_odds = lit(self._prior_log_odds)
        for voter, vote in enumerate(votes):
            good_weight = self._evidence(voter, GOOD)
            bad_weight = self._evidence(voter, BAD)
            log_odds += (
                when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 0.5 + 0.5 * tanh(log_odds / 2)

    def _evidence(self, voter: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio. Voters no better than chance are ignored."""
        sensitivity = self.accuracy_on_good[voter]
        specificity = self.accuracy_on_bad[voter]
        if vote == ABSTAIN or sensitivity + specificity <= 1:
            return 0.0
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def _parameters(self) -> tuple[float, ...]:
        return (self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad)


def _estimate_accuracies(
    expected_counts: Mapping[tuple[int, ...], float], label: int, n_voters: int
) -> tuple[float, ...]:
    """Estimate each voter's accuracy on class ``label`` from its expected counts per vote pattern."""

    def estimate_accuracy(voter: int) -> float:
        n_votes = sum(
            count for votes, count in expected_counts.items() if votes[voter] != ABSTAIN
        )
        n_correct = sum(
            count for votes, count in expected_counts.items() if votes[voter] == label
        )
        return (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (n_votes + _PRIOR_VOTES)

    return tuple(map(estimate_accuracy, range(n_voters)))
