"""Quality filtering by weak supervision, using only Spark SQL functions.

Requiring every rule to pass would drop good documents that fail a single check. Instead, each rule
is a labelling function that votes or abstains. Rule accuracies are estimated from their agreement
across the corpus, and a document is kept if the label model predicts that it is likely to be good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, struct, when

from tableferry.errors import InvalidArgument
from tableferry.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from tableferry.llm.text_stats import compute_text_statistics
from tableferry.scratch import materialize

# The model is fitted on one count per vote pattern, so there are at most 3**MAX_RULES counts.
MAX_RULES = 12


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates on the columns of :func:`.text_stats.compute_text_statistics`.

    The rule votes ``BAD`` if ``bad`` is true, otherwise ``GOOD`` if ``good`` is true, and abstains
    if neither is.
    """

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)

    @classmethod
    def few(
        cls,
        name: str,
        numerator: str,
        denominator: str,
        good_below: float,
        bad_above: float,
    ) -> QualityRule:
        """Create a rule that favours a low ratio of ``numerator`` to ``denominator``."""
        return cls(
            name,
            f"{numerator} < {good_below} * {denominator}",
            f"{numerator} > {bad_above} * {denominator}",
        )


PROSE_RULES = (
    QualityRule.few("symbols", "n_symbols", "n_words", 0.01, 0.1),
    QualityRule.few("non_letters", "n_non_letters", "word_chars", 0.06, 0.1),
    QualityRule.few("capitals", "n_capitals", "word_chars", 0.08, 0.3),
    QualityRule.few("noisy_words", "n_noisy_words", "n_words", 0.05, 0.2),
    QualityRule.few("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    QualityRule.few("repeated_words", "n_repeat_words", "n_words", 0.1, 0.3),
    QualityRule.few("unfinished_lines", "n_lines - n_ended_lines", "n_lines", 0.1, 0.5),
    QualityRule(
        "word_length",
        good="n_words > 0 AND word_chars BETWEEN 4 * n_words AND 8 * n_words",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
)


def fit_label_model(
    statistics: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of ``statistics``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise InvalidArgument(f"give 1 to {MAX_RULES} rules, not {len(rules)}")
    patterns = statistics.groupBy(array(*(rule.vote for rule in rules))).count()
    counts = {tuple(votes): count for votes, count in sorted(patterns.collect())}
    return LabelModel.fit(counts, len(rules))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    *,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics and quality filter result.

    Additional columns:

    - ``base_failed``: the text has fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` of them are in repeated runs. These hard filters override all votes.
    - ``kept``: the text passes the hard filters and ``probability`` is at least
      ``min_probability``.
    - ``probability``: the probability that the text is good, given the votes. The model is fitted
      on all rows that pass the hard filters, since those are the rows it decides on.
    - ``votes``: one field per rule, with 1 for good, -1 for bad and 0 for an abstention.

    Null or empty texts have no words, and long texts are never truncated. Every row is scored
    individually and returned, whether its id is null, duplicated or unique. Other columns are
    ignored, and empty input returns no rows. The texts are read once and never shuffled.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    statistics = materialize(compute_text_statistics(docs))
    model = fit_label_model(statistics.filter(~base_failed), rules)
    probability = model.probability([rule.vote for rule in rules])
    return statistics.select(
        "*",
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("probability"),
        struct(*(rule.vote.alias(rule.name) for rule in rules)).alias("votes"),
    )
