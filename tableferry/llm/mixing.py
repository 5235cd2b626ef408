"""Sample a corpus to target mixture weights using hierarchical token budgets.

The budget is split by weight among the top-level nodes, then recursively among their children. Each
node is capped at its subtree's capacity. Any excess is redistributed to its siblings first, and
falls back to its ancestors only when the siblings are also at capacity. Each leaf then samples its
documents epoch by epoch, in a seeded order, until its budget is exhausted.

Only token counts are shuffled. Full documents are joined to a lookup table with one row per leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tableferry.errors import InvalidArgument
from tableferry.llm.text_stats import word_count
from tableferry.names import column
from tableferry.operators.ordered import OrderedRows
from tableferry.scratch import ScratchDirectory, materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a grouping column and the weights of its values.

    Weights are relative to the siblings present in the data. Unlisted values and nulls get the
    weight ``other``. A zero-weight node gets no budget, even if all other nodes are exhausted.
    """

    name: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if min([self.other, *self.weights.values()]) < 0:
            raise InvalidArgument(f"the weights of {self.name} must not be negative")

    def weight_of(self, value: Column) -> Column:
        """Look up the weight for ``value``, defaulting to ``other``."""
        if not self.weights:
            return lit(float(self.other))
        keys = list(self.weights)
        weights = list(map(float, self.weights.values()))
        configured_weight = try_element_at(
            map_from_arrays(lit(keys), lit(weights)), value
        )
        return coalesce(configured_weight, lit(float(self.other)))


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    Attributes:
        levels: the hierarchy from top to bottom, such as domain, language and source.
        tokens: total token budget. Defaults to ``share`` times the corpus token count.
        max_epochs: maximum number of times a document may be used.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.tokens or 0, self.share) < 0
        ):
            raise InvalidArgument(
                "a mixture needs a level, an epoch and no negative budget"
            )


def sample_mixture(
    docs_df: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch`` in which it is used.

    ``token_count`` is the document size and defaults to the word count of its text. Documents are
    never split: the one that crosses a leaf's budget is included if more than half of it fits. If
    the budget exceeds total capacity, everything available is returned. The sample depends only on
    the ids, sizes and seed, and a larger budget yields a superset.

    Null is treated as a regular level value. Null sizes and null or empty texts count as 0 tokens;
    such documents are included with the epoch or prefix they fall into. Within a leaf, rows with
    the same id, or with null ids, are included or excluded together. All columns are preserved
    except an existing ``epoch``, and empty input returns no rows.
    """
    doc_tokens = word_count(col("text")) if token_count is None else token_count
    keyed_df = docs_df.select(
        array(*(column(level.name).cast("string") for level in mixture.levels)).alias(
            "path"
        ),
        "doc_id",
        greatest(doc_tokens.cast("bigint"), lit(0)).alias("tokens"),
        struct("*").alias("row"),
    )
    # Sort key for the final, partial epoch. Order does not matter for full epochs.
    sample_key = xxhash64(lit(mixture.seed), "full_epochs", "doc_id")
    with ScratchDirectory(docs_df.sparkSession) as scratch:
        token_counts_df = scratch.stage(keyed_df.drop("row")).rows
        leaves_df = scratch.stage(
            compute_leaf_budgets(token_counts_df, mixture).select(
                "path",
                expr("budget DIV greatest(available, 1)").alias("full_epochs"),
                expr("budget % greatest(available, 1)").alias("rest"),
            )
        ).rows
        partial_epoch_df = token_counts_df.join(
            leaves_df.filter(col("rest") > 0), "path"
        ).withColumn("draw", sample_key)
        within_budget_df = (
            OrderedRows.of(partial_epoch_df, key=["path"], order=["draw", "tokens"])
            .running_total("through", col("tokens"))
            .rows.filter(2 * col("through") - col("tokens") < 2 * col("rest"))
        )
        cutoffs_df = within_budget_df.groupBy("path").agg(
            F.max("draw").alias("last_draw")
        )
        plan_df = materialize(leaves_df.join(cutoffs_df, "path", "left"))
    n_epochs = col("full_epochs") + when(sample_key <= col("last_draw"), 1).otherwise(0)
    output_cols = (
        col("row")[name].alias(name) for name in docs_df.drop("epoch").columns
    )
    epoch_col = explode(sequence(lit(0), n_epochs.cast("int") - 1)).alias("epoch")
    return (
        keyed_df.join(plan_df, "path")
        .filter(n_epochs > 0)
        .select(*output_cols, epoch_col)
    )


def compute_leaf_budgets(token_counts_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each leaf's ``path``, ``available`` token count and allocated ``budget``.

    ``token_counts_df`` has the columns ``path`` (an array with one value per level) and ``tokens``.
    """
    leaf_totals_df = token_counts_df.groupBy("path").agg(
        F.sum("tokens").alias("available")
    )
    staged = ScratchDirectory(token_counts_df.sparkSession).stage(
        leaf_totals_df, tokens=F.sum("available")
    )
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = mixture.share * (staged.metrics["tokens"] or 0)
    weights = [
        level.weight_of(col("path")[i]) for i, level in enumerate(mixture.levels)
    ]
    has_positive_weight = array_min(array(*weights)) > 0
    capacity = when(
        has_positive_weight, col("available") * mixture.max_epochs
    ).otherwise(0)
    budgets_df = None
    for depth, weight in enumerate(weights):
        nodes_df = (
            staged.rows.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("available").alias("available"), F.sum(capacity).alias("supply"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("shared", lit(float(total_budget)))
        else:
            nodes_df = nodes_df.join(
                budgets_df.select("path", "budget").toDF("parent", "shared"), "parent"
            )
        budgets_df = _allocate_budgets(nodes_df)
    return budgets_df.select(
        "path", "available", F.round("budget").cast("bigint").alias("budget")
    )


def _allocate_budgets(nodes_df: DataFrame) -> DataFrame:
    """Add each node's ``budget`` using weighted max-min fair allocation (water-filling).

    A node gets its weight times a rate shared by its siblings, capped at its capacity. Siblings
    saturate in order of capacity per unit weight. Each node yields a candidate rate by assuming
    that all preceding siblings are saturated. A wrong assumption can only underestimate the rate,
    so the maximum candidate is the correct one.
    """
    capacity = col("supply")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent")
    preceding_window = sibling_window.orderBy(
        try_divide(capacity, weight), "path"
    ).rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = col("shared") - zeroifnull(
        F.sum(capacity).over(preceding_window)
    )
    remaining_weight = F.sum(weight).over(sibling_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    rates_df = nodes_df.withColumn(
        "rate", when(weight > 0, remaining_budget / greatest(remaining_weight, weight))
    )
    rate = zeroifnull(F.max("rate").over(sibling_window))
    return rates_df.withColumn("budget", least(capacity.cast("double"), weight * rate))
