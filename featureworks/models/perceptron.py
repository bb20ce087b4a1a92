"""Batch perceptron training.

The classic online perceptron updates after every row, so it depends on row order. The batch version sums the updates
from all misclassified rows, which makes each epoch a single aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from featureworks.functions.columns import quote, quote_all
from featureworks.models.linear import LinearFunction
from featureworks.models.training import (
    WEIGHT_COLUMN,
    choose_partition_count,
    deduplicate_with_weights,
)
from featureworks.session import cached
from featureworks.sources.scratch import materialize


@dataclass(frozen=True)
class Epoch:
    """The weights after an epoch and the number of rows they classify correctly. A positive margin predicts class 1."""

    margin: LinearFunction
    correct_rows: int


def fit_perceptron(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    epochs: int = 30,
) -> list[Epoch]:
    """Train from zero weights and return the per-epoch history. The arithmetic is exact for integer inputs."""
    patterns = materialize(deduplicate_with_weights(df, [*features, label], weight))
    sign = f"if({quote(label)} = 1, 1, -1)"
    agg_exprs = [
        f"zeroifnull(sum(if((_margin > 0) = ({sign} = 1), {WEIGHT_COLUMN}, 0)))"
    ]
    for term in ("1", *quote_all(features)):
        agg_exprs.append(
            f"zeroifnull(sum(if({sign} * _margin <= 0, {WEIGHT_COLUMN} * {sign} * {term}, 0)))"
        )

    history, margin = [], LinearFunction(0, dict.fromkeys(features, 0))
    with cached(
        patterns.repartition(choose_partition_count(patterns.count()))
    ) as train_df:
        for _ in range(epochs + 1):
            # Evaluate the current weights and compute their update in a single pass.
            scored_df = train_df.selectExpr("*", f"{margin.sql()} AS _margin")
            ((correct_count, intercept_update, *weight_updates),) = (
                scored_df.selectExpr(*agg_exprs).collect()
            )
            history.append(Epoch(margin, correct_count))
            weights = {
                name: margin.weights[name] + update
                for name, update in zip(features, weight_updates)
            }
            margin = LinearFunction(margin.intercept + intercept_update, weights)
    return history[1:]


def best_epoch(history: Sequence[Epoch]) -> Epoch:
    """Return the earliest epoch with the highest accuracy. It may not be the last, as the weights need not converge."""
    return max(history, key=lambda epoch: epoch.correct_rows)
