"""L2-regularised logistic regression and cross-validation.

Training uses Newton's method, which converges to full precision in about ten passes over the data. A quasi-Newton
method needs a hundred or more on unscaled features. The models for all folds are fitted in the same passes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.coding import predicted_label
from featureworks.functions.columns import column, feature_array, literal_array
from featureworks.models.linear import LinearFunction
from featureworks.models.newton import NewtonOptimiser
from featureworks.operators.batches import lists_to_matrix, sum_over_batches
from featureworks.operators.sampling import stratified_folds
from featureworks.session import cached
from featureworks.sources.files import read_json, write_json
from featureworks.sources.scratch import materialize

MAX_PASSES = 200


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log-odds of class 1.

    Unless the training data contained both classes, the log-odds are undefined and ``only_class`` is predicted.
    """

    log_odds: LinearFunction
    only_class: int | None = None

    def probability_sql(self) -> str:
        """Return the probability of class 1 as a SQL expression."""
        return f"1 / (1 + exp(-{self.log_odds.sql()}))"

    def probability(self) -> Column:
        """Return the probability of class 1 as a column expression."""
        return F.expr(self.probability_sql())

    def prediction(self) -> Column:
        """Return the more probable class as a column expression."""
        return (
            predicted_label(self.probability())
            if self.only_class is None
            else F.lit(self.only_class)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature names to a new directory."""
        self.log_odds.save(spark, path)
        write_json(spark, f"{path}/classes.json", {"only_class": self.only_class})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by :meth:`save`."""
        return cls(
            LinearFunction.load(spark, path), **read_json(spark, f"{path}/classes.json")
        )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    penalty: float = 1.0,
) -> LogisticModel:
    """Minimise the summed log loss plus ``penalty`` / 2 times the squared L2 norm. The intercept is not penalised."""
    return _fit_weighted_models(
        df, features, label, [column(weight) if weight else F.lit(1)], penalty
    )[0]


def cross_validate(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return out-of-fold predictions from stratified k-fold cross-validation.

    Adds ``fold``, ``prediction``, ``fold_accuracy`` and ``mean_accuracy``, the unweighted mean across folds.
    """
    fold_df = materialize(stratified_folds(df, keys, label, folds, seed))
    models = _fit_weighted_models(
        fold_df,
        features,
        label,
        [F.col("fold") != i for i in range(folds)],
        penalty=1.0,
    )
    fold_predictions = (
        F.when(F.col("fold") == fold, model.prediction())
        for fold, model in enumerate(models)
    )
    predictions_df = fold_df.withColumn("prediction", F.coalesce(*fold_predictions))

    is_correct = F.col("prediction").eqNullSafe(column(label)).cast("int")
    accuracies = dict(predictions_df.groupBy("fold").agg(F.avg(is_correct)).collect())
    return predictions_df.withColumns(
        {
            "fold_accuracy": literal_array(
                [accuracies.get(fold) for fold in range(folds)], "double"
            )[F.col("fold")],
            "mean_accuracy": F.lit(
                math.fsum(accuracies.values()) / max(len(accuracies), 1)
            ),
        }
    )


def _fit_weighted_models(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight_cols: Sequence[Column],
    penalty: float,
) -> list[LogisticModel]:
    """Fit one model per sample weight column, sharing each pass over the data between models."""
    weights = F.array(*(weight_col.cast("double") for weight_col in weight_cols))
    train_df = df.select(
        feature_array(features), column(label).cast("double"), weights
    ).toDF("x", "y", "w")
    with cached(train_df):
        total_exprs = (
            f"array(sum(w[{index}] * (1 - y)), sum(w[{index}] * y))"
            for index in range(len(weight_cols))
        )
        class_totals = train_df.selectExpr(*total_exprs).first()
        optimisers = {
            index: NewtonOptimiser(
                np.append(math.log(positive / negative), np.zeros(len(features))),
                penalty,
            )
            for index, (negative, positive) in enumerate(class_totals)
            if negative and positive
        }
        for _ in range(MAX_PASSES):
            points = {
                index: optimiser.point
                for index, optimiser in optimisers.items()
                if not optimiser.converged
            }
            if not points:
                break
            sums = sum_over_batches(train_df, partial(_loss_derivatives, points))
            for index, model_sums in zip(points, np.split(sums, len(points))):
                optimisers[index].advance(model_sums)
        else:
            raise ArithmeticError(
                f"the logistic fit has not converged after {MAX_PASSES} passes"
            )

    models = []
    for index, (_, positive) in enumerate(class_totals):
        if index in optimisers:
            intercept, *coefficients = optimisers[index].point.tolist()
            models.append(
                LogisticModel(
                    LinearFunction(intercept, dict(zip(features, coefficients)))
                )
            )
        else:
            models.append(
                LogisticModel(
                    LinearFunction.undefined(features), only_class=int(bool(positive))
                )
            )
    return models


def _loss_derivatives(
    points: dict[int, np.ndarray], batch: pa.RecordBatch
) -> np.ndarray:
    """Return each model's log loss, gradient and Hessian for a batch, concatenated into a flat array."""
    design = np.column_stack([np.ones(batch.num_rows), lists_to_matrix(batch["x"])])
    labels = batch["y"].to_numpy()
    weight_matrix = lists_to_matrix(batch["w"])
    parts = []
    for index, point in points.items():
        weights = weight_matrix[:, index]
        log_odds = design @ point
        positive_loss = np.logaddexp(0, -log_odds)
        negative_loss = np.logaddexp(0, log_odds)
        loss = weights @ np.where(labels == 1, positive_loss, negative_loss)
        gradient = design.T @ (weights * (np.exp(-positive_loss) - labels))
        hessian = design.T @ (
            design * (weights * np.exp(-positive_loss - negative_loss))[:, None]
        )
        parts += [[loss], gradient, hessian.ravel()]
    return np.concatenate(parts)
