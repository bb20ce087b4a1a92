"""Linear functions of named features and ordinary least squares regression."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import quote, quote_all, sql_number
from featureworks.sources.files import read_json, write_json
from featureworks.sources.tables import create_local_dataframe

RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFunction:
    """An intercept and one weight per input column. If they are None, the function always evaluates to null."""

    intercept: float | None
    weights: Mapping[str, float | None]

    @classmethod
    def undefined(cls, features: Sequence[str]) -> "LinearFunction":
        """Return a function with all coefficients set to None, representing a fit with no solution."""
        return cls(None, dict.fromkeys(features))

    def sql(self) -> str:
        """Return the function as a SQL expression that is null if any input is null."""
        if self.intercept is None:
            return "double(NULL)"
        terms = (
            f"{sql_number(weight)} * {quote(name)}"
            for name, weight in self.weights.items()
        )
        return f"({' + '.join([sql_number(self.intercept), *terms])})"

    def value(self) -> Column:
        """Return the function as a column expression."""
        return F.expr(self.sql())

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a (``term``, ``coefficient``) row for each feature and for the intercept."""
        terms = [*self.weights.items(), ("intercept", self.intercept)]
        return create_local_dataframe(spark, terms, "term string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the coefficients and feature names to a new directory."""
        write_json(spark, f"{path}/linear.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearFunction":
        """Load a function written by :meth:`save`."""
        return cls(**read_json(spark, f"{path}/linear.json"))


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least squares solution. If it is not ``unique``, other solutions give the same training predictions."""

    function: LinearFunction
    unique: bool
    row_count: int
    target_mean: float | None

    @property
    def determined(self) -> LinearFunction:
        """The fitted function if the solution is unique, otherwise one that always evaluates to null."""
        return (
            self.function
            if self.unique
            else LinearFunction.undefined(list(self.function.weights))
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table with ``row_count``. Coefficients are null if the solution is not unique."""
        return self.determined.coefficients(spark).withColumn(
            "row_count", F.lit(self.row_count).cast("long")
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LeastSquaresFit:
    """Fit an unregularised linear regression with an intercept, dropping rows with a missing target or feature.

    The coefficients are derived from means and covariances computed in a single aggregation.
    """
    columns = quote_all([*features, target])
    row_count, means, is_constant, covariances = (
        df.dropna(subset=columns)
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg(double({name}))' for name in columns)})",
            f"array({', '.join(f'min({name}) = max({name})' for name in columns[:-1])})",
            f"array({', '.join(f'covar_pop({min(a, b)}, {max(a, b)})' for a in columns[:-1] for b in columns)})",
        )
        .first()
    )
    if row_count == 0:
        return LeastSquaresFit(LinearFunction.undefined(features), False, 0, None)

    # Solve with the correlation matrix so the rank check is independent of feature scale.
    covariances = np.reshape(covariances, (len(features), len(columns)))
    scales = np.where(is_constant, np.inf, np.sqrt(covariances.diagonal()))
    correlations = covariances[:, :-1] / np.outer(scales, scales)
    solution, _, rank, _ = np.linalg.lstsq(
        correlations, covariances[:, -1] / scales, rcond=RANK_TOLERANCE
    )
    weights = solution / scales
    function = LinearFunction(
        float(means[-1] - weights @ means[:-1]), dict(zip(features, weights.tolist()))
    )
    return LeastSquaresFit(function, bool(rank == len(features)), row_count, means[-1])
