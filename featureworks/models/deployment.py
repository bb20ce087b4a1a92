"""Register saved models as session-scoped SQL functions that score raw input columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import quote, quote_all
from featureworks.models.linear import LinearFunction
from featureworks.models.logistic import LogisticModel
from featureworks.models.tree_nodes import TreeNodes
from featureworks.operators.preprocessing import Preprocessor
from featureworks.operators.user_functions import drop_functions, register_sql_function


@dataclass(frozen=True)
class RegisteredModel:
    """A registered model's function name prefix and its input columns, in argument order."""

    name: str
    inputs: Sequence[str]

    def call(self, suffix: str = "") -> str:
        """Return a SQL expression that calls ``<name><suffix>`` on the model's input columns."""
        return f"{quote(self.name + suffix)}({', '.join(quote_all(self.inputs))})"


def register_tabular(spark: SparkSession, name: str, path: str) -> RegisteredModel:
    """Register a saved probability forest or boosted model with its preprocessing, replacing existing functions.

    ``<name>_probability`` is never null, and ``<name>_flag`` is 1 when the probability exceeds 0.5.
    """
    preprocessor = Preprocessor.load(spark, path)
    nodes = TreeNodes.load(spark, path)
    preprocess = preprocessor.batch_transform()

    def predict_probability(*columns: pa.Array) -> pa.Array:
        return pa.array(nodes.predict(preprocess(columns)))

    def predict_flag(*columns: pa.Array) -> pa.Array:
        return pc.greater(predict_probability(*columns), 0.5).cast(pa.int32())

    drop_functions(spark, f"{name}_probability", f"{name}_flag")
    spark.udf.register(
        f"{name}_probability", F.arrow_udf(predict_probability, "double")
    )
    spark.udf.register(f"{name}_flag", F.arrow_udf(predict_flag, "int"))
    return RegisteredModel(name, preprocessor.inputs)


def register_linear(spark: SparkSession, name: str, path: str) -> RegisteredModel:
    """Register a saved linear function as ``name``. It runs in the JVM and returns null if any input is null or NaN."""
    function = LinearFunction.load(spark, path)
    _register_formula(spark, name, function, f"nanvl({function.sql()}, NULL)")
    return RegisteredModel(name, list(function.weights))


def register_logistic(spark: SparkSession, name: str, path: str) -> RegisteredModel:
    """Register a saved logistic model as ``<name>_probability`` and ``<name>_flag``, like :func:`register_linear`."""
    model = LogisticModel.load(spark, path)
    probability_sql = f"nanvl({model.probability_sql()}, NULL)"
    _register_formula(spark, f"{name}_probability", model.log_odds, probability_sql)
    _register_formula(
        spark, f"{name}_flag", model.log_odds, f"int({probability_sql} > 0.5)"
    )
    return RegisteredModel(name, list(model.log_odds.weights))


def _register_formula(
    spark: SparkSession, name: str, function: LinearFunction, expression: str
) -> None:
    register_sql_function(
        spark,
        name,
        ", ".join(f"{arg} DOUBLE" for arg in quote_all(function.weights)),
        expression,
    )
