"""MLlib decision tree, random forest and gradient-boosted tree models over named feature columns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import column, feature_array, quote_all
from featureworks.models.training import WEIGHT_COLUMN, training_rows
from featureworks.session import run_concurrently
from featureworks.sources.files import read_json, write_json

SHARED_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": WEIGHT_COLUMN,
    "predictionCol": "_prediction",
    "maxBins": 64,
    "cacheNodeIds": True,
}
CLASS_ONLY_PARAMS = {**SHARED_PARAMS, "rawPredictionCol": "", "probabilityCol": ""}
MODEL_CLASSES = (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestRegressionModel,
    GBTClassificationModel,
)


class EnsembleSize(NamedTuple):
    """Number of trees (or boosting iterations) and maximum tree depth. MLlib supports a depth of up to 30."""

    trees: int
    max_depth: int


# Deeper forests ranked worse on held-out card fraud, retail fraud and churn data. Much larger datasets may support more depth.
FOREST_SIZE = EnsembleSize(trees=100, max_depth=8)
BOOSTING_SIZE = EnsembleSize(trees=100, max_depth=6)


def decision_tree(max_depth: int, seed: int = 0) -> Estimator:
    """Create a decision tree classifier that splits on Gini impurity."""
    return DecisionTreeClassifier(maxDepth=max_depth, seed=seed, **CLASS_ONLY_PARAMS)


def class_forest(trees: int, max_depth: int, seed: int = 0) -> Estimator:
    """Create a random forest classifier that outputs only the predicted class."""
    return RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, seed=seed, **CLASS_ONLY_PARAMS
    )


def probability_forest(trees: int, max_depth: int, seed: int = 0) -> Estimator:
    """Create a random forest that predicts the positive-class probability of a 0/1 label.

    MLlib's classifier merges sibling leaves that predict the same class, which loses most of the ranking information
    on imbalanced data. A regressor makes the same splits, since the label's variance is half the Gini impurity, and
    preserves each leaf's positive rate.
    """
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
        **SHARED_PARAMS,
    )


def boosted_trees(
    trees: int, max_depth: int, step_size: float = 0.3, seed: int = 0
) -> Estimator:
    """Create a gradient-boosted tree classifier with logistic loss that predicts probabilities for a 0/1 label."""
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=step_size,
        seed=seed,
        **SHARED_PARAMS,
    )
    return (
        classifier.setCacheNodeIds(False)
        .setRawPredictionCol("")
        .setProbabilityCol("_probability")
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree model and its feature column names. Missing feature values are not supported."""

    features: tuple[str, ...]
    fitted: Model

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        rows: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str,
        weight: str | None = None,
    ) -> "TreeModel":
        """Fit one of this module's estimators on all ``rows``, which are uniquely identified by ``keys``."""
        return cls.fit_all([estimator], rows, keys, features, label, weight)[0]

    @classmethod
    def fit_all(
        cls,
        estimators: Iterable[Estimator],
        rows: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str,
        weight: str | None = None,
    ) -> list["TreeModel"]:
        """Fit several estimators concurrently on a single cached copy of the training data."""
        examples_df = rows.select(
            F.xxhash64(*quote_all(keys)).alias("_key"),
            feature_array(features).alias("_inputs"),
            column(label).cast("double").alias("_label"),
            (column(weight).cast("double") if weight else F.lit(1.0)).alias(
                WEIGHT_COLUMN
            ),
        )
        with training_rows(examples_df, ["_key"]) as training_df:
            vectors_df = training_df.withColumn(
                "_features", array_to_vector(F.col("_inputs"))
            )
            models = run_concurrently(
                rows.sparkSession,
                (partial(estimator.fit, vectors_df) for estimator in estimators),
            )
        return [cls(tuple(features), model) for model in models]

    def score(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted class or probability as ``output_column``. Scoring runs in the JVM."""
        scored_df = self.fitted.transform(
            rows.withColumn("_features", array_to_vector(feature_array(self.features)))
        )
        return scored_df.withColumn(output_column, self._output()).drop(
            "_features", "_prediction", "_probability"
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the total impurity reduction."""
        return dict(
            zip(
                self.features,
                self.fitted.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        self.fitted.save(f"{folder}/trees")
        write_json(
            spark,
            f"{folder}/model.json",
            {"kind": type(self.fitted).__name__, "features": self.features},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        """Load a model written by :meth:`save`."""
        metadata = read_json(spark, f"{folder}/model.json")
        model_class = {
            model_class.__name__: model_class for model_class in MODEL_CLASSES
        }[metadata["kind"]]
        return cls(tuple(metadata["features"]), model_class.load(f"{folder}/trees"))

    def _output(self) -> Column:
        if isinstance(self.fitted, GBTClassificationModel):
            return vector_to_array(F.col("_probability"))[1]
        if isinstance(self.fitted, RandomForestRegressionModel):
            return F.col("_prediction")
        return F.col("_prediction").cast("int")
