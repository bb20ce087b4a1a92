"""A preprocessing and tree model pipeline that scores raw rows and is saved and loaded as a unit."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from featureworks.models.trees import TreeModel
from featureworks.operators.preprocessing import Preprocessor

PREPARED_COLUMN = "_prepared"


@dataclass(frozen=True)
class TabularModel:
    """A model for categorical and numeric features. Rows with missing values or unseen categories are still scored."""

    preprocessor: Preprocessor
    trees: TreeModel

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        rows: DataFrame,
        *,
        keys: Sequence[str],
        categorical: Sequence[str],
        numeric: Sequence[str],
        label: str,
        weight: str | None = None,
    ) -> "TabularModel":
        """Fit the categorical encoding, numeric scaling and tree model using only ``rows``."""
        preprocessor = Preprocessor.fit(rows, categorical, numeric)
        features = [name + PREPARED_COLUMN for name in preprocessor.inputs]
        preprocessed_df = preprocessor.transform(rows, PREPARED_COLUMN)
        return cls(
            preprocessor,
            TreeModel.fit(estimator, preprocessed_df, keys, features, label, weight),
        )

    @property
    def inputs(self) -> list[str]:
        """The names of the raw input columns."""
        return self.preprocessor.inputs

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the model's output as column ``name``, leaving the input columns unchanged."""
        return self.trees.score(
            self.preprocessor.transform(rows, PREPARED_COLUMN), name
        ).drop(*self.trees.features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the preprocessor and tree model to a new directory."""
        self.preprocessor.save(spark, path)
        self.trees.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularModel":
        """Load a model written by :meth:`save`."""
        return cls(Preprocessor.load(spark, path), TreeModel.load(spark, path))
