"""Train a survival model on labelled passengers and generate predictions for unlabelled ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featureworks.functions.coding import predicted_label
from featureworks.functions.columns import all_present
from featureworks.models.linear import LinearFunction
from featureworks.models.logistic import LogisticModel, fit_logistic
from featureworks.operators.preprocessing import (
    fill_missing,
    compute_fill_values,
    value_ranges,
)
from featureworks.plans.passengers.features import (
    BINS,
    INPUTS,
    KEY,
    LABEL,
    PASSENGER_SCHEMA,
    with_model_inputs,
    nullify_blank_ports,
)
from featureworks.sources.delimited import read_csv
from featureworks.sources.files import read_json, write_json
from featureworks.sources.scratch import materialize
from featureworks.sources.warehouse import Warehouse

NUMERIC_COLUMNS = ["age", "pclass", "sibsp", "parch", "fare"]
UNLABELLED_SCHEMA = PASSENGER_SCHEMA.replace(f"{LABEL} int, ", "")

MODEL = "survival_model"
PREDICTIONS = "survival_predictions"


@dataclass(frozen=True)
class SurvivalModel:
    """A logistic regression classifier with its preprocessing parameters: imputation values and binning ranges."""

    fills: Mapping[str, float | str]
    ranges: Mapping[str, Sequence[float]]
    classifier: LogisticModel

    @classmethod
    def fit(cls, labelled: DataFrame) -> "SurvivalModel":
        """Fit the preprocessing parameters and the classifier on ``labelled``.

        Predictions are null if a class is absent or an imputation value cannot be computed.
        """
        df = nullify_blank_ports(labelled.filter(all_present(LABEL)))
        fill_values = compute_fill_values(
            df, median=NUMERIC_COLUMNS, commonest=["embarked"]
        )
        imputed_df = fill_missing(df, fill_values)
        ranges = value_ranges(imputed_df, list(BINS))
        if any(
            fill_values.get(name) is None for name in [*NUMERIC_COLUMNS, "embarked"]
        ):
            return cls(
                fill_values, ranges, LogisticModel(LinearFunction.undefined(INPUTS))
            )
        return cls(
            fill_values,
            ranges,
            fit_logistic(with_model_inputs(imputed_df, ranges), INPUTS, LABEL),
        )

    def predict(self, passengers: DataFrame) -> DataFrame:
        """Return each passenger's ``survival_prob`` and predicted ``survived`` label. Rows are scored independently."""
        features_df = with_model_inputs(
            fill_missing(nullify_blank_ports(passengers), self.fills), self.ranges
        )
        scored_df = features_df.select(
            KEY, self.classifier.probability().alias("survival_prob")
        )
        return scored_df.withColumn(LABEL, predicted_label("survival_prob"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the preprocessing parameters and the classifier to a new directory."""
        write_json(
            spark,
            f"{path}/preparation.json",
            {"fills": self.fills, "ranges": self.ranges},
        )
        self.classifier.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SurvivalModel":
        """Load a model written by :meth:`save`."""
        return cls(
            **read_json(spark, f"{path}/preparation.json"),
            classifier=LogisticModel.load(spark, path),
        )


def train_survival(warehouse: Warehouse, path: str) -> None:
    """Fit the model to labelled passenger CSV files with headers, and save it."""
    labelled_df = read_csv(
        warehouse.spark, path, PASSENGER_SCHEMA, header=True, multi_line=True
    )
    warehouse.save_model(MODEL, SurvivalModel.fit(materialize(labelled_df)))


def write_submission(warehouse: Warehouse, path: str, output_dir: str) -> DataFrame:
    """Score passenger CSV files without a label column, and write and return the predictions table.

    Also exports the predictions to the new directory ``output_dir`` as CSV with the header ``PassengerId,Survived``.
    """
    model = SurvivalModel.load(warehouse.spark, warehouse.model_folder(MODEL))
    passengers = materialize(
        read_csv(warehouse.spark, path, UNLABELLED_SCHEMA, header=True, multi_line=True)
    )
    predictions = warehouse.replace(PREDICTIONS, model.predict(passengers))
    predictions.select(KEY, LABEL).toDF("PassengerId", "Survived").write.csv(
        output_dir, header=True
    )
    return predictions
