"""Random forest model for predicting subscriber churn."""

from functools import partial

from pyspark.sql import DataFrame

from featureworks.evaluation.classification import binary_confusion
from featureworks.evaluation.importance import permutation_importance
from featureworks.functions.coding import predicted_label
from featureworks.functions.draws import labelled_split
from featureworks.models.deployment import register_tabular
from featureworks.models.tabular import TabularModel
from featureworks.models.trees import FOREST_SIZE, EnsembleSize, probability_forest
from featureworks.operators.profile import missing_profile
from featureworks.operators.sampling import with_row_key
from featureworks.plans.churn.views import KEY, TARGET, infer_column_roles
from featureworks.session import run_concurrently
from featureworks.sources.scratch import materialize
from featureworks.sources.warehouse import Warehouse

TEST_SHARE = 0.2
SEED = 42
ROW_KEY = "row_key"

MODEL = "churn_model"
MISSING_INPUTS = "churn_missing_inputs"
TEST_REPORT = "churn_test_report"
IMPORTANCE_REPORT = "churn_importance"
CHURN_DETECTION = "churn_detection"


def flag_churn(
    model: TabularModel, rows: DataFrame, flag: str = "predicted_churn"
) -> DataFrame:
    """Add ``churn_prob`` and a prediction column named by ``flag``, which is 1 when the probability exceeds 0.5."""
    return model.score(rows, "churn_prob").withColumn(
        flag, predicted_label("churn_prob")
    )


def _split_and_fit(
    subscriptions_df: DataFrame, size: EnsembleSize
) -> tuple[DataFrame, TabularModel]:
    """Return the data with row key and ``split`` columns, and the model fitted on the training split."""
    roles = infer_column_roles(subscriptions_df)
    keyed_df = with_row_key(subscriptions_df, ROW_KEY)
    split_df = materialize(
        keyed_df.withColumn(
            "split", labelled_split(TARGET, [ROW_KEY], TEST_SHARE, SEED)
        )
    )
    fit_kwargs = {
        "keys": [ROW_KEY],
        "categorical": roles.categorical,
        "numeric": roles.numeric,
        "label": TARGET,
    }
    return split_df, TabularModel.fit(
        probability_forest(*size, seed=SEED),
        split_df.filter("split = 'train'"),
        **fit_kwargs,
    )


def train_churn(
    warehouse: Warehouse, subscriptions_df: DataFrame, size: EnsembleSize = FOREST_SIZE
) -> None:
    """Train and save the same model as :func:`predict_churn`, without writing predictions or reports."""
    warehouse.save_model(MODEL, _split_and_fit(subscriptions_df, size)[1])


def score_subscribers(warehouse: Warehouse, table: str) -> DataFrame:
    """Score a catalog table or view with the saved model and overwrite the detection table with the predictions.

    Non-feature columns are passed through. The model remains registered as the SQL functions
    ``churn_model_probability`` and ``churn_model_flag``.
    """
    registered_model = register_tabular(
        warehouse.spark, MODEL, warehouse.model_folder(MODEL)
    )
    query = f"SELECT *, {registered_model.call('_probability')} AS churn_prob FROM IDENTIFIER(:table)"
    scored_df = warehouse.spark.sql(query, {"table": table}).drop(
        *registered_model.inputs
    )
    return warehouse.replace(
        CHURN_DETECTION,
        scored_df.withColumn("predicted_churn", predicted_label("churn_prob")),
    )


def predict_churn(
    warehouse: Warehouse, subscriptions_df: DataFrame, size: EnsembleSize = FOREST_SIZE
) -> DataFrame:
    """Train and save the model, then overwrite the detection table with the saved model's prediction for every row.

    Also writes reports on missing feature values per split, test accuracy and permutation feature importance.
    """
    split_df, model = _split_and_fit(subscriptions_df, size)
    feature_cols = infer_column_roles(subscriptions_df).inputs

    def save_and_evaluate() -> DataFrame:
        saved_model = TabularModel.load(
            warehouse.spark, warehouse.save_model(MODEL, model)
        )
        predictions_df = flag_churn(saved_model, split_df).select(
            KEY, TARGET, "split", "churn_prob", "predicted_churn"
        )
        stored_df = warehouse.replace(CHURN_DETECTION, predictions_df)
        test_df = stored_df.filter("split = 'test'")
        warehouse.replace(
            TEST_REPORT,
            binary_confusion(test_df, label=TARGET, prediction="predicted_churn"),
        )
        return stored_df

    def write_feature_importance() -> None:
        test_df = split_df.filter("split = 'test'")
        predict = partial(flag_churn, model, flag="prediction")
        importance_df = permutation_importance(
            test_df,
            predict,
            keys=[ROW_KEY],
            features=feature_cols,
            label=TARGET,
            seed=SEED,
        )
        warehouse.replace(IMPORTANCE_REPORT, importance_df)

    missing_counts_df = missing_profile(
        split_df.select("split", *feature_cols), within=["split"]
    ).filter("missing_count > 0")
    return run_concurrently(
        warehouse.spark,
        [
            save_and_evaluate,
            write_feature_importance,
            partial(warehouse.replace, MISSING_INPUTS, missing_counts_df),
        ],
    )[0]
