"""Fraud detection with logistic regression on class-imbalanced payment data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.draws import split_label
from featureworks.models.deployment import register_logistic
from featureworks.models.logistic import cross_validate, fit_logistic
from featureworks.operators.profile import label_shares
from featureworks.operators.sampling import undersample
from featureworks.session import run_concurrently
from featureworks.sources.scratch import materialize
from featureworks.sources.warehouse import Warehouse

KEY = "payment_id"
LABEL = "fraud_class"
MEASURES = [f"v{i}" for i in range(1, 29)]
SEED = 42
TEST_SHARE = 0.2

CLASS_SHARES = "payment_class_shares"
TEST_PAYMENTS = "test_payments"
TEST_SIZE = "test_payment_count"
CROSS_VALIDATION = "payment_cross_validation"
MODEL = "payment_model"
COEFFICIENTS = "payment_model_coefficients"
PREDICTIONS = "payment_predictions"


def balance_classes(payments: DataFrame) -> DataFrame:
    """Drop rows with missing values, and flag the minority class and an equal-sized majority sample as ``kept``."""
    return undersample(payments.dropna(), [KEY], LABEL, SEED)


def detect_rare_fraud(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Train on a class-balanced sample, score all payments without missing values, and overwrite the predictions table.

    Also saves the model, the class distribution before and after undersampling, the test set and its row count, and
    the cross-validation accuracy on the training set.
    """
    split = F.when(F.col("kept"), split_label([KEY], TEST_SHARE, SEED)).otherwise(
        "unused"
    )
    split_df = (
        balance_classes(payments).withColumn("split", split).drop("kept", "class_quota")
    )
    balanced_df = materialize(split_df.filter("split <> 'unused'"))
    train_df = balanced_df.filter("split = 'train'")

    def train_and_predict() -> DataFrame:
        model = fit_logistic(train_df, MEASURES, LABEL)
        warehouse.save_model(MODEL, model)
        prediction = model.prediction().alias("prediction")
        scored_df = split_df.select(
            KEY, F.col(LABEL).alias("actual_label"), "split", prediction
        )
        saved_df = warehouse.replace(PREDICTIONS, scored_df)
        stages = F.expr(
            "explode(if(split = 'unused', array('before'), array('before', 'after')))"
        )
        warehouse.replace(
            CLASS_SHARES,
            label_shares(
                saved_df.withColumn("stage", stages), "actual_label", ["stage"]
            ),
        )
        return saved_df

    def run_cross_validation() -> None:
        folds = cross_validate(train_df, [KEY], MEASURES, LABEL, seed=SEED)
        warehouse.replace(
            CROSS_VALIDATION,
            folds.select("fold", "fold_accuracy", "mean_accuracy").distinct(),
        )

    def write_test_set() -> None:
        test_df = warehouse.replace(
            TEST_PAYMENTS, balanced_df.filter("split = 'test'").drop("split")
        )
        warehouse.replace(TEST_SIZE, test_df.agg(F.count("*").alias("row_count")))

    return run_concurrently(
        warehouse.spark, [train_and_predict, run_cross_validation, write_test_set]
    )[0]


def fraud_probabilities(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Fit and save a model on all labelled payments with no missing features, and return their ``fraud_prob``."""
    valid_df = payments.dropna(subset=[LABEL, *MEASURES])
    model = fit_logistic(valid_df, MEASURES, LABEL)
    warehouse.save_model(MODEL, model)
    warehouse.replace(COEFFICIENTS, model.log_odds.coefficients(warehouse.spark))
    return valid_df.select(KEY, LABEL, model.probability().alias("fraud_prob"))


def score_payments(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Overwrite the predictions table with the saved model's ``fraud_prob`` and ``prediction``. No label is needed.

    Both are null if any feature is null or NaN. The model stays registered as the SQL functions
    ``payment_model_probability`` and ``payment_model_flag``.
    """
    sql_model = register_logistic(warehouse.spark, MODEL, warehouse.model_folder(MODEL))
    output_exprs = f"{sql_model.call('_probability')} AS fraud_prob, {sql_model.call('_flag')} AS prediction"
    scored_df = warehouse.spark.sql(
        f"SELECT {KEY}, {output_exprs} FROM {{payments}}", payments=payments
    )
    return warehouse.replace(PREDICTIONS, scored_df)
