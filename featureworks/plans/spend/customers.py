"""Load shop customers and predict their yearly spend."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.evaluation.regression import error_metrics
from featureworks.functions.columns import all_present
from featureworks.functions.draws import split_label
from featureworks.models.deployment import register_linear
from featureworks.models.linear import fit_least_squares
from featureworks.sources.delimited import read_inferred_csv
from featureworks.sources.warehouse import Warehouse

ENGAGEMENT_FEATURES = [
    "avg_session_length",
    "time_on_app",
    "time_on_website",
    "length_of_membership",
]
SPEND_COLUMN = "yearly_amount_spent"
TEST_FRACTION = 0.3
SEED = 42

CUSTOMERS = "shop_customers"
LOAD_REPORT = "shop_customer_count"
MODEL = "spend_model"
COEFFICIENTS = "spend_coefficients"
ERROR_METRICS = "spend_errors"
PREDICTIONS = "spend_predictions"
SCORES = "spend_scores"


def load_customers(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the customer table from CSV files with multiline addresses, and write the record count.

    The table keeps the CSV header names. The returned DataFrame uses snake_case: ``time_on_app`` for 'Time on App'.
    """
    stored = warehouse.replace(CUSTOMERS, read_inferred_csv(warehouse.spark, path))
    warehouse.replace(LOAD_REPORT, stored.agg(F.count("*").alias("record_count")))
    return stored.toDF(*(re.sub(r"\W+", "_", name).lower() for name in stored.columns))


def predict_spend(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Regress spend on engagement using 70% of the complete rows, then write and return predictions for all customers.

    Also saves the model, its coefficients and the error metrics over all customers.
    """
    split = F.when(
        all_present(*ENGAGEMENT_FEATURES, SPEND_COLUMN),
        split_label(["email"], TEST_FRACTION, SEED),
    ).otherwise("incomplete")
    fit = fit_least_squares(
        customers.filter(split == "train"), ENGAGEMENT_FEATURES, SPEND_COLUMN
    )
    warehouse.save_model(MODEL, fit.function)
    predicted = fit.function.value()
    columns = (
        F.col(SPEND_COLUMN).alias("actual_spend"),
        split.alias("split"),
        predicted.alias("predicted_spend"),
    )
    tables = {
        PREDICTIONS: customers.select("email", *columns),
        COEFFICIENTS: fit.coefficients(warehouse.spark),
        ERROR_METRICS: error_metrics(
            customers, actual=SPEND_COLUMN, predictors={"linear": predicted}
        ),
    }
    return warehouse.replace_all(tables)[0]


def score_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Score customers with the saved model, then write and return ``predicted_spend``. Actual spend is not required.

    The prediction is null if any feature is null. The model stays registered in SQL as ``spend_model``.
    """
    sql_model = register_linear(warehouse.spark, MODEL, warehouse.model_folder(MODEL))
    query = f"SELECT email, {', '.join(sql_model.inputs)}, {sql_model.call()} AS predicted_spend FROM {{customers}}"
    return warehouse.replace(SCORES, warehouse.spark.sql(query, customers=customers))
