"""Spend analyses and jobs over the ``shop_customers`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.evaluation.regression import error_metrics, residual_distribution
from featureworks.models.linear import LeastSquaresFit, fit_least_squares
from featureworks.plans.spend.customers import (
    ENGAGEMENT_FEATURES,
    MODEL,
    SPEND_COLUMN,
    predict_spend,
    score_customers,
)
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import Warehouse


def _fit_on_all_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LeastSquaresFit]:
    complete_rows = read_table(spark, data_dir, "shop_customers").dropna(
        subset=[*ENGAGEMENT_FEATURES, SPEND_COLUMN]
    )
    return complete_rows, fit_least_squares(
        complete_rows, ENGAGEMENT_FEATURES, SPEND_COLUMN
    )


def customer_spend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's actual and predicted yearly spend."""
    return predict_spend(
        Warehouse.scratch(spark, "spend"), read_table(spark, data_dir, "shop_customers")
    )


def customer_spend_score(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each customer's spend with the saved model, first fitting one on all customers if none exists."""
    warehouse = warehouse or Warehouse.scratch(spark, "spend")
    if not warehouse.exists(MODEL):
        warehouse.save_model(
            MODEL, _fit_on_all_customers(spark, data_dir)[1].determined
        )
    return score_customers(
        warehouse, read_table(spark, data_dir, "shop_customers").drop(SPEND_COLUMN)
    )


def spend_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression coefficients: the change in yearly spend per unit of each engagement feature."""
    _, fit = _fit_on_all_customers(spark, data_dir)
    return fit.coefficients(spark)


def spend_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the linear model and for a baseline that always predicts the mean."""
    customers, fit = _fit_on_all_customers(spark, data_dir)
    predictors = {"linear": fit.function.value(), "mean": F.lit(fit.target_mean)}
    return error_metrics(customers, actual=SPEND_COLUMN, predictors=predictors)


def spend_residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin residual histogram with a kernel density estimate; empty unless rows outnumber model terms."""
    customers, fit = _fit_on_all_customers(spark, data_dir)
    has_residuals = F.lit(fit.row_count > len(ENGAGEMENT_FEATURES) + 1)
    return residual_distribution(
        customers.filter(has_residuals),
        actual=SPEND_COLUMN,
        predicted=fit.function.value(),
    )
