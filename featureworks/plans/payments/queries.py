"""Analyses and jobs over the ``anon_payments`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.evaluation.ranking import ranking_quality
from featureworks.models.logistic import cross_validate
from featureworks.operators.correlation import correlations
from featureworks.operators.profile import describe
from featureworks.operators.quantiles import approx_quantiles
from featureworks.operators.reshape import fill_missing_keys, unpivot_columns
from featureworks.operators.sampling import shuffle_positions
from featureworks.operators.user_functions import (
    register_python_function,
    register_sql_function,
)
from featureworks.plans.payments.detection import (
    KEY,
    LABEL,
    MEASURES,
    MODEL,
    SEED,
    balance_classes,
    detect_rare_fraud,
    fraud_probabilities,
    score_payments,
)
from featureworks.plans.payments.own_model import score_with_model_file
from featureworks.sources.files import write_json
from featureworks.sources.scratch import new_scratch_path
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import Warehouse

NUMERIC_COLUMNS = ["time_seconds", *MEASURES, "amount"]
LARGEST_FRAUD_COUNT = 100

# Example external model: feature i has weight 1/i, negated for odd i.
EXAMPLE_MODEL = {
    "intercept": -2.0,
    "weights": [(-1) ** i / i for i in range(1, len(MEASURES) + 1)],
}


def _read_payments(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "anon_payments", spread=spread)


def payment_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of every numeric column."""
    return describe(
        _read_payments(spark, data_dir, spread=True), [*NUMERIC_COLUMNS, LABEL]
    )


def approx_payment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of ``NUMERIC_COLUMNS`` in a single scan."""
    return approx_quantiles(
        _read_payments(spark, data_dir, spread=True), NUMERIC_COLUMNS
    )


def payment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of numeric columns, using pairwise-complete rows."""
    return correlations(_read_payments(spark, data_dir), [*NUMERIC_COLUMNS, LABEL])


def largest_fraud_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 fraudulent payments by amount, in descending order."""
    fraud_df = (
        _read_payments(spark, data_dir)
        .filter(F.col(LABEL) == 1)
        .dropna(subset=["amount"])
    )
    return (
        fraud_df.select(KEY, "time_seconds", "amount")
        .orderBy(F.desc("amount"), KEY)
        .limit(LARGEST_FRAUD_COUNT)
    )


def fraud_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for each feature, and the amount, as a standalone fraud score."""
    score_columns = [*MEASURES, "amount"]
    scores = unpivot_columns(
        _read_payments(spark, data_dir, spread=True),
        score_columns,
        "double",
        keep=[LABEL],
    )
    metrics = ranking_quality(
        scores, label=LABEL, score="value", within=["column_name"]
    )
    all_metrics = fill_missing_keys(
        metrics, "column_name", score_columns, counts=["row_count", "positive_count"]
    )
    return all_metrics.withColumnsRenamed(
        {"column_name": "score_column", "positive_count": "fraud_count"}
    )


def payment_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's position in a seeded random permutation of the table."""
    return shuffle_positions(
        _read_payments(spark, data_dir).select(KEY, LABEL),
        [KEY],
        SEED,
        "shuffle_position",
    )


def payment_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a class-balanced sample of the payments that have no missing values."""
    return balance_classes(_read_payments(spark, data_dir)).select(
        KEY, LABEL, "class_quota", "kept"
    )


def fraud_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression model on the payments and return their in-sample fraud probabilities."""
    return fraud_probabilities(
        Warehouse.scratch(spark, "payments"), _read_payments(spark, data_dir)
    )


def payment_fraud_score(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Drop the label and score every payment in SQL with the saved model, fitting it first if it does not exist."""
    warehouse = warehouse or Warehouse.scratch(spark, "payments")
    if not warehouse.exists(MODEL):
        fraud_probabilities(warehouse, _read_payments(spark, data_dir))
    return score_payments(warehouse, _read_payments(spark, data_dir).drop(LABEL))


def fraud_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold logistic regression predictions and accuracy from stratified 5-fold cross-validation."""
    valid_df = (
        _read_payments(spark, data_dir).selectExpr(KEY, LABEL, *MEASURES).dropna()
    )
    return cross_validate(valid_df, [KEY], MEASURES, LABEL, seed=SEED).drop(*MEASURES)


def imbalanced_fraud_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression model on balanced classes and return its saved predictions with the true labels."""
    return detect_rare_fraud(
        Warehouse.scratch(spark, "payments"), _read_payments(spark, data_dir)
    )


def own_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every payment from a model file, using ``EXAMPLE_MODEL`` as a demonstration."""
    model_path = f"{new_scratch_path(spark, 'model')}/model.json"
    write_json(spark, model_path, EXAMPLE_MODEL)
    return score_with_model_file(
        Warehouse.scratch(spark, "payments"),
        _read_payments(spark, data_dir),
        model_path,
        MEASURES,
    )


def doubled(number: float | None) -> float | None:
    """Double a number, preserving nulls. Used as an example UDF."""
    return None if number is None else 2 * number


def named_function_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a Python UDF and a SQL UDF, and call both by name in a SQL query."""
    register_python_function(spark, "doubled_in_python", doubled)
    register_sql_function(spark, "doubled_in_sql", "number DOUBLE", "2 * number")
    return spark.sql(
        "SELECT payment_id, amount, doubled_in_python(amount) AS code_amount, doubled_in_sql(amount) AS sql_amount "
        "FROM {payments}",
        payments=_read_payments(spark, data_dir),
    )
