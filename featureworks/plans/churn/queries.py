"""Churn analyses and jobs over the ``telco_demographics`` and ``telco_services`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.evaluation.importance import permutation_importance
from featureworks.functions.columns import all_present
from featureworks.operators.preprocessing import Preprocessor
from featureworks.operators.profile import cardinality, histograms, rare_categories
from featureworks.operators.sampling import with_row_key
from featureworks.plans.churn.model import (
    CHURN_DETECTION,
    MODEL,
    predict_churn,
    score_subscribers,
    train_churn,
)
from featureworks.plans.churn.views import (
    KEY,
    TARGET,
    TRAINING_VIEW,
    profile_subscriptions,
    publish_catalog_views,
    publish_views,
    infer_column_roles,
    join_subscriptions,
)
from featureworks.sources.scratch import materialize
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import Warehouse

HISTOGRAM_BINS = 30
SCHEMA = "featureworks_churn"

# Heuristic baseline for model comparison: predict churn for recent subscribers on an expensive monthly plan.
CHURN_RULE = "contract = 'Monthly' AND tenuremonths < 24 AND monthlycharges > 50"


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "telco_demographics"), read_table(
        spark, data_dir, "telco_services"
    )


def churn_training_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the subscriber and service data as named views, and read the training view by name."""
    return publish_views(*_read_tables(spark, data_dir))


def churn_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's role, missing values, categories and range. Also writes the training table."""
    return profile_subscriptions(
        Warehouse.scratch(spark, "churn"),
        join_subscriptions(*_read_tables(spark, data_dir)),
    )


def churn_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each categorical column."""
    df = join_subscriptions(*_read_tables(spark, data_dir))
    return cardinality(df, infer_column_roles(df).categorical)


def churn_rare_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories whose labelled rows make up less than 1% of all rows."""
    df = join_subscriptions(*_read_tables(spark, data_dir))
    return rare_categories(materialize(df), infer_column_roles(df).categorical, TARGET)


def churn_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the tenure and charge columns, each with 30 equal-width bins."""
    df = join_subscriptions(*_read_tables(spark, data_dir))
    numeric_cols = infer_column_roles(df).numeric
    return histograms(
        materialize(df.select(*numeric_cols)), numeric_cols, HISTOGRAM_BINS
    )


def churn_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the labelled rows, save it, and use it to encode and scale all rows."""
    df = join_subscriptions(*_read_tables(spark, data_dir))
    roles = infer_column_roles(df)
    preprocessor = Preprocessor.fit(
        df.filter(all_present(TARGET)), roles.categorical, roles.numeric
    )
    Warehouse.scratch(spark, "churn").save_model("churn_preprocessor", preprocessor)
    return preprocessor.transform(df).select(KEY, *roles.inputs, TARGET)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the churn model, and return its stored prediction for every row."""
    return predict_churn(
        Warehouse.scratch(spark, "churn"),
        join_subscriptions(*_read_tables(spark, data_dir)),
    )


def churn_score(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the published training view via SQL in a new session that shares only the catalog and storage.

    The views are published first, and the model is trained if it does not exist.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "churn", SCHEMA)
    publish_catalog_views(
        warehouse,
        f"{data_dir}/telco_demographics.parquet",
        f"{data_dir}/telco_services.parquet",
    )
    if not warehouse.exists(MODEL):
        train_churn(warehouse, join_subscriptions(*_read_tables(spark, data_dir)))
    scoring_warehouse = Warehouse(spark.newSession(), warehouse.root, warehouse.schema)
    score_subscribers(scoring_warehouse, scoring_warehouse.catalog_name(TRAINING_VIEW))
    return warehouse.read(CHURN_DETECTION)


def churn_rule_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service column's permutation importance, measured as the drop in ``CHURN_RULE`` accuracy."""

    def apply_rule(df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", F.expr(f"({CHURN_RULE}) IS TRUE"))

    labelled_df = read_table(spark, data_dir, "telco_services").filter(
        all_present(TARGET)
    )
    keyed_df = with_row_key(labelled_df, "row_key")
    feature_cols = infer_column_roles(labelled_df).inputs
    importance_df = permutation_importance(
        keyed_df, apply_rule, keys=["row_key"], features=feature_cols, label=TARGET
    )
    return importance_df.drop("importance_stddev")
