"""Survival analyses and models over the ``passengers`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.draws import labelled_split
from featureworks.models.comparison import compare_classifiers
from featureworks.models.perceptron import best_epoch, fit_perceptron
from featureworks.models.svm import fit_kernel_svm
from featureworks.operators.profile import missing_profile
from featureworks.plans.passengers.features import (
    INPUTS,
    KEY,
    LABEL,
    encode_passengers,
    family_size,
    encode_sex,
)
from featureworks.sources.tables import create_local_dataframe, read_table

TEST_SHARE = 0.2
TRACE_SCHEMA = "epoch int, w_constant long, w_pclass long, w_sex long, w_family_size long, correct_rows long, is_best boolean"


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def passenger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and rank the columns that have any."""
    return missing_profile(_read_passengers(spark, data_dir))


def passenger_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode passengers with the legacy feature definitions, for models that were trained on them."""
    return encode_passengers(_read_passengers(spark, data_dir), legacy=True)


def passenger_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean training and validation accuracy of six classifiers over five random holdout splits."""
    return compare_classifiers(
        encode_passengers(_read_passengers(spark, data_dir)).dropna(),
        KEY,
        INPUTS,
        LABEL,
    )


def survival_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM with a Gaussian (RBF) kernel and return each passenger's margin and predicted survival."""
    encoded_df = encode_passengers(_read_passengers(spark, data_dir)).dropna(
        subset=INPUTS
    )
    df = encoded_df.withColumn(
        "split", labelled_split(LABEL, [KEY], TEST_SHARE, seed=0)
    )
    model = fit_kernel_svm(df.filter("split = 'train'"), INPUTS, LABEL)
    scored_df = df.select(KEY, LABEL, "split", model.margin().alias("margin"))
    return scored_df.withColumn("prediction", (F.col("margin") > 0).cast("int"))


def survival_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return perceptron weights for class, sex and family size after each of 30 epochs, flagging the best epoch."""
    feature_columns = {
        "pclass": F.col("pclass"),
        "sex": encode_sex(),
        "family_size": family_size(),
    }
    df = (
        _read_passengers(spark, data_dir)
        .withColumns(feature_columns)
        .dropna(subset=[*feature_columns, LABEL])
    )
    history = fit_perceptron(df, list(feature_columns), LABEL)
    best = best_epoch(history)
    trace = [
        (
            epoch_number,
            epoch.margin.intercept,
            *epoch.margin.weights.values(),
            epoch.correct_rows,
            epoch is best,
        )
        for epoch_number, epoch in enumerate(history, start=1)
    ]
    return create_local_dataframe(spark, trace, TRACE_SCHEMA)
