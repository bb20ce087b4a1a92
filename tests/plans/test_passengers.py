import numpy as np
import pandas as pd
import pytest

from featureworks.plans.passengers import features, queries, sql
from featureworks.plans.passengers.submission import (
    SurvivalModel,
    train_survival,
    write_submission,
)
from featureworks.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows_equal, run_sql


def test_passengers_are_encoded_from_quoted_csv(spark, any_data, warehouse, tmp_path):
    run_sql(any_data, f"COPY passengers TO '{tmp_path}/passengers.csv'; SELECT 1")
    encoded_df = features.prepare_passengers(warehouse, f"{tmp_path}/passengers.csv")
    assert_matches_sql(encoded_df, any_data, sql.PASSENGER_FEATURES)
    assert (
        warehouse.read(features.MISSING_VALUES)
        .where("column_name = 'age'")
        .first()
        .missing_count
        > 0
    )


def test_submission_preprocessing_and_model_are_fitted_on_training_data_only(
    any_data, warehouse, tmp_path
):
    run_sql(
        any_data,
        f"COPY (FROM passengers WHERE survived IS NOT NULL) TO '{tmp_path}/train.csv'; SELECT 1",
    )
    outliers_sql = (
        "SELECT * EXCLUDE (survived) REPLACE (3 * fare - 40 AS fare) FROM passengers"
    )
    run_sql(any_data, f"COPY ({outliers_sql}) TO '{tmp_path}/new.csv'; SELECT 1")
    train_survival(warehouse, f"{tmp_path}/train.csv")
    submission_df = write_submission(
        warehouse, f"{tmp_path}/new.csv", f"{tmp_path}/out"
    )
    predictions = submission_df.toPandas().set_index("passengerid")

    train_pdf = run_sql(
        any_data, "FROM passengers WHERE survived IS NOT NULL"
    ).to_pandas()
    fill_values = train_pdf.median(numeric_only=True).to_dict() | {
        "embarked": train_pdf.embarked.replace({"": None}).mode()[0]
    }

    def featurise(pdf):
        pdf = pdf.replace({"embarked": {"": None}}).fillna(fill_values)
        family_size = pdf.sibsp + pdf.parch + 1
        port_code = pdf.embarked.map({"S": 0, "C": 1}).fillna(2)
        widths = {
            name: np.ptp(train_pdf[name].dropna()) or np.inf for name in features.BINS
        }
        scaled = {
            name: (pdf[name] - train_pdf[name].min()) / width
            for name, width in widths.items()
        }
        bins = [
            np.floor(num_bins * scaled[name]).clip(0, num_bins - 1)
            for name, num_bins in features.BINS.items()
        ]
        return np.column_stack(
            [
                np.ones(len(pdf)),
                pdf.pclass,
                family_size,
                family_size == 1,
                port_code,
                pdf.sex != "male",
                *bins,
            ]
        )

    design_matrix = featurise(train_pdf)
    weights = np.zeros(8)
    penalty = np.diag([0.0] + [1.0] * 7)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (probs - train_pdf.survived) + penalty @ weights
        weights -= np.linalg.solve(
            design_matrix.T * (probs * (1 - probs)) @ design_matrix + penalty, gradient
        )
    test_pdf = run_sql(any_data, outliers_sql).to_pandas()
    assert predictions.survival_prob[test_pdf.passengerid].tolist() == pytest.approx(
        1 / (1 + np.exp(-featurise(test_pdf) @ weights))
    )
    output_pdf = pd.concat(map(pd.read_csv, (tmp_path / "out").glob("*.csv")))
    assert (
        dict(zip(output_pdf.PassengerId, output_pdf.Survived))
        == predictions.survived.to_dict()
    )


def test_predictions_are_null_when_training_statistic_is_missing(spark, small_data):
    passengers = read_table(spark, small_data, "passengers")
    predictions = SurvivalModel.fit(passengers.where("age IS NULL")).predict(passengers)
    assert_rows_equal(predictions.drop("passengerid").distinct(), [(None, None)])


def test_kernel_svm_returns_equal_margins_for_equal_inputs(spark, data):
    inputs = (
        run_sql(data, sql.PASSENGER_FEATURES)
        .to_pandas()
        .drop(columns="survived")
        .dropna()
    )
    result = (
        queries.survival_kernel_svm(spark, data)
        .toPandas()
        .merge(inputs, how="outer", validate="1:1")
    )
    test_pdf = result[result.split == "test"]
    assert (
        result.margin.notna().all()
        and (result.groupby(features.INPUTS).margin.nunique() == 1).all()
    )
    assert len(test_pdf) / result.survived.count() == pytest.approx(0.2, abs=0.03)
    assert (test_pdf.prediction == test_pdf.survived).mean() > 0.72
