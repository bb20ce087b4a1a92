import numpy as np
import pandas as pd
import pytest

from featureworks.models.linear import fit_least_squares
from featureworks.models.logistic import cross_validate, fit_logistic
from featureworks.models.perceptron import best_epoch, fit_perceptron
from featureworks.models.svm import fit_kernel_svm
from tests.support import assert_rows_equal

FEATURES = ["Time on App", "Avg. Length"]


@pytest.fixture
def table():
    rng = np.random.default_rng(2)
    features = rng.standard_t(3, size=(400, 2)) * [1, 1000]
    target = 2 * features[:, 0] - features[:, 1] / 500 + rng.normal(size=400)
    return pd.DataFrame(features, columns=FEATURES).assign(
        id=range(400), target=target, label=(target > 1).astype(int)
    )


def penalised_gradient(model, pdf):
    weights = np.array(list(model.log_odds.weights.values()))
    log_odds = pdf[FEATURES].to_numpy() @ weights + model.log_odds.intercept
    errors = np.exp(-np.logaddexp(0, -log_odds)) - pdf.label.to_numpy()
    return [errors.sum(), *(errors @ pdf[FEATURES].to_numpy() + weights)]


def test_least_squares_matches_numpy(spark, table):
    fit = fit_least_squares(spark.createDataFrame(table), FEATURES, "target")
    expected = np.linalg.lstsq(table[FEATURES].assign(one=1), table.target)[0]
    assert_rows_equal(
        fit.coefficients(spark),
        [(*term, 400) for term in zip([*FEATURES, "intercept"], expected)],
    )


@pytest.mark.parametrize("redundant", ["0.1D", "3 * `Time on App` - 1"])
def test_collinear_feature_gives_null_coefficients_but_same_predictions(
    spark, table, redundant
):
    df = spark.createDataFrame(table).selectExpr("*", f"{redundant} AS extra")
    fit = fit_least_squares(df, [*FEATURES, "extra"], "target")
    baseline_fit = fit_least_squares(df, FEATURES, "target")
    assert fit.coefficients(spark).where("coefficient IS NOT NULL").isEmpty()
    assert_rows_equal(
        df.select("id", fit.function.value()),
        df.select("id", baseline_fit.function.value()),
    )


@pytest.mark.parametrize("separable", [False, True])
def test_logistic_fit_converges_to_minimum(spark, table, separable):
    if separable:
        table["label"] = (table["Avg. Length"] > 1500).astype(int)
    model = fit_logistic(spark.createDataFrame(table).coalesce(2), FEATURES, "label")
    assert penalised_gradient(model, table) == pytest.approx([0, 0, 0], abs=1e-7)


def test_cross_validation_does_not_leak_held_out_rows(spark):
    df = spark.range(21).selectExpr(
        "id", "if(id = 0, 1000, 0) AS x", "int(id = 0) AS label"
    )
    predictions_df = cross_validate(df, ["id"], ["x"], "label")
    assert_rows_equal(
        predictions_df.select("prediction", "mean_accuracy").distinct(),
        [(0, (4 + 4 / 5) / 5)],
    )


def test_single_class_is_predicted_with_null_probability(spark):
    df = spark.range(1).selectExpr("id AS x", "1 AS label")
    model = fit_logistic(df, ["x"], "label")
    assert_rows_equal(df.select(model.probability(), model.prediction()), [(None, 1)])


def test_perceptron_fits_linearly_separable_data(spark):
    df = (
        spark.range(-20, 21)
        .where("abs(id) > 3")
        .selectExpr("id / 4 AS x", "int(id > 0) AS label")
    )
    assert best_epoch(fit_perceptron(df, ["x"], "label", epochs=3)).correct_rows == 34


def test_kernel_svm_learns_nonlinear_decision_boundary(spark):
    points_pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(1200, 2)), columns=["x", "y"]
    )
    df = spark.createDataFrame(points_pdf.assign(id=range(1200))).selectExpr(
        "*", "x * x + y * y < 1.4 AS inside"
    )
    model = fit_kernel_svm(df.where("id < 800"), ["x", "y"], "inside")
    held_out_pdf = (
        df.where("id >= 800")
        .select("inside", model.margin().alias("margin"))
        .toPandas()
    )
    assert (held_out_pdf.inside == (held_out_pdf.margin > 0)).mean() > 0.95


def test_kernel_svm_converges_within_tolerance_or_raises(spark, monkeypatch):
    features_df = spark.range(4000).selectExpr(
        "id % 7 AS x", "id div 7 % 5 AS y", "pmod(hash(id), 8) AS noise"
    )
    df = features_df.selectExpr("x", "y", "int(x + y + noise > 8) AS label").coalesce(1)

    def compute_objective(model):
        squared_distances = ((model.landmarks[:, None] - model.landmarks) ** 2).sum(
            axis=2
        )
        hinge_loss_df = df.withColumn("margin", model.margin()).selectExpr(
            "sum(greatest(0, 1 - (2 * label - 1) * margin))"
        )
        return (
            model.weights @ np.exp(-model.gamma * squared_distances) @ model.weights / 2
            + hinge_loss_df.first()[0]
        )

    loose_objective, tight_objective = (
        compute_objective(fit_kernel_svm(df, ["x", "y"], "label", tolerance=tol))
        for tol in (1e-3, 1e-6)
    )
    assert tight_objective <= loose_objective <= 1.001 * tight_objective
    monkeypatch.setattr("featureworks.models.svm.MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="converged"):
        fit_kernel_svm(df, ["x", "y"], "label")
