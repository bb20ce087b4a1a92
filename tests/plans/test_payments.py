import numpy as np
import pytest

from featureworks.plans.payments import detection, queries
from featureworks.plans.payments.detection import KEY, LABEL, MEASURES
from featureworks.sources.tables import read_table
from tests.support import assert_rows_equal, stop


@pytest.fixture(params=["ordinary", "awkward"])
def data(request, data, awkward_data):
    return awkward_data if request.param == "awkward" else data


@pytest.fixture
def payments(spark, data):
    return read_table(spark, data, "anon_payments").toPandas().set_index(KEY)


def reference_logistic_probabilities(train_pdf, scoring_pdf):
    """Fit logistic regression locally by iteratively reweighted least squares and return predicted probabilities."""
    features = train_pdf[MEASURES].assign(one=1.0).to_numpy()
    penalty = np.diag([1.0] * len(MEASURES) + [0.0])
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian,
            features.T @ (probs - train_pdf[LABEL].to_numpy()) + penalty @ weights,
        )
    return 1 / (1 + np.exp(-scoring_pdf[MEASURES].assign(one=1.0).to_numpy() @ weights))


def test_logistic_fit_matches_reference(spark, data, payments):
    complete_pdf = payments.dropna(subset=[LABEL, *MEASURES])
    fitted_df = queries.fraud_logistic_fit(spark, data).select(KEY, "fraud_prob")
    assert_rows_equal(
        fitted_df,
        zip(
            complete_pdf.index,
            reference_logistic_probabilities(complete_pdf, complete_pdf),
        ),
    )


def test_cross_validation_predictions_are_out_of_fold(spark, data, payments):
    result = (
        queries.fraud_cross_validation(spark, data)
        .toPandas()
        .join(payments[MEASURES], on=KEY)
    )
    assert len(result) == len(payments.dropna(subset=[LABEL, *MEASURES]))
    accuracies = []
    for fold, fold_pdf in result.groupby("fold"):
        assert (
            fold_pdf.prediction
            == (
                reference_logistic_probabilities(result[result.fold != fold], fold_pdf)
                > 0.5
            )
        ).all()
        accuracies.append((fold_pdf.prediction == fold_pdf[LABEL]).mean())
        assert fold_pdf.fold_accuracy.unique() == pytest.approx(accuracies[-1:])
    assert result.mean_accuracy.unique() == pytest.approx([sum(accuracies) / 5])


def test_rare_fraud_model_fits_on_balanced_train_split_only(
    spark, data, payments, warehouse
):
    predictions_df = detection.detect_rare_fraud(
        warehouse, read_table(spark, data, "anon_payments")
    )
    result = predictions_df.toPandas().join(payments, on=KEY)
    assert len(result) == len(payments.dropna())
    assert (
        result[result.split != "unused"].actual_label.value_counts().tolist()
        == [result.actual_label.sum()] * 2
    )
    assert (
        result.prediction
        == (
            reference_logistic_probabilities(result[result.split == "train"], result)
            > 0.5
        )
    ).all()

    test_pdf = result[result.split == "test"]
    assert_rows_equal(
        warehouse.read(detection.TEST_PAYMENTS).select(KEY, "v1"),
        zip(test_pdf[KEY], test_pdf.v1),
    )
    assert_rows_equal(warehouse.read(detection.TEST_SIZE), [(len(test_pdf),)])
    assert (
        warehouse.read(detection.CLASS_SHARES)
        .where("stage = 'after' AND percentage = 50")
        .count()
        == 2
    )
    assert warehouse.read(detection.CROSS_VALIDATION).count() == 5


def test_approx_quartiles_are_within_rank_tolerance(spark, data, payments):
    estimates = queries.approx_payment_quartiles(spark, data).collect()
    assert len(estimates) == 30
    for column, count, *quartiles in estimates:
        values = np.sort(payments[column].dropna())
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                abs(np.flatnonzero(values == estimate) + 1 - quantile * count).min()
                <= 0.001 * count + 1
            )


def test_shuffle_keeps_incomplete_payments_and_undersampling_drops_them(
    spark, data, payments
):
    assert_rows_equal(
        queries.payment_shuffle(spark, data).select("shuffle_position"),
        zip(range(len(payments))),
    )
    assert_rows_equal(
        queries.payment_undersample(spark, data).select(KEY),
        zip(payments.dropna().index),
    )


def test_saved_model_reproduces_scores_without_refitting(
    spark, any_data, warehouse, monkeypatch
):
    payments_df = read_table(spark, any_data, "anon_payments")
    fitted_df = detection.fraud_probabilities(warehouse, payments_df).selectExpr(
        KEY, "fraud_prob", "int(fraud_prob > 0.5)"
    )
    monkeypatch.setattr(detection, "fit_logistic", stop)
    scored_df = queries.payment_fraud_score(spark, any_data, warehouse)
    assert_rows_equal(scored_df.join(fitted_df, "payment_id", "left_semi"), fitted_df)
    complete_count = payments_df.dropna(subset=MEASURES).count()
    counts_df = scored_df.selectExpr(
        "count(*)", "count(fraud_prob)", "count(prediction)"
    )
    assert_rows_equal(
        counts_df, [(payments_df.count(), complete_count, complete_count)]
    )
