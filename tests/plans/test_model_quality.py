"""Check the model quality of ML queries with default settings, on tables large enough for meaningful metrics."""

import pytest

from featureworks.models.comparison import CLASSIFIERS
from featureworks.plans.cards.queries import BACKTEST_STARTS, card_rolling_backtest
from featureworks.plans.passengers.queries import passenger_model_comparison
from featureworks.plans.passengers.sql import PASSENGER_FEATURES
from featureworks.plans.payments.queries import imbalanced_fraud_detection
from featureworks.plans.retail.queries import (
    retail_fraud_boosted,
    retail_fraud_importance,
)
from tests.support import get_data_dir, run_queries_concurrently, run_sql


@pytest.fixture(scope="module")
def results(spark, data):
    large_table_queries = (
        retail_fraud_boosted,
        card_rolling_backtest,
        retail_fraud_importance,
        imbalanced_fraud_detection,
    )
    data_dirs = dict.fromkeys(large_table_queries, get_data_dir("sf0.1"))
    return run_queries_concurrently(
        spark, data_dirs | {passenger_model_comparison: data}
    )


def test_card_forest_meets_auc_threshold_in_every_backtest_period(results):
    periods = sorted(results[card_rolling_backtest].result().collect())
    assert tuple(period.start_date for period in periods) == BACKTEST_STARTS
    assert all(
        min(period.train_frauds, period.test_frauds) >= 80 and period.roc_auc > 0.7
        for period in periods
    )


def test_boosted_trees_meet_balanced_accuracy_threshold(results):
    test_pdf = results[retail_fraud_boosted].result().where("split = 'test'").toPandas()
    assert (test_pdf.fraud_flag == test_pdf.isfraud).groupby(
        test_pdf.isfraud
    ).mean().mean() > 0.7


def test_masking_and_distance_have_positive_importance_in_retail_forest(results):
    importance = {
        row.feature: row.importance
        for row in results[retail_fraud_importance].result().collect()
    }
    assert importance["is_masked"] > 0 and importance["ip_to_shipping_distance"] > 0


def test_logistic_model_on_balanced_payments_is_accurate(results):
    test_pdf = (
        results[imbalanced_fraud_detection].result().where("split = 'test'").toPandas()
    )
    assert (
        len(test_pdf) >= 150
        and (test_pdf.prediction == test_pdf.actual_label).mean() > 0.75
    )


def test_every_classifier_beats_majority_class_baseline_on_held_out_rows(results, data):
    survived = run_sql(data, PASSENGER_FEATURES).to_pandas().dropna().survived
    result = results[passenger_model_comparison].result().toPandas()
    assert (
        sorted(result.model) == sorted(CLASSIFIERS)
        and (result.rows_used == len(survived)).all()
    )
    baseline_accuracy = max(survived.mean(), 1 - survived.mean())
    assert (result[["train_accuracy", "validation_accuracy"]] > baseline_accuracy).all(
        axis=None
    )
