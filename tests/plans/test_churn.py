import math

import pytest

from featureworks.plans.churn import model, queries, sql, views
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, stop


@pytest.fixture
def subscriptions(spark, data):
    return queries.churn_training_views(spark, data)


def test_categorical_view_excludes_numeric_features(spark, subscriptions):
    expected = subscriptions.drop("tenuremonths", "monthlycharges", "totalcharges")
    assert_rows_equal(spark.table(views.CATEGORICAL_VIEW), expected)


def test_published_views_are_visible_in_new_session(spark, any_data, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), schema="telco")
    paths = (
        f"{any_data}/telco_{table}.parquet" for table in ("demographics", "services")
    )
    views.publish_catalog_views(warehouse, *paths)
    new_session = spark.newSession()
    assert_matches_sql(
        new_session.table(f"telco.{views.TRAINING_VIEW}"),
        any_data,
        sql.CHURN_TRAINING_VIEWS,
    )
    assert len(new_session.table(f"telco.{views.CATEGORICAL_VIEW}").columns) == 18


def test_profile_stores_the_training_table_and_class_balance(warehouse, subscriptions):
    views.profile_subscriptions(warehouse, subscriptions)
    assert_rows_equal(
        warehouse.read(views.TRAINING_TABLE), subscriptions.drop(views.KEY)
    )
    assert_rows_equal(
        warehouse.read(views.CLASS_BALANCE).drop("percentage"),
        subscriptions.groupBy(views.TARGET).count(),
    )


def test_forest_beats_random_baseline_and_saved_model_reproduces_scores(
    spark, warehouse, subscriptions, data, monkeypatch
):
    predictions = model.predict_churn(warehouse, subscriptions)
    expected = run_sql(
        data, f"SELECT customerid, churnvalue FROM ({sql.CHURN_TRAINING_VIEWS})"
    )
    assert_rows_equal(predictions.select(views.KEY, views.TARGET), expected)

    result = predictions.toPandas()
    test_pdf = result[result.split == "test"]
    assert ((result.split == "new") == result.churnvalue.isna()).all()
    assert len(test_pdf) / result.churnvalue.count() == pytest.approx(0.2, abs=0.025)
    balanced_accuracy = (
        (test_pdf.predicted_churn == test_pdf.churnvalue)
        .groupby(test_pdf.churnvalue)
        .mean()
        .mean()
    )
    assert balanced_accuracy > 0.65
    assert warehouse.read(model.TEST_REPORT).first().balanced_accuracy == pytest.approx(
        balanced_accuracy
    )
    assert warehouse.read(model.IMPORTANCE_REPORT).count() == 19
    assert (
        not warehouse.read(model.MISSING_INPUTS)
        .where("split = 'train' AND column_name = 'totalcharges'")
        .isEmpty()
    )

    monkeypatch.setattr(queries, "train_churn", stop)
    assert_rows_equal(
        queries.churn_score(spark, data, Warehouse(spark, warehouse.root, "telco")),
        predictions.drop("split"),
    )


def test_rule_permutation_importance_is_close_to_expected_value(spark, any_data):
    services_pdf = (
        read_table(spark, any_data, "telco_services")
        .toPandas()
        .dropna(subset="churnvalue")
    )
    rule_masks = {
        "contract": services_pdf.contract == "Monthly",
        "tenuremonths": services_pdf.tenuremonths < 24,
        "monthlycharges": services_pdf.monthlycharges > 50,
    }

    def compute_accuracy(permuted_feature=None):
        churn_prob = math.prod(
            mask.mean() if name == permuted_feature else mask
            for name, mask in rule_masks.items()
        )
        return (1 - abs(churn_prob - services_pdf.churnvalue)).mean()

    result = queries.churn_rule_importance(spark, any_data).collect()
    assert len(result) == 15
    for feature, baseline, importance in result:
        tolerance = 1 / math.sqrt(len(services_pdf)) if feature in rule_masks else 0
        assert baseline == pytest.approx(compute_accuracy())
        assert importance == pytest.approx(
            compute_accuracy() - compute_accuracy(feature), abs=tolerance
        )
