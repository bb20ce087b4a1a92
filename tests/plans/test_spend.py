import numpy as np
import pytest

from featureworks.plans.spend import customers, queries
from featureworks.plans.spend.customers import ENGAGEMENT_FEATURES, SPEND_COLUMN
from featureworks.sources.tables import read_table
from tests.support import assert_rows_equal, run_sql


def reference_least_squares(train_pdf):
    return np.linalg.lstsq(
        train_pdf[ENGAGEMENT_FEATURES].assign(one=1.0), train_pdf[SPEND_COLUMN]
    )[0]


def test_stored_customers_keep_original_column_names(warehouse, tmp_path):
    # Synthetic customer record.
    (tmp_path / "customers.csv").write_text(
        'Email,Address,Avg. Session Length\na@example.org,"1 Road\nTown",0.1\n'
    )
    loaded_df = customers.load_customers(warehouse, str(tmp_path / "customers.csv"))
    assert loaded_df.first().asDict() == {
        "email": "a@example.org",
        "address": "1 Road\nTown",
        "avg_session_length": 0.1,
    }
    assert warehouse.read(customers.CUSTOMERS).columns == [
        "Email",
        "Address",
        "Avg. Session Length",
    ]
    assert_rows_equal(warehouse.read(customers.LOAD_REPORT), [(1,)])


def test_coefficients_match_reference(spark, any_data):
    complete_pdf = (
        read_table(spark, any_data, "shop_customers")
        .toPandas()
        .dropna(subset=[*ENGAGEMENT_FEATURES, SPEND_COLUMN])
    )
    expected = [
        (*term, len(complete_pdf))
        for term in zip(
            [*ENGAGEMENT_FEATURES, "intercept"], reference_least_squares(complete_pdf)
        )
    ]
    assert_rows_equal(queries.spend_coefficients(spark, any_data), expected)


def test_predictions_match_reference_fit_on_train_split(spark, data, warehouse):
    customers_df = read_table(spark, data, "shop_customers")
    result = (
        customers.predict_spend(warehouse, customers_df)
        .toPandas()
        .merge(customers_df.toPandas(), how="outer", validate="1:1")
    )
    is_complete = result[[*ENGAGEMENT_FEATURES, SPEND_COLUMN]].notna().all(axis=1)
    assert ((result.split != "incomplete") == is_complete).all()
    assert (result.split == "test").sum() / is_complete.sum() == pytest.approx(
        0.3, abs=0.045
    )

    expected = result[ENGAGEMENT_FEATURES].assign(
        one=1.0
    ).to_numpy() @ reference_least_squares(result[result.split == "train"])
    assert result.predicted_spend.to_numpy() == pytest.approx(
        expected, rel=1e-9, nan_ok=True
    )
    assert warehouse.read(customers.ERROR_METRICS).first().mae == pytest.approx(
        (result[SPEND_COLUMN] - expected).abs().mean()
    )


def test_saved_model_resolves_features_by_name_in_any_column_order(
    spark, any_data, warehouse
):
    weights = {
        row.term: row.coefficient
        for row in queries.spend_coefficients(spark, any_data).collect()
    }
    formula = " + ".join(
        f"{weight!r} * {1 if term == 'intercept' else term}"
        for term, weight in weights.items()
    )
    expected = run_sql(
        any_data,
        f"SELECT email, {', '.join(ENGAGEMENT_FEATURES)}, {formula} FROM shop_customers",
    )
    scored_df = queries.customer_spend_score(spark, any_data, warehouse)
    assert_rows_equal(scored_df, expected)
    assert_rows_equal(
        customers.score_customers(
            warehouse, scored_df.select(*reversed(ENGAGEMENT_FEATURES), "email")
        ),
        expected,
    )
