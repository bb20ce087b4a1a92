"""Check that ML and sampling queries return all expected rows, with values in range, on edge-case data."""

import pytest

from featureworks.plans.cards import queries as cards
from featureworks.plans.cards.sql import CARD_TEMPORAL_SPLIT
from featureworks.plans.churn import queries as churn
from featureworks.plans.churn.sql import CHURN_TRAINING_VIEWS
from featureworks.plans.cover import queries as cover
from featureworks.plans.passengers import queries as passengers
from featureworks.plans.payments import queries as payments
from featureworks.plans.retail import queries as retail
from featureworks.plans.spend import queries as spend
from tests.support import assert_rows_equal, run_queries_concurrently, run_sql

ORDERS = "SELECT DISTINCT * FROM retail_orders"
COMPLETE_CELLS = "FROM cover_cells WHERE COLUMNS(*) IS NOT NULL"
COMPLETE_PAYMENTS = "FROM anon_payments WHERE NOT isnan(COLUMNS(*)::DOUBLE)"

CASES = {
    cards.card_fraud_train: (CARD_TEMPORAL_SPLIT, "fraud_prob BETWEEN 0 AND 1"),
    cards.transaction_sample: ("SELECT DISTINCT * FROM card_transactions", "true"),
    retail.retail_fraud_forest: (
        ORDERS,
        "fraud_prob BETWEEN 0 AND 1 AND (split = 'new') = isnull(isfraud)",
    ),
    retail.retail_fraud_boosted: (
        ORDERS,
        "fraud_prob BETWEEN 0 AND 1 AND (split <> 'train') = isnull(train_weight)",
    ),
    churn.churn_prediction: (
        CHURN_TRAINING_VIEWS,
        "predicted_churn = int(churn_prob > 0.5)",
    ),
    payments.payment_undersample: (COMPLETE_PAYMENTS, "kept OR fraud_class = 0"),
    passengers.survival_kernel_svm: (
        "FROM passengers WHERE pclass + sibsp + parch + fare IS NOT NULL",
        "prediction = int(margin > 0)",
    ),
    cover.cover_random_split: ("FROM cover_cells", "test_rows = 60"),
    cover.cover_type_classification: (
        COMPLETE_CELLS,
        "tree_prediction IN (1, 2, 5) AND forest_prediction IN (1, 2, 5)",
    ),
    cover.cover_type_batched_scoring: (
        COMPLETE_CELLS,
        "predicted_cover_type IN (1, 2, 5)",
    ),
    cover.approx_cover_neighbours: (
        f"SELECT *, unnest(range(5)) {COMPLETE_CELLS}",
        "neighbour_id <> cell_id",
    ),
    spend.customer_spend_prediction: (
        "FROM shop_customers",
        "split = 'incomplete' OR predicted_spend IS NOT NULL",
    ),
}


@pytest.fixture(scope="module")
def results(spark, awkward_data):
    return run_queries_concurrently(spark, dict.fromkeys(CASES, awkward_data))


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_returns_all_expected_rows_with_valid_values(
    results, awkward_data, query
):
    expected_rows_sql, condition = CASES[query]
    result = results[query].result()
    key = result.columns[0]
    assert_rows_equal(
        result.selectExpr(key, condition),
        run_sql(awkward_data, f"SELECT {key}, true FROM ({expected_rows_sql})"),
    )
