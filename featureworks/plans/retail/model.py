"""Fraud classifiers for enriched orders: a random forest and class-weighted boosted trees."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.evaluation.classification import binary_confusion
from featureworks.evaluation.importance import permutation_importance
from featureworks.functions.coding import predicted_label
from featureworks.functions.draws import labelled_split
from featureworks.models.deployment import register_tabular
from featureworks.models.tabular import TabularModel
from featureworks.models.trees import (
    BOOSTING_SIZE,
    FOREST_SIZE,
    EnsembleSize,
    boosted_trees,
    probability_forest,
)
from featureworks.operators.preprocessing import class_weight
from featureworks.plans.retail.tables import (
    BOOSTED_DETECTION,
    BOOSTED_TREES_MODEL,
    ENRICHED_ORDERS,
    ENRICHED_ORDERS_PROJECTED,
    FOREST_MODEL,
    FOREST_DETECTION,
    FRAUD_DETECTION,
    IMPORTANCE_REPORT,
    TEST_REPORT,
    TRAINING,
)
from featureworks.session import run_concurrently
from featureworks.sources.warehouse import Warehouse

CATEGORICAL_COLUMNS = [
    "city",
    "shipping_zipcode",
    "shipping_state",
    "payment_network",
    "payment_type",
]
NUMERIC_COLUMNS = ["avg_price_per_item", "total_trnx_amount", "ip_to_shipping_distance"]
TEST_SHARE = 0.25
SEED = 42


def with_split(enriched: DataFrame) -> DataFrame:
    """Add a ``split`` column: 'train' or 'test' for labelled orders, 'new' for unlabelled ones."""
    return enriched.withColumn(
        "split", labelled_split("isfraud", ["trnx_id"], TEST_SHARE, SEED)
    )


def flag_orders(
    model: TabularModel, enriched: DataFrame, flag: str = "fraud_flag"
) -> DataFrame:
    """Add ``fraud_prob`` and a ``flag`` column that is 1 where the probability exceeds 0.5."""
    return model.score(enriched, "fraud_prob").withColumn(
        flag, predicted_label("fraud_prob")
    )


def compute_feature_importance(model: TabularModel, orders: DataFrame) -> DataFrame:
    """Compute each feature's permutation importance as the drop in accuracy on the test split."""
    predict = partial(flag_orders, model, flag="prediction")
    test_df = orders.filter("split = 'test'")
    return permutation_importance(
        test_df,
        predict,
        keys=["trnx_id"],
        features=model.inputs,
        label="isfraud",
        seed=SEED,
    )


def fit_forest(enriched: DataFrame, size: EnsembleSize = FOREST_SIZE) -> TabularModel:
    """Fit a random forest and its preprocessing on the training split."""
    train_df = with_split(enriched).filter("split = 'train'")
    columns = {
        "categorical": [*CATEGORICAL_COLUMNS, "is_masked"],
        "numeric": NUMERIC_COLUMNS,
        "label": "isfraud",
    }
    return TabularModel.fit(
        probability_forest(*size, seed=SEED), train_df, keys=["trnx_id"], **columns
    )


def train_forest(warehouse: Warehouse, size: EnsembleSize = FOREST_SIZE) -> None:
    """Fit the random forest on the enriched orders table and save it."""
    warehouse.save_model(
        FOREST_MODEL, fit_forest(warehouse.read(ENRICHED_ORDERS), size)
    )


def load_forest(warehouse: Warehouse) -> TabularModel:
    """Load the saved random forest."""
    return TabularModel.load(warehouse.spark, warehouse.model_folder(FOREST_MODEL))


def score_table_in_sql(warehouse: Warehouse, model: str, table: str) -> DataFrame:
    """Read a table of enriched orders and add ``fraud_prob`` and ``fraud_flag``. No label column is required.

    The saved ``model`` is called from SQL, where it stays registered as ``<model>_probability`` and ``<model>_flag``.
    """
    sql_model = register_tabular(warehouse.spark, model, warehouse.model_folder(model))
    scored = warehouse.sql(
        f"SELECT *, {sql_model.call('_probability')} AS fraud_prob FROM {{{table}}}"
    )
    return scored.withColumn("fraud_flag", predicted_label("fraud_prob"))


def score_orders(
    warehouse: Warehouse, table: str, *, boosted: bool = False
) -> DataFrame:
    """Score a table of enriched orders with a saved model and overwrite that model's detection table."""
    model, output_table = (
        (BOOSTED_TREES_MODEL, BOOSTED_DETECTION)
        if boosted
        else (FOREST_MODEL, FOREST_DETECTION)
    )
    flagged = score_table_in_sql(warehouse, model, table)
    return warehouse.replace(
        output_table, flagged.select("trnx_id", "fraud_prob", "fraud_flag")
    )


def detect_fraud(warehouse: Warehouse) -> DataFrame:
    """Score the enriched orders with the saved random forest, then overwrite the detection table and test report."""
    flagged = with_split(score_table_in_sql(warehouse, FOREST_MODEL, ENRICHED_ORDERS))
    return _store_flags(
        warehouse,
        flagged.select("trnx_id", "isfraud", "split", "fraud_prob", "fraud_flag"),
    )


def train_boosted(
    warehouse: Warehouse, size: EnsembleSize = BOOSTING_SIZE
) -> TabularModel:
    """Rebuild the training table from the orders with projected distances, then fit and save boosted trees.

    Fraud is so rare that an unweighted model seldom flags it, so the two classes are given equal total weight.
    """
    columns = ", ".join(
        ["trnx_id", *CATEGORICAL_COLUMNS, "is_masked", *NUMERIC_COLUMNS, "isfraud"]
    )
    orders = with_split(
        warehouse.sql(f"SELECT {columns} FROM {{{ENRICHED_ORDERS_PROJECTED}}}")
    )
    is_train = F.col("split") == "train"
    weight = F.when(is_train, class_weight(orders.filter(is_train), "isfraud"))
    model = TabularModel.fit(
        boosted_trees(*size, seed=SEED),
        warehouse.replace(TRAINING, orders.withColumn("train_weight", weight)).filter(
            is_train
        ),
        keys=["trnx_id"],
        categorical=CATEGORICAL_COLUMNS,
        numeric=["is_masked", *NUMERIC_COLUMNS],
        label="isfraud",
        weight="train_weight",
    )
    warehouse.save_model(BOOSTED_TREES_MODEL, model)
    return model


def detect_fraud_boosted(
    warehouse: Warehouse, size: EnsembleSize = BOOSTING_SIZE
) -> DataFrame:
    """Train and save the boosted trees, write the feature importance report and overwrite the detection table."""
    model = train_boosted(warehouse, size)
    orders = warehouse.read(TRAINING)
    flagged = flag_orders(model, orders).selectExpr(
        "trnx_id",
        "isfraud",
        "split",
        "train_weight",
        "fraud_prob",
        "boolean(fraud_flag) AS fraud_flag",
    )
    write_jobs = [
        partial(_store_flags, warehouse, flagged),
        lambda: warehouse.replace(
            IMPORTANCE_REPORT, compute_feature_importance(model, orders)
        ),
    ]
    return run_concurrently(warehouse.spark, write_jobs)[0]


def _store_flags(warehouse: Warehouse, flagged: DataFrame) -> DataFrame:
    stored = warehouse.replace(FRAUD_DETECTION, flagged)
    test_df = stored.filter("split = 'test'")
    warehouse.replace(
        TEST_REPORT, binary_confusion(test_df, label="isfraud", prediction="fraud_flag")
    )
    return stored
