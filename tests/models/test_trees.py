import pytest
from pyspark.sql import functions as F

from featureworks.models.deployment import register_tabular
from featureworks.models.tabular import TabularModel
from featureworks.models.training import NoTrainingRowsError
from featureworks.models.tree_nodes import TreeNodes
from featureworks.models.trees import (
    TreeModel,
    boosted_trees,
    class_forest,
    decision_tree,
    probability_forest,
)
from featureworks.operators.scoring import make_row_udf
from tests.support import assert_rows_equal, roc_auc

FEATURES = ["x", "y", "noise"]


@pytest.fixture
def rows(spark):
    features_df = spark.range(6000).selectExpr(
        "id", "id % 40 AS x", "id div 40 % 30 AS y", "pmod(hash(id), 9) AS noise"
    )
    return features_df.selectExpr("*", "int(x + y + pmod(hash(-id), 12) > 50) AS label")


def fit(learner, rows):
    return TreeModel.fit(learner, rows, ["id"], FEATURES, "label")


def test_forest_is_independent_of_partitioning_and_row_order(spark, rows):
    reordered_df = rows.repartition(5).sortWithinPartitions(F.desc("id"))
    models = (
        fit(probability_forest(trees=5, max_depth=4), df) for df in (rows, reordered_df)
    )
    assert_rows_equal(*(model.score(rows, "p") for model in models))


def test_forest_achieves_high_auc_on_minority_class(spark, rows):
    imbalanced_df = rows.withColumn(
        "label", F.expr("int(x > 30 AND pmod(hash(id + 1), 5) = 0)")
    )
    scored_pdf = (
        fit(probability_forest(trees=5, max_depth=3), imbalanced_df)
        .score(imbalanced_df, "p")
        .toPandas()
    )
    assert roc_auc(scored_pdf.label, scored_pdf.p) > 0.85


@pytest.mark.parametrize(
    "learner",
    [
        lambda _, depth: decision_tree(depth),
        probability_forest,
        class_forest,
        boosted_trees,
    ],
)
def test_loaded_node_predictions_match_model(spark, warehouse, rows, learner):
    model = fit(learner(4, 4), rows)
    nodes = TreeNodes.load(spark, warehouse.save_model("model", model))
    scored_df = model.score(rows, "expected").withColumn(
        "actual", make_row_udf(nodes.predict)(*FEATURES)
    )
    assert scored_df.where("abs(expected - actual) > 1e-12").isEmpty()


def test_truncated_deep_tree_matches_shallow_tree(spark, warehouse, rows):
    truncated_tree = TreeNodes.load(
        spark, warehouse.save_model("deep", fit(decision_tree(7), rows))
    ).cut_at(3)
    shallow_tree = fit(decision_tree(3), rows)
    scored_df = shallow_tree.score(rows, "expected")
    assert scored_df.where(
        F.col("expected") != make_row_udf(truncated_tree.predict, "int")(*FEATURES)
    ).isEmpty()
    assert truncated_tree.leaf_count() == (shallow_tree.fitted.numNodes + 1) / 2 < 8


@pytest.mark.parametrize("learner", [class_forest, probability_forest, boosted_trees])
def test_loaded_model_matches_original_on_nulls_and_unseen_categories(
    spark, warehouse, rows, learner
):
    rows = rows.withColumn("kind", F.col("y").cast("string"))
    columns = {
        "keys": ["id"],
        "categorical": ["kind"],
        "numeric": ["x"],
        "label": "label",
    }
    model = TabularModel.fit(
        learner(trees=2, max_depth=3), rows.where("y < 25"), **columns
    )
    model_path = warehouse.save_model("model", model)
    loaded_model = TabularModel.load(spark, model_path)
    registered_model = register_tabular(spark, "saved", model_path)
    unseen_df = rows.selectExpr("id", "nullif(x, 3) AS x", "nullif(kind, '4') AS kind")
    assert_rows_equal(
        loaded_model.score(unseen_df, "p").dropna(subset="p"),
        model.score(unseen_df, "p"),
    )
    sql_scored_df = unseen_df.selectExpr(
        "*", registered_model.call("_probability"), registered_model.call("_flag")
    )
    assert_rows_equal(
        sql_scored_df, model.score(unseen_df, "p").selectExpr("*", "int(p > 0.5)")
    )


def test_fit_raises_on_empty_training_data(spark, rows):
    with pytest.raises(NoTrainingRowsError):
        fit(decision_tree(3), rows.limit(0))


@pytest.mark.parametrize("depth", [0, 8, 9])
def test_node_scores_match_model_on_split_thresholds_and_non_finite_values(
    spark, warehouse, rows, depth
):
    model = fit(probability_forest(3, depth), rows)
    nodes = TreeNodes.load(spark, warehouse.save_model("model", model))
    non_finite_expr = "CASE id % 7 WHEN 0 THEN double('nan') WHEN 1 THEN double('inf') WHEN 2 THEN double('-inf') ELSE y END AS y"
    features_df = rows.where("id < 5997").selectExpr(
        "id", "x + 0.5D AS x", non_finite_expr, "noise"
    )
    assert (
        nodes.score(model.score(features_df, "expected"), "actual")
        .where("NOT expected <=> actual")
        .isEmpty()
    )
