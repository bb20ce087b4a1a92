"""Train, score and interpret tree-based cover type classifiers. Input cells must have no missing values."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.evaluation.classification import (
    classification_report,
    confusion_matrix,
)
from featureworks.models.tree_nodes import TreeNodes
from featureworks.models.trees import (
    EnsembleSize,
    TreeModel,
    class_forest,
    decision_tree,
)
from featureworks.operators.scoring import (
    make_batch_udf,
    register_batching_udtfs,
    make_row_udf,
)
from featureworks.plans.cover.cells import COVER_TYPES, FEATURES, KEY, LABEL, cell_split
from featureworks.sources.tables import create_local_dataframe
from featureworks.sources.warehouse import Warehouse

INTERPRETABLE_DEPTH = 3
SCORING_DEPTH = 5
FOREST_SIZE = EnsembleSize(trees=5, max_depth=16)

TREE = "cover_type_tree"
PREDICTIONS = "cover_type_predictions"
BATCH_FUNCTION = "predict_cover_types"


def _fit(estimator: Estimator, cells: DataFrame) -> TreeModel:
    return TreeModel.fit(estimator, cells, [KEY], FEATURES, LABEL)


def _filter_training_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(cell_split() == "train")


def _fit_and_save_tree(
    warehouse: Warehouse, cells: DataFrame, max_depth: int
) -> TreeNodes:
    model_dir = warehouse.save_model(
        f"{TREE}_depth_{max_depth}", _fit(decision_tree(max_depth), cells)
    )
    return TreeNodes.load(warehouse.spark, model_dir)


def classify_cells(
    warehouse: Warehouse, cells: DataFrame, forest_size: EnsembleSize = FOREST_SIZE
) -> DataFrame:
    """Write and return the predictions of a shallow tree and a small random forest. Also write their test reports."""
    estimators = {
        "tree_prediction": decision_tree(INTERPRETABLE_DEPTH),
        "forest_prediction": class_forest(*forest_size),
    }
    models = TreeModel.fit_all(
        estimators.values(), _filter_training_cells(cells), [KEY], FEATURES, LABEL
    )
    scored_df = cells.withColumn("split", cell_split())
    for name, model in zip(estimators, models, strict=True):
        scored_df = model.score(scored_df, name)
    predictions = warehouse.replace(
        PREDICTIONS, scored_df.select(KEY, LABEL, "split", *estimators)
    )

    test_df = predictions.filter("split = 'test'")
    reports = {}
    for name in estimators:
        reports[f"cover_{name}_report"] = classification_report(
            test_df, label=LABEL, prediction=name
        )
        reports[f"cover_{name}_confusion"] = confusion_matrix(
            test_df, COVER_TYPES, label=LABEL, prediction=name
        )
    warehouse.replace_all(reports)
    return predictions


def deploy_tree(warehouse: Warehouse, cells: DataFrame) -> TreeNodes:
    """Train, save and reload the scoring tree, and register it as a SQL UDF over batches of feature vectors."""
    tree = _fit_and_save_tree(warehouse, _filter_training_cells(cells), SCORING_DEPTH)
    warehouse.spark.udf.register(BATCH_FUNCTION, make_batch_udf(tree.predict, "int"))
    return tree


def score_in_batches(tree: TreeNodes, cells: DataFrame) -> DataFrame:
    """Predict each cell's cover type with ``tree``, in batches of up to 1,000 rows."""
    prediction = make_row_udf(tree.predict, "int")(*FEATURES)
    return cells.select(
        KEY,
        LABEL,
        cell_split().alias("split"),
        prediction.alias("predicted_cover_type"),
    )


def score_in_sql(cells: DataFrame) -> DataFrame:
    """Score cells with the deployed tree in SQL, using UDTFs to batch the rows and unbatch the predictions."""
    register_batching_udtfs(cells.sparkSession)
    return cells.sparkSession.sql(
        f"""
        WITH scored AS (
            SELECT ids, {BATCH_FUNCTION}(inputs) AS classes
            FROM batch_rows(TABLE(SELECT {KEY}, array({", ".join(FEATURES)}) AS inputs FROM {{cells}}))
        )
        SELECT id AS {KEY}, int(output) AS predicted_cover_type FROM scored, LATERAL unbatch_rows(ids, classes)
        """,
        cells=cells,
    )


def get_top_features(cells: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` features of a shallow tree, ranked by rounded impurity-based importance."""
    scores = _fit(decision_tree(INTERPRETABLE_DEPTH), cells).importances()
    ranked = sorted(
        ((name, round(score, 3)) for name, score in scores.items()),
        key=lambda item: (-item[1], item[0]),
    )
    rows = [(rank, *item) for rank, item in enumerate(ranked[:count], start=1)]
    return create_local_dataframe(
        cells.sparkSession,
        rows,
        "importance_rank int, feature string, importance double",
    )


def extract_leaf_rules(warehouse: Warehouse, cells: DataFrame) -> DataFrame:
    """Fit and save a shallow tree, and return each leaf's rule, majority class, row count and correct count."""
    counts = cells.groupBy(
        _fit_and_save_tree(warehouse, cells, INTERPRETABLE_DEPTH).rule().alias("rule"),
        LABEL,
    ).count()
    return counts.groupBy("rule").agg(
        F.max_by(LABEL, F.struct("count", -F.col(LABEL))).alias("predicted_cover_type"),
        F.sum("count").alias("row_count"),
        F.max("count").alias("correct_count"),
    )


def compare_depths(
    warehouse: Warehouse, cells: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Return leaf count and accuracy per tree depth. Only the deepest tree is trained, then pruned to each depth."""
    deepest_tree = _fit_and_save_tree(
        warehouse, _filter_training_cells(cells), max(depths)
    )
    trees = [deepest_tree.cut_at(depth) for depth in depths]
    correct_flags = (
        (make_row_udf(tree.predict, "int")(*FEATURES) == F.col(LABEL)).cast("int")
        for tree in trees
    )
    evaluated_df = cells.select(
        cell_split().alias("split"), F.array(*correct_flags).alias("hits")
    )
    accuracy_exprs = (
        f"array(avg(if(split = 'train', hits[{index}], NULL)), avg(if(split = 'test', hits[{index}], NULL)))"
        for index in range(len(trees))
    )
    count, *accuracies = evaluated_df.selectExpr("count(*)", *accuracy_exprs).first()
    rows = [
        (depth, count, tree.leaf_count(), *acc)
        for depth, tree, acc in zip(depths, trees, accuracies, strict=True)
    ]
    schema = "max_depth int, rows_used long, leaf_count long, train_accuracy double, test_accuracy double"
    return create_local_dataframe(warehouse.spark, rows, schema)
