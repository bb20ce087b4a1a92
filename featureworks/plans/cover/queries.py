"""Cover type analyses and models over the ``cover_cells`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.evaluation.classification import (
    classification_report,
    confusion_matrix,
)
from featureworks.models.knn import find_neighbours, majority_vote
from featureworks.operators.neighbours import NeighbourSearch
from featureworks.operators.sampling import exact_split
from featureworks.plans.cover.cells import (
    COVER_TYPES,
    FEATURES,
    KEY,
    LABEL,
    SEED,
    TEST_SHARE,
)
from featureworks.plans.cover.model import (
    classify_cells,
    compare_depths,
    deploy_tree,
    get_top_features,
    score_in_batches,
    score_in_sql,
    extract_leaf_rules,
)
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import Warehouse

COMPARED_DEPTHS = (3, 5, 10, 20)

# Heuristic baseline for model comparison: predict the typical cover type of each elevation band.
ELEVATION_RULE = """
    CASE WHEN elevation < 2550 THEN 3 WHEN elevation < 3000 THEN 2
         WHEN elevation < 3300 THEN 1 WHEN elevation >= 3300 THEN 7 END
"""


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_cells")


def _read_complete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_cells(spark, data_dir).dropna()


def _predict_by_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_cells(spark, data_dir).withColumn(
        "typical_cover", F.expr(ELEVATION_RULE)
    )


def cover_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell to train or test, with exactly 20% (rounded up) in the test set."""
    return exact_split(
        _read_cells(spark, data_dir).select(KEY, LABEL), [KEY], TEST_SHARE, SEED
    )


def cover_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the ``ELEVATION_RULE`` baseline."""
    matrix = confusion_matrix(
        _predict_by_elevation(spark, data_dir),
        COVER_TYPES,
        label=LABEL,
        prediction="typical_cover",
    )
    return matrix.withColumnRenamed("actual", "actual_type")


def cover_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and average precision, recall and F1 for the ``ELEVATION_RULE`` baseline."""
    return classification_report(
        _predict_by_elevation(spark, data_dir), label=LABEL, prediction="typical_cover"
    )


def cover_type_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify cells that have no missing values with a shallow decision tree and a small random forest."""
    return classify_cells(
        Warehouse.scratch(spark, "cover"), _read_complete_cells(spark, data_dir)
    )


def cover_type_batched_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells that have no missing values with a saved decision tree, using a vectorized UDF."""
    cells = _read_complete_cells(spark, data_dir)
    return score_in_batches(
        deploy_tree(Warehouse.scratch(spark, "cover"), cells), cells
    )


def cover_type_sql_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same predictions as :func:`cover_type_batched_scoring` in SQL, using UDTFs."""
    cells = _read_complete_cells(spark, data_dir)
    deploy_tree(Warehouse.scratch(spark, "cover"), cells)
    return score_in_sql(cells)


def cover_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven most important features of a shallow decision tree."""
    return get_top_features(_read_complete_cells(spark, data_dir), count=7)


def cover_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision rules of a shallow tree, each with its predicted cover type and row count."""
    return extract_leaf_rules(
        Warehouse.scratch(spark, "cover"), _read_complete_cells(spark, data_dir)
    )


def cover_tree_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test accuracy at increasing tree depths to show where overfitting starts."""
    return compare_depths(
        Warehouse.scratch(spark, "cover"),
        _read_complete_cells(spark, data_dir),
        COMPARED_DEPTHS,
    )


def cover_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled cell by majority vote of its five nearest labelled neighbours (exact k-NN)."""
    cells = _read_cells(spark, data_dir).dropna(subset=FEATURES)
    has_label = F.col(LABEL).isNotNull()
    votes = majority_vote(
        find_neighbours(
            cells.filter(~has_label), cells.filter(has_label), KEY, FEATURES, LABEL
        ),
        KEY,
    )
    return votes.selectExpr(
        KEY, "prediction AS predicted_cover_type", "votes", "bigint(farthest_distance)"
    )


def approx_cover_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours, with high recall, for each cell that has no missing values."""
    cells = _read_complete_cells(spark, data_dir)
    search = NeighbourSearch(reach=0.6)
    knn_df = find_neighbours(
        cells, cells, KEY, FEATURES, LABEL, search, exclude_self=True
    )
    return knn_df.selectExpr(
        KEY,
        "neighbour_rank",
        "neighbour_id",
        "bigint(squared_distance)",
        "label neighbour_type",
    )
