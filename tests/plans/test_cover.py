import numpy as np
import pytest

from featureworks.plans.cover import cells as cover
from featureworks.plans.cover import model, queries
from featureworks.plans.cover.cells import FEATURES, KEY, LABEL
from featureworks.sources.tables import read_table
from tests.support import assert_rows_equal


@pytest.fixture
def cells(spark, data):
    return read_table(spark, data, "cover_cells").dropna()


@pytest.fixture
def commonest_share(cells):
    return cells.toPandas()[LABEL].value_counts(normalize=True).max()


def test_load_assigns_unique_ids_to_duplicates_and_stores_test_split(
    warehouse, tmp_path
):
    (tmp_path / "cells.csv").write_text(f"2500,{'0,' * 52},3\n" * 50)
    loaded_df = cover.load_cells(warehouse, str(tmp_path / "cells.csv"))
    assert_rows_equal(
        loaded_df.select("row_id", "elevation", FEATURES[-1], LABEL),
        [(i, 2500, None, 3) for i in range(50)],
    )
    test_df = loaded_df.where("split = 'test'").drop("split")
    assert_rows_equal(warehouse.read(cover.TEST_CELLS), test_df)
    assert_rows_equal(warehouse.read(cover.LOAD_REPORT), [(3, 50, test_df.count())])


def test_tree_and_forest_beat_majority_class_baseline(
    warehouse, cells, commonest_share
):
    result = model.classify_cells(warehouse, cells).toPandas()
    test_pdf = result[result.split == "test"]
    assert len(result) == cells.count() and len(test_pdf) / len(
        result
    ) == pytest.approx(0.2, abs=0.02)
    for name in ("tree_prediction", "forest_prediction"):
        accuracy = (test_pdf[name] == test_pdf[LABEL]).mean()
        report_row = (
            warehouse.read(f"cover_{name}_report")
            .where("class_label = 'accuracy'")
            .first()
        )
        assert (
            accuracy > commonest_share + 0.1
            and report_row.f1_score == pytest.approx(accuracy)
        )
        assert warehouse.read(f"cover_{name}_confusion").drop(
            "actual"
        ).toPandas().to_numpy().sum() == len(test_pdf)


def test_batch_scoring_is_accurate_and_matches_sql_scoring(
    spark, data, commonest_share
):
    scored_df = queries.cover_type_batched_scoring(spark, data)
    accuracy = (
        scored_df.where("split = 'test'")
        .selectExpr("avg(int(predicted_cover_type = cover_type))")
        .first()[0]
    )
    assert accuracy > commonest_share + 0.2
    assert_rows_equal(
        queries.cover_type_sql_scoring(spark, data),
        scored_df.select(KEY, "predicted_cover_type"),
    )


def test_elevation_has_highest_feature_importance(spark, data):
    ranked = sorted(queries.cover_tree_importance(spark, data).collect())
    assert [row.importance_rank for row in ranked] == list(range(1, 8)) and ranked[
        0
    ].feature == "elevation"
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert sum(row.importance for row in ranked) == pytest.approx(1, abs=0.004)


def test_tree_rules_reproduce_leaf_counts_and_predictions(spark, any_data):
    cells = read_table(spark, any_data, "cover_cells").dropna()
    rules = queries.cover_tree_rules(spark, any_data).collect()
    assert len(rules) <= 8 and sum(row.row_count for row in rules) == cells.count()
    for rule, predicted, row_count, correct_count in rules:
        class_counts = dict(cells.where(rule).groupBy(LABEL).count().collect())
        assert (
            sum(class_counts.values()) == row_count
            and class_counts[predicted] == max(class_counts.values()) == correct_count
        )


def test_training_accuracy_increases_with_tree_depth(spark, data, commonest_share):
    result = queries.cover_tree_depths(spark, data).toPandas().sort_values("max_depth")
    assert (
        result.train_accuracy.is_monotonic_increasing
        and (result.leaf_count <= 2**result.max_depth).all()
    )
    assert (result.test_accuracy > commonest_share + 0.15).all()


def test_approximate_nearest_neighbours_have_high_recall(spark, data, cells):
    cells_pdf = cells.toPandas().set_index(KEY).sort_index()
    points = cells_pdf[FEATURES].to_numpy(float)
    distances = (
        (points**2).sum(axis=1)[:, None]
        + (points**2).sum(axis=1)
        - 2 * points @ points.T
    )
    np.fill_diagonal(distances, np.inf)

    neighbours = queries.approx_cover_neighbours(spark, data).toPandas()
    cell_idx = cells_pdf.index.get_indexer(neighbours[KEY])
    neighbour_idx = cells_pdf.index.get_indexer(neighbours.neighbour_id)
    assert (
        len(neighbours.drop_duplicates([KEY, "neighbour_id"]))
        == len(neighbours)
        == 5 * len(cells_pdf)
    )
    assert (neighbours.squared_distance == distances[cell_idx, neighbour_idx]).all()
    assert (
        neighbours.neighbour_type == cells_pdf[LABEL].to_numpy()[neighbour_idx]
    ).all()
    assert (
        neighbours.squared_distance <= np.sort(distances, axis=1)[cell_idx, 4]
    ).mean() > 0.97
