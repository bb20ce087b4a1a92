import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.operators import space
from featureworks.operators.neighbours import NeighbourSearch
from featureworks.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal

SEARCHES = {
    "one cell": NeighbourSearch(k=3),
    "cells": NeighbourSearch(k=3, rows_per_cell=32),
    "crowded cells": NeighbourSearch(k=3, rows_per_cell=200, rows_per_tile=40),
}


def create_examples(spark, points):
    rows = [
        (point_id, point_id % 4, point.tolist())
        for point_id, point in enumerate(points)
    ]
    return create_local_dataframe(
        spark, rows, "neighbour_id long, label int, vector array<double>"
    )


def create_queries(spark, points):
    return create_examples(spark, points).withColumnRenamed("neighbour_id", "query_id")


def brute_force_neighbours(queries, examples, k, exclude_self=False):
    for query_id, point in enumerate(queries):
        distances = enumerate(((examples - point) ** 2).sum(axis=1))
        nearest = sorted(
            (distance, neighbour_id)
            for neighbour_id, distance in distances
            if not (exclude_self and neighbour_id == query_id)
        )
        for rank, (distance, neighbour_id) in enumerate(nearest[:k], start=1):
            yield query_id, neighbour_id, neighbour_id % 4, distance, rank


@pytest.fixture
def points():
    """Return integer-valued points with many ties and one extreme outlier. A third of the points are identical."""
    vectors = (
        np.random.default_rng(5).integers(0, [200, 30, 2], size=(600, 3)).astype(float)
    )
    vectors[::3], vectors[1] = (50, 5, 1), (1e6, 0, 0)
    return vectors


@pytest.mark.parametrize("name", SEARCHES)
def test_self_join_matches_brute_force(spark, points, name):
    neighbours_df = SEARCHES[name].join(
        create_queries(spark, points), create_examples(spark, points), exclude_self=True
    )
    assert_rows_equal(
        neighbours_df, brute_force_neighbours(points, points, 3, exclude_self=True)
    )


def test_approximate_search_is_independent_of_query_count(spark):
    points = np.random.default_rng(2).normal(size=(2500, 6))
    search = NeighbourSearch(k=3, reach=0.1, rows_per_cell=32)
    subset_df, full_df = (
        search.join(
            create_queries(spark, points[:count]), create_examples(spark, points)
        )
        for count in (100, 2500)
    )
    assert_rows_equal(subset_df, full_df.filter("query_id < 100"))


def test_small_distances_keep_precision_far_from_origin(spark):
    queries, examples = 1e7 + np.random.default_rng(1).normal(size=(2, 200, 4))
    neighbours_df = SEARCHES["cells"].join(
        create_queries(spark, queries), create_examples(spark, examples)
    )
    assert_rows_equal(neighbours_df, brute_force_neighbours(queries, examples, 3))


@pytest.mark.parametrize("name", ["one cell", "cells"])
@pytest.mark.parametrize("count", [0, 2])
def test_fewer_examples_than_neighbours(spark, points, name, count):
    neighbours_df = SEARCHES[name].join(
        create_queries(spark, points[:5]), create_examples(spark, points[:count])
    )
    assert_rows_equal(
        neighbours_df, brute_force_neighbours(points[:5], points[:count], 3)
    )


def test_multilevel_partitioning_produces_balanced_cells(spark, monkeypatch):
    monkeypatch.setattr(space, "FAN_OUT", 8)
    skewed_df = spark.range(20_000).selectExpr(
        "array(exp(8 * rand(1)), rand(2)) AS vector"
    )
    cells = space.SpaceCells.fit(skewed_df, "vector", rows_per_cell=200)
    assert (
        skewed_df.groupBy(cells.cell_of("vector"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 600
    )


def test_cell_boundaries_ignore_duplicate_points(spark):
    distinct_df = spark.range(200).selectExpr("array(double(id)) AS vector")
    with_duplicates_df = distinct_df.union(
        spark.range(5000).selectExpr("array(7D) AS vector")
    )
    expected_cells, actual_cells = (
        space.SpaceCells.fit(df, "vector", rows_per_cell=8)
        for df in (distinct_df, with_duplicates_df)
    )
    assert expected_cells.cuts.tolist() == actual_cells.cuts.tolist()
