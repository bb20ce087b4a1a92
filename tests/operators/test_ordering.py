import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featureworks.operators.ordering import (
    SLICE_COLUMN,
    number_rows,
    running_totals,
    slice_by_value,
    top_k_per_group,
)
from featureworks.operators.quantiles import exact_quantiles
from featureworks.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal, get_final_plan


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_sum(spark, descending):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) AS g", "sin(id) AS x", "id AS n"
    )
    group_window = Window.partitionBy("g")
    ordered_window = group_window.orderBy(F.desc("x") if descending else "x")
    expected_df = df.select(
        "*", F.sum("n").over(ordered_window), F.sum("n").over(group_window)
    )
    actual_df = running_totals(
        slice_by_value(df, "x"), "x", ["n"], ["g"], descending=descending
    )
    assert_rows_equal(
        actual_df.select("g", "x", "n", "running_n", "total_n"), expected_df
    )


def test_slice_size_is_bounded_for_skewed_values(spark):
    df = spark.range(100_000).selectExpr(
        "if(id = 0, -1e300, 1e9 + pow(id / 1e5, 2)) AS x"
    )
    assert (
        slice_by_value(df, "x")
        .groupBy(SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([0.0, -0.0, rng.lognormvariate(0, 5)]), rng.randrange(4), None)
        for _ in range(20_001)
    ]
    levels = {"lowest": 0.0, "third": 1 / 3, "most": 0.999, "highest": 1.0}
    df = create_local_dataframe(spark, rows, "`a.b` double, c int, empty double")
    expected = [
        (name, *np.quantile(values, list(levels.values())))
        for name, values in zip(("a.b", "c"), zip(*rows))
    ]
    assert_rows_equal(exact_quantiles(df, df.columns, levels), expected)


def test_row_numbers_follow_sort_order(spark):
    sorted_df = (
        spark.range(5000)
        .repartitionByRange(7, F.desc("id"))
        .sortWithinPartitions(F.desc("id"))
    )
    assert_rows_equal(
        number_rows(sorted_df, "place"), [(i, 4999 - i) for i in range(5000)]
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_keeps_first_rows_per_group(spark, k):
    top_k_df = top_k_per_group(
        spark.range(8000).selectExpr("id % 2 AS g", "id"),
        ["g"],
        [F.col("id")],
        k,
        "rank",
    )
    assert_rows_equal(
        top_k_df, [(row_id % 2, row_id, row_id // 2 + 1) for row_id in range(2 * k)]
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"),
        ["g"],
        [F.col("id")],
        3,
        "rank",
    )
    assert "row_number(), 3, Partial" in get_final_plan(top_k_df)
