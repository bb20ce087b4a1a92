import math

import numpy as np
import pandas as pd
import pytest

from featureworks.operators import encoding
from featureworks.operators.correlation import correlations
from featureworks.operators.encoding import Vocabulary
from featureworks.operators.preprocessing import (
    MinMaxScaling,
    Preprocessor,
    class_weight,
    fill_missing,
    compute_fill_values,
)
from featureworks.operators.profile import (
    ColumnRoles,
    approx_cardinality,
    histograms,
    missing_profile,
)
from featureworks.session import using_settings
from featureworks.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal


def test_small_vocabulary_is_in_code_point_order_with_null_last(spark):
    def create_string_df(*values):
        return create_local_dataframe(
            spark, [(value,) for value in values], "`a.b` string"
        )

    vocabulary = Vocabulary.fit(
        create_string_df("🙂", "Ｚ", None, "a", "B", "a"), ["a.b"]
    )
    encoded_df = vocabulary.encode(
        create_string_df("B", "a", "Ｚ", "🙂", None, "unseen"), suffix=" code"
    )
    assert_rows_equal(
        encoded_df,
        [("B", 0), ("a", 1), ("Ｚ", 2), ("🙂", 3), (None, 4), ("unseen", -1)],
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("collected", [100, 10_000])
def test_large_vocabulary_encodes_via_join_after_save_and_load(
    spark, warehouse, monkeypatch, collected
):
    monkeypatch.setattr(encoding, "MAX_LISTED_CATEGORIES", collected)

    def create_towns_df(count):
        town_expr = "lpad(string(greatest(id - 500, 0)), 5, '0') AS town"
        return spark.range(count).selectExpr("id", town_expr, "id < 9 AS few")

    model_dir = warehouse.save_model(
        "steps", Preprocessor.fit(create_towns_df(1500), ["few", "town"], ["id"])
    )
    loaded = Preprocessor.load(spark, model_dir)
    expected = [
        (n / 1499, max(n - 500, 0) if n < 1500 else -1, int(n < 9)) for n in range(1600)
    ]
    assert_rows_equal(loaded.transform(create_towns_df(1600)), expected)
    vectors = loaded.vocabulary.one_hot(
        create_towns_df(1600).where("id IN (0, 1499, 1599)")
    )
    assert_rows_equal(
        vectors.select("vector_size", "hot_positions"),
        [(1002, [1, 2]), (1002, [0, 1001]), (1002, [0])],
    )


def test_min_max_scaling_handles_constant_columns_and_empty_training_set(spark):
    train_df = create_local_dataframe(
        spark, [(5.0, 2.0), (5.0, None)], "constant double, gaps double"
    )
    test_df = create_local_dataframe(
        spark, [(7.0, math.nan), (5.0, 4.0)], train_df.schema
    )
    assert_rows_equal(
        MinMaxScaling.fit(train_df, train_df.columns).transform(test_df),
        [(2.0, 0.0), (0.0, 2.0)],
    )
    assert_rows_equal(
        MinMaxScaling.fit(train_df.limit(0), train_df.columns).transform(test_df),
        [(None, None)] * 2,
    )


def test_fill_missing_imputes_fractional_median_and_smallest_mode(spark):
    df = create_local_dataframe(
        spark,
        [(1, "b", None), (2, "a", None), (None, None, None)],
        "n int, kind string, empty double",
    )
    imputed_df = fill_missing(
        df, compute_fill_values(df, median=["n", "empty"], commonest=["kind"])
    )
    assert_rows_equal(
        imputed_df, [(1.0, "b", None), (2.0, "a", None), (1.5, "a", None)]
    )


def test_class_weights_balance_the_classes(spark):
    df = spark.range(10).selectExpr("id < 2 AS label")
    assert_rows_equal(
        df.select("label", class_weight(df, "label")).distinct(),
        [(True, 4.0), (False, 1.0)],
    )


def test_column_roles_are_inferred_from_schema(spark):
    df = create_local_dataframe(
        spark,
        [],
        "ID string, kind string, flag boolean, size decimal(5, 2), seen date, target int",
    )
    roles = ColumnRoles.of(df, "id", "target")
    assert (roles.categorical, roles.numeric) == (("kind", "flag"), ("size",))


def test_missing_values_are_counted_per_group(spark):
    df = create_local_dataframe(
        spark,
        [("a", math.nan, ""), ("a", None, None), ("b", 1.0, " ")],
        "g string, x double, t string",
    )
    expected = [
        ("a", "x", 2, 1.0, 1),
        ("a", "t", 1, 0.5, 2),
        ("b", "t", 0, 0.0, None),
        ("b", "x", 0, 0.0, None),
    ]
    assert_rows_equal(missing_profile(df, within=["g"]), expected)


def test_approx_cardinality_ignores_duplicates_and_partitioning(spark):
    unique_df = spark.range(100_000, numPartitions=1)
    input_dfs = unique_df, unique_df.union(unique_df).repartition(7)
    first, second = (
        approx_cardinality(df, ["id"]).first().distinct_estimate for df in input_dfs
    )
    assert first == second == pytest.approx(100_000, rel=0.03)


def test_histogram_of_constant_column_is_centred_on_its_value(spark):
    histogram_df = histograms(spark.range(3).selectExpr("4 AS x"), ["x"], bins=2)
    assert_rows_equal(histogram_df, [("x", 0, 3.5, 4.0, 0), ("x", 1, 4.0, 4.5, 3)])


def test_correlations_are_numerically_stable_across_batches_and_partitions(spark):
    rng = np.random.default_rng(0)
    signal = np.sort(rng.normal(size=3000))
    pdf = pd.DataFrame(
        {
            "offset": 1e9 + signal,
            "noisy": signal + rng.normal(size=3000),
            "gaps": signal**3,
        }
    )
    pdf.loc[rng.random(3000) < 0.3, "gaps"] = np.nan
    pdf.loc[:700, "gaps"] = np.nan
    centred_pdf = pdf.assign(offset=pdf.offset - 1e9)
    expected = [
        (a, b, len(pdf.dropna(subset=[a, b])), centred_pdf[a].corr(centred_pdf[b]))
        for a in pdf
        for b in pdf
    ]
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert_rows_equal(correlations(spark.createDataFrame(pdf), list(pdf)), expected)
