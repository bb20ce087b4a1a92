import pytest
from pyspark.sql import functions as F

from featureworks.functions.columns import feature_array
from featureworks.models.comparison import compare_classifiers, standard_classifiers
from featureworks.models.counted_forest import (
    counting_pays,
    forest_probabilities,
    fit_leaf_probabilities,
    bootstrap_sample,
)
from featureworks.models.trees import EnsembleSize, TreeModel, probability_forest
from tests.support import assert_rows_equal, stop

FEATURES = ["x", "y", "z"]


@pytest.fixture
def patterns(spark):
    column_exprs = (
        "id AS key",
        "id % 2 AS label",
        "id div 2 % 5 AS x",
        "id div 10 % 4 AS y",
        "id div 40 AS z",
    )
    return spark.range(120, numPartitions=2).selectExpr(
        *column_exprs, "1 + pmod(xxhash64(id), 1000) AS count"
    )


def test_preaggregates_only_large_low_cardinality_inputs():
    assert counting_pays(1_000_000, 3000)
    assert (
        not counting_pays(1_000_000, 900_000)
        and not counting_pays(1000, 2)
        and not counting_pays(0, 0)
    )


def test_tree_matches_mllib_on_same_sample(patterns):
    learner = (
        probability_forest(trees=1, max_depth=4)
        .setBootstrap(False)
        .setFeatureSubsetStrategy("all")
    )
    expected_df = TreeModel.fit(
        learner, patterns, ["key"], FEATURES, "label", "count"
    ).score(patterns, "share")
    samples_df = patterns.withColumns(
        {"inputs": feature_array(FEATURES), "tree": F.lit(0), "weight": F.col("count")}
    )
    probabilities_df = fit_leaf_probabilities(
        samples_df, max_depth=4, choices=len(FEATURES), seed=0
    )
    assert_rows_equal(
        probabilities_df.select("key", "share"), expected_df.select("key", "share")
    )


def test_bootstrap_weights_have_poisson_mean_and_variance(spark):
    counts_df = spark.sql("VALUES (0L), (1L), (40L), (5000000000L) AS counts(count)")
    patterns_df = counts_df.selectExpr(
        "count", "count AS key", "array(double(count)) AS inputs", "1L AS label"
    )
    moments = (
        bootstrap_sample(patterns_df, trees=5000, seed=0)
        .groupBy("key")
        .agg(F.avg("weight"), F.variance("weight"))
        .collect()
    )
    assert len(moments) == 4
    for count, mean, variance in moments:
        assert mean == pytest.approx(count, rel=0.05) and variance == pytest.approx(
            count, rel=0.1
        )


def test_each_node_samples_its_own_feature_subset(patterns):
    separable_by_x_df = patterns.filter("label = int(x > 2)").withColumn(
        "inputs", feature_array(FEATURES)
    )
    probabilities_df = fit_leaf_probabilities(
        bootstrap_sample(separable_by_x_df, trees=600, seed=0),
        max_depth=1,
        choices=2,
        seed=0,
    )
    exact_trees_df = (
        probabilities_df.groupBy("tree")
        .agg(F.expr("every(share = label) AS exact"))
        .filter("exact")
    )
    assert exact_trees_df.count() / 600 == pytest.approx(2 / 3, abs=0.06)


def test_forest_is_independent_of_partitioning_and_zero_count_patterns(patterns):
    with_zero_counts_df = patterns.withColumn(
        "count", F.expr("if(key % 7 = 0, 0, count)")
    )
    nonzero_scores_df, all_scores_df = (
        forest_probabilities(
            df, "key", FEATURES, "label", "count", EnsembleSize(trees=5, max_depth=2)
        )
        for df in (
            with_zero_counts_df.filter("count > 0"),
            with_zero_counts_df.repartition(3),
        )
    )
    assert_rows_equal(all_scores_df.filter("key % 7 > 0"), nonzero_scores_df)
    assert all_scores_df.filter("probability BETWEEN 0 AND 1").count() == 120


def test_comparison_fits_forest_from_counts_for_large_low_cardinality_table(
    spark, monkeypatch
):
    features_df = spark.range(400_000).selectExpr(
        "id", "id % 5 AS x", "id div 5 % 4 AS y"
    )
    df = features_df.selectExpr(
        "*", "int((x > 1 AND y > 0) <> (pmod(hash(id), 10) = 0)) AS label"
    )
    classifiers = {
        "forest": standard_classifiers(EnsembleSize(trees=5, max_depth=2))[
            "random_forest"
        ]
    }
    with monkeypatch.context() as patch:
        patch.setattr(
            "featureworks.models.comparison.counting_pays", lambda rows, patterns: False
        )
        expected_df = compare_classifiers(
            df, "id", ["x", "y"], "label", classifiers=classifiers, seeds=[1]
        )
    monkeypatch.setattr(TreeModel, "fit", stop)
    assert_rows_equal(
        compare_classifiers(
            df, "id", ["x", "y"], "label", classifiers=classifiers, seeds=[1]
        ),
        expected_df,
    )
