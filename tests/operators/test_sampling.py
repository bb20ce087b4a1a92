import math

import pytest
from pyspark.sql import functions as F

from featureworks.operators import sampling
from featureworks.operators.sampling import (
    exact_split,
    sample_rows,
    shuffle_positions,
    stratified_folds,
    undersample,
    with_row_key,
)
from tests.support import assert_rows_equal, get_final_plan

SAMPLERS = {
    "sample": lambda df, seed: sample_rows(df, ["id"], 50, seed),
    "split": lambda df, seed: exact_split(df, ["id"], 0.3, seed),
    "undersample": lambda df, seed: undersample(df, ["id"], "label", seed),
    "shuffle": lambda df, seed: shuffle_positions(df, ["id"], seed, "place"),
}


def labelled(spark, count):
    return spark.range(count).selectExpr("id", "int(id % 7 = 0) AS label")


@pytest.mark.parametrize("name", SAMPLERS)
def test_sampling_depends_on_seed_not_partitioning(spark, name):
    df = labelled(spark, 500)
    baseline = SAMPLERS[name](df, 1).toArrow()
    assert_rows_equal(
        SAMPLERS[name](df.repartition(3).sortWithinPartitions(F.desc("id")), 1),
        baseline,
    )
    assert SAMPLERS[name](df, 2).toArrow().sort_by("id") != baseline.sort_by("id")


@pytest.mark.parametrize(("count", "expected"), [(1, 1), (15, 3), (5001, 1001)])
def test_exact_split_rounds_the_test_size_up(spark, count, expected):
    split_df = exact_split(spark.range(count), ["id"], 0.2, seed=0)
    sizes = split_df.selectExpr(
        "count(*)", "count_if(split = 'test')", "max(test_rows)"
    )
    assert_rows_equal(sizes, [(count, expected, expected)])
    assert "Exchange" not in get_final_plan(split_df)


def test_undersampling_keeps_all_minority_class_rows(spark):
    sampled_df = undersample(labelled(spark, 700), ["id"], "label", seed=0).where(
        "kept"
    )
    assert_rows_equal(
        sampled_df.groupBy("label", "class_quota").count(),
        [(0, 100, 100), (1, 100, 100)],
    )


def test_undersampling_keeps_no_rows_for_single_class_input(spark):
    flagged_df = undersample(
        labelled(spark, 14).where("label = 0"), ["id"], "label", seed=0
    )
    assert_rows_equal(
        flagged_df.groupBy("class_quota", "kept").count(), [(0, False, 12)]
    )


def test_duplicates_do_not_affect_sample_size_or_contents(spark):
    duplicated_df = spark.range(50_000).selectExpr("if(id < 1000, id, 7) AS id")
    sampled_df = sample_rows(duplicated_df, ["id"], 400, seed=0)
    assert sampled_df.distinct().count() == 400
    assert_rows_equal(sampled_df, sample_rows(spark.range(1000), ["id"], 400, seed=0))


def test_distributed_sample_matches_top_k_sample(spark, monkeypatch):
    expected = sample_rows(spark.range(1000), ["id"], 400, seed=0)
    monkeypatch.setattr(sampling, "MAX_TOP_K_SAMPLE", 0)
    assert_rows_equal(sample_rows(spark.range(1000), ["id"], 400, seed=0), expected)


def test_shuffle_is_a_permutation_uncorrelated_with_input_order(spark):
    shuffled = shuffle_positions(spark.range(10_000), ["id"], 42, "place").toPandas()
    assert sorted(shuffled.place) == list(range(10_000))
    assert abs(shuffled.place.corr(shuffled.id)) < 5 / math.sqrt(10_000)


def test_stratified_folds_are_balanced_within_each_class(spark):
    fold_sizes = (
        stratified_folds(labelled(spark, 1003), ["id"], "label", 5, seed=0)
        .groupBy("label", "fold")
        .count()
    )
    fold_stats = fold_sizes.groupBy("label").agg(
        F.count("*"), F.max("count") - F.min("count")
    )
    assert_rows_equal(fold_stats, [(0, 5, 1), (1, 5, 1)])


def test_row_keys_are_unique_for_duplicates_and_swapped_nulls(spark):
    df = spark.range(25_002).selectExpr(
        "if(id = 0, NULL, 1) AS a", "if(id = 1, NULL, 1) AS b"
    )
    keyed_df = with_row_key(df, "key")
    assert keyed_df.select("key").distinct().count() == 25_002
    assert_rows_equal(
        keyed_df.groupBy("a", "b").count(), [(1, 1, 25_000), (None, 1, 1), (1, None, 1)]
    )
