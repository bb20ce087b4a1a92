import random

import pytest
from pyspark.sql import functions as F

from featureworks.operators.lookups import join_lookups
from featureworks.operators.ranges import NarrowestRanges, find_matching_ranges
from featureworks.session import using_settings
from featureworks.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal, get_final_plan

pytestmark = pytest.mark.usefixtures("without_broadcasts")

# Lower the AQE thresholds so that small test tables trigger skew join handling.
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and about a tenth have a null key."""
    return spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 > 0 THEN id % 900 END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return (
        spark.range(1600)
        .groupBy((F.col("id") % 800).alias("key"))
        .agg(F.sum("id").alias("total"))
    )


@pytest.fixture
def ranges_and_numbers():
    rng = random.Random(3)
    starts = [
        rng.choice([0, 2**31]) + rng.randrange(2 ** rng.randrange(1, 31))
        for _ in range(150)
    ]
    ranges = [
        (start, min(start + rng.randrange(2 ** rng.randrange(33)), 2**32 - 1))
        for start in starts
    ]
    ranges += [(0, 2**32 - 1), (9, 8), ranges[0]]
    numbers = {
        bound + offset for bounds in ranges for bound in bounds for offset in (-1, 0, 1)
    }
    return [(*bounds, name) for name, bounds in enumerate(ranges)], sorted(numbers)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_rows_equal(
        join_lookups(skewed, {"key": lookup}, spread_by=["id"], how=how),
        skewed.join(lookup, "key", how),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(spark, skewed, lookup):
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes_df = (
            join_lookups(skewed, {"key": lookup}, spread_by=["id"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 5


def test_duplicate_rows_are_distributed_across_partitions(spark, lookup):
    duplicates_df = spark.range(30_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 7, id % 900) AS key"
    )
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes_df = (
            join_lookups(duplicates_df, {"key": lookup}, spread_by=["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 4


def test_aqe_handles_skew_missed_by_hot_key_detection(spark, skewed, lookup):
    with using_settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert "skew=true" not in get_final_plan(skewed.join(lookup, "key", "left"))
        joined_df = join_lookups(
            skewed, {"key": lookup}, spread_by=["id"], keys_like=lookup
        )
        assert "skew=true" in get_final_plan(
            joined_df
        ) and "_salt" not in get_final_plan(joined_df)


def test_range_join_matches_brute_force_without_cartesian_product(
    spark, ranges_and_numbers
):
    ranges, numbers = ranges_and_numbers
    numbers_df = create_local_dataframe(
        spark, [(number,) for number in [*numbers, *numbers, None]], "n long"
    )
    matches_df = find_matching_ranges(
        numbers_df,
        "n",
        create_local_dataframe(spark, ranges, "low long, high long, name int"),
        "low",
        "high",
    )
    assert_rows_equal(
        matches_df,
        [
            (n, low, high, name)
            for n in numbers
            for low, high, name in ranges
            if low <= n <= high
        ],
    )
    assert not any(
        node in get_final_plan(matches_df) for node in ("NestedLoop", "Cartesian")
    )


def test_lookup_returns_narrowest_matching_range(spark, ranges_and_numbers):
    ranges, numbers = ranges_and_numbers
    ranges_df = create_local_dataframe(spark, ranges, "low long, high long, name int")
    index = NarrowestRanges.build(
        ranges_df, "low", "high", values=["name"], ties=["name"]
    )
    matches_by_number = {
        n: [(high - low, name) for low, high, name in ranges if low <= n <= high]
        for n in numbers
    }
    expected = [
        (n, min(matches)[1]) for n, matches in matches_by_number.items() if matches
    ]
    assert_rows_equal(
        index.lookup(
            create_local_dataframe(spark, [(n,) for n in numbers], "n long"), "n"
        ),
        expected,
    )


def test_ranges_are_deduplicated_before_join(spark):
    duplicates_df = spark.range(5000).selectExpr("256L AS low", "511L AS high", "id")
    assert (
        NarrowestRanges.build(
            duplicates_df, "low", "high", values=["id"], ties=["id"]
        ).cells.count()
        == 16
    )
