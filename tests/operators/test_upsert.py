import pytest
from pyspark.sql import functions as F

from featureworks.operators import upsert
from featureworks.operators.upsert import deduplicate_by_key
from featureworks.sources import layout
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def as_for_large_tables(monkeypatch):
    monkeypatch.setattr(upsert, "FEW_ROWS", 0)
    monkeypatch.setattr(layout, "MIN_ROWS_PER_FILE", 0)


@pytest.fixture
def rows(spark):
    return spark.range(110, numPartitions=4).selectExpr(
        "nullif(id % 100, 0) AS key", "id % 100 AS value"
    )


@pytest.mark.parametrize("broadcast_keys", [0, upsert.MAX_BROADCAST_KEYS])
def test_deduplicate_keeps_one_row_per_key_including_null(
    rows, broadcast_keys, monkeypatch
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_KEYS", broadcast_keys)
    assert_rows_equal(
        deduplicate_by_key(rows, "key"),
        [(value or None, value) for value in range(100)],
    )


def test_deduplicate_does_not_shuffle_rows_with_unique_keys(rows, without_broadcasts):
    before, after = (
        df.withColumn("task", F.spark_partition_id())
        for df in (rows, deduplicate_by_key(rows, "key"))
    )
    assert_rows_equal(after.filter("value >= 10"), before.filter("value >= 10"))


def test_upsert_without_rebalancing_keeps_one_row_per_key(warehouse, rows):
    initial_df = rows.selectExpr("*", "value % 2 AS part")
    upsert.upsert(warehouse, "merged", initial_df, "key", "part")
    updates_df = initial_df.filter("key < 5").withColumn("value", -F.col("value"))
    outcomes = upsert.upsert(warehouse, "merged", updates_df, "key", "part")
    assert_rows_equal(outcomes, [(key, "updated") for key in range(1, 5)])
    assert_rows_equal(
        warehouse.read("merged"),
        [(key or None, -key if key < 5 else key, key % 2) for key in range(100)],
    )
