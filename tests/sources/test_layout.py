from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from featureworks.plans.cards.load import load_transactions
from featureworks.plans.cards.tables import TRANSACTIONS, WEEK
from featureworks.sources import layout
from featureworks.sources.layout import AS_READ, REBALANCED, Layout
from tests.support import SPARK_ERRORS, assert_rows_equal, get_final_plan


@pytest.fixture
def rows(spark):
    return spark.range(6000, numPartitions=6).selectExpr(
        "xxhash64(id) AS id", "nullif(id % 3, 2) AS part"
    )


def test_table_is_rebalanced_only_to_avoid_small_files(rows, monkeypatch):
    assert (
        Layout.suiting(rows, "part")
        == Layout.suiting(rows.limit(0), "part")
        == REBALANCED
    )
    monkeypatch.setattr(layout, "MIN_ROWS_PER_FILE", 2)
    assert "Exchange" not in get_final_plan(
        Layout.suiting(rows, "part").deal(rows, "part")
    )
    assert Layout.suiting(rows, "id") == REBALANCED


def test_each_writer_produces_one_sorted_zstd_file_per_partition(warehouse, rows):
    stored_df = warehouse.replace(
        "numbers", rows, "part", Layout(writers=2, order=["id"])
    )
    assert_rows_equal(stored_df, rows)
    files = [
        pq.ParquetFile(unquote(urlparse(path).path)) for path in stored_df.inputFiles()
    ]
    assert len(files) == 2 * 3
    for file in files:
        ids = file.read()["id"].to_pylist()
        assert (
            ids == sorted(ids)
            and file.metadata.row_group(0).column(0).compression == "ZSTD"
        )


def test_snapshot_copies_partitioned_table_without_shuffle(spark, warehouse, rows):
    warehouse.replace("numbers", rows, "part")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "snapshot")
    try:
        snapshot_name = warehouse.snapshot("numbers", "today")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("snapshot")
    ] == [1]
    assert_rows_equal(warehouse.read(snapshot_name), rows)
    assert not set(warehouse.read(snapshot_name).inputFiles()) & set(
        warehouse.read("numbers").inputFiles()
    )


@pytest.fixture
def payments(spark):
    # Synthetic payments. Each Spark partition has rows in each of two weeks.
    return spark.range(
        6000, numPartitions=spark.sparkContext.defaultParallelism
    ).selectExpr(
        "id",
        "TIMESTAMP_NTZ '2019-04-01 00:00:00' + make_dt_interval(int(id % 14)) AS time",
        "id % 50 AS card",
        "id % 7 AS terminal",
        "id / 4 AS amount",
        *(f"0L AS {name}" for name in ("seconds", "days", "fraud", "scenario")),
    )


@pytest.fixture
def export(payments, tmp_path):
    export_dir = str(tmp_path / "export")
    payments.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(
        export_dir, compression="gzip"
    )
    return export_dir


def test_load_is_rebalanced_only_for_small_splits_or_low_parallelism(
    spark, export, monkeypatch
):
    lines_df = spark.read.text(export)
    assert Layout.loading(lines_df, export) == REBALANCED
    monkeypatch.setattr(layout, "MIN_BYTES_PER_READER", 1)
    assert Layout.loading(lines_df, export) == AS_READ
    monkeypatch.setattr(
        type(spark.sparkContext),
        "defaultParallelism",
        3 * lines_df.rdd.getNumPartitions(),
    )
    assert Layout.loading(lines_df, export) == REBALANCED


def test_large_transaction_files_are_loaded_without_repartitioning(
    warehouse, payments, export, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_BYTES_PER_READER", 1, raising=False)
    stored_df = load_transactions(warehouse, export)
    assert_rows_equal(stored_df, payments)
    assert len(stored_df.inputFiles()) == 2 * payments.rdd.getNumPartitions()

    # This line is deliberately corrupt.
    (tmp_path / "export" / "broken.csv").write_text("1,not a time,1,1,1,0,0,0,0\n")
    with pytest.raises(SPARK_ERRORS, match="not a time"):
        load_transactions(warehouse, export)
    assert_rows_equal(warehouse.read(TRANSACTIONS).drop(WEEK), payments)
