from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featureworks.operators.upsert import upsert
from featureworks.sources.files import read_json, write_json
from featureworks.sources.scratch import materialize, new_scratch_path
from featureworks.sources.tables import create_local_dataframe
from featureworks.sources.warehouse import (
    MissingTableError,
    TableExistsError,
    Warehouse,
)
from featureworks.streaming.runner import ChangelogTable
from tests.support import SimulatedJobFailure, assert_rows_equal, get_final_plan, stop


@pytest.fixture
def items(spark):
    return lambda *rows: create_local_dataframe(
        spark, rows, "id long, value string, part int"
    )


def test_replaced_table_is_readable_from_new_session(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", warehouse.read("numbers").where("id > 0"))
    assert_rows_equal(
        Warehouse(spark.newSession(), warehouse.root).read("numbers"), [(1,), (2,)]
    )


def test_replaced_data_stays_readable_and_is_listed_as_superseded(
    spark, warehouse, items
):
    original_df = warehouse.replace(
        "items", items((1, "a", 1), (2, "b", 2)), partition_by="part"
    )
    warehouse.replace_partitions("items", items((3, "c", 2)))
    assert_rows_equal(original_df, [(1, "a", 1), (2, "b", 2)])
    old_partition, old_version = warehouse.superseded_paths("items")
    assert_rows_equal(spark.read.parquet(old_partition), [(2, "b", 2)])
    assert old_version.endswith("1.json")


def test_partition_filter_prunes_partitions(warehouse, items):
    df = warehouse.replace(
        "items", items((1, "a", 1), (2, "b", 2)), partition_by="part"
    )
    assert "PartitionFilters: [isnotnull(in_partition" in get_final_plan(
        df.where("part = 2")
    )


def test_failed_write_leaves_tables_unchanged(spark, warehouse):
    failing_df = spark.range(100).where(F.assert_true(F.col("id") < 99).isNull())
    warehouse.replace("old", spark.range(1))
    for name in ("old", "new"):
        with pytest.raises(PySparkException):
            warehouse.replace(name, failing_df)
    assert_rows_equal(warehouse.read("old"), [(0,)])
    assert not warehouse.exists("new")


def test_drop_removes_table_and_is_idempotent(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    warehouse.drop("numbers", "never_stored")
    warehouse.drop("numbers")
    with pytest.raises(MissingTableError, match="numbers"):
        warehouse.read("numbers")


def test_path_traversal_in_table_name_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="valid table name"):
        warehouse.replace("../elsewhere", spark.range(1))


def test_snapshot_is_write_once_and_independent_of_source_table(spark, warehouse):
    warehouse.replace("live", spark.range(2))
    snapshot_name = warehouse.snapshot("live", "monday")
    warehouse.replace("live", spark.range(5))
    with pytest.raises(TableExistsError):
        warehouse.snapshot("live", "monday")
    warehouse.drop("live")
    assert_rows_equal(warehouse.read(snapshot_name), [(0,), (1,)])


def test_append_matches_columns_by_name(spark, warehouse, items):
    warehouse.create_empty("items", items().schema)
    assert warehouse.append("items", items((1, "a", 1), (1, "a", 1))) == 2
    assert (
        warehouse.append(
            "items", spark.createDataFrame(pd.DataFrame({"VALUE": ["b"], "Id": [2]}))
        )
        == 1
    )
    assert warehouse.append("items", items()) == 0
    with pytest.raises(ValueError, match="extra"):
        warehouse.append("items", items((3, "c", 1)).withColumn("extra", F.lit(1)))
    assert_rows_equal(
        warehouse.read("items"), [(1, "a", 1), (1, "a", 1), (2, "b", None)]
    )


def test_sql_binds_table_placeholders_and_named_parameters(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    stored_df = warehouse.replace(
        "large",
        warehouse.sql("SELECT * FROM {numbers} WHERE id > :least", {"least": 2}),
    )
    assert_rows_equal(stored_df, [(3,)])


def test_catalog_reflects_table_changes(spark, tmp_path, items):
    warehouse = Warehouse(spark, str(tmp_path / "shop"), schema="shop")
    warehouse.create_empty("items", items().schema, partition_by="part")
    assert_rows_equal(spark.table("shop.items"), [])
    warehouse.append("items", items((1, "a", 1)))
    warehouse.append("items", items((5, "e", 1), (6, "f", None)))
    assert_rows_equal(
        spark.table("shop.items"), [(1, "a", 1), (5, "e", 1), (6, "f", None)]
    )
    warehouse.replace("items", items((2, "b", 2)))
    assert_rows_equal(spark.table("shop.items"), [(2, "b", 2)])
    warehouse.drop("items")
    assert not spark.catalog.tableExists("shop.items")


def test_upsert_reports_outcomes_and_rewrites_only_affected_partitions(
    warehouse, items
):
    def list_unaffected_files():
        return [
            path
            for path in warehouse.read("items").inputFiles()
            if "partition=1" in path
        ]

    upsert(
        warehouse, "items", items((1, "a", 1), (2, None, 2), (3, None, 2)), "id", "part"
    )
    files_before = list_unaffected_files()
    updates_df = items((2, "b", 2), (2, "b", 2), (3, None, 2), (4, "d", None))
    assert_rows_equal(
        upsert(warehouse, "items", updates_df, "id", "part"),
        [(2, "updated"), (3, "unchanged"), (4, "inserted")],
    )
    assert_rows_equal(
        upsert(warehouse, "items", updates_df, "id", "part")
        .select("outcome")
        .distinct(),
        [("unchanged",)],
    )
    assert_rows_equal(
        warehouse.read("items"),
        [(1, "a", 1), (2, "b", 2), (3, None, 2), (4, "d", None)],
    )
    assert list_unaffected_files() == files_before != []


@pytest.mark.parametrize(
    "staying", [[], [(2, "b", None)]], ids=["partition emptied", "partition kept"]
)
def test_upsert_moves_row_between_partitions(warehouse, items, staying):
    upsert(
        warehouse, "items", items((1, "a", None), (3, "c", 3), *staying), "id", "part"
    )
    upsert(warehouse, "items", items((1, "a", 5)), "id", "part")
    assert_rows_equal(warehouse.read("items"), [(1, "a", 5), (3, "c", 3), *staying])


def test_upsert_failure_before_commit_does_not_lose_or_duplicate_rows(
    warehouse, items, monkeypatch
):
    upsert(
        warehouse, "items", items((1, "a", 1), (2, "b", 2), (3, "c", 2)), "id", "part"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Warehouse, "_commit", stop)
        upsert(warehouse, "items", items((2, "B", 2)), "id", "part")
    assert_rows_equal(warehouse.read("items"), [(1, "a", 1), (2, "b", 2), (3, "c", 2)])

    upsert(warehouse, "items", items((2, "B", 2)), "id", "part")
    assert_rows_equal(warehouse.read("items"), [(1, "a", 1), (2, "B", 2), (3, "c", 2)])


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "settings.json")
    write_json(spark, path, {"name": "Zoë"})
    with pytest.raises(FileExistsError):
        write_json(spark, path, {})
    assert read_json(spark, path) == {"name": "Zoë"}


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_sc), "frame")


def test_snapshot_preserves_partitioning_and_is_immutable(spark, warehouse):
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    warehouse.replace("live", df, "part")
    snapshot_name = warehouse.snapshot("live", "monday")
    for write_fn in (warehouse.replace, warehouse.append, warehouse.replace_partitions):
        with pytest.raises(TableExistsError, match="snapshot"):
            write_fn(snapshot_name, df.limit(1))
    assert_rows_equal(warehouse.read(snapshot_name), df)
    assert all(
        "in_partition=" in path for path in warehouse.read(snapshot_name).inputFiles()
    )


def test_changelog_keeps_one_version_file_and_returns_latest_row_per_key(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), schema="streamed")
    changelog = ChangelogTable("latest", ["key"])

    def add_batch(batch_id, value):
        changelog.add(
            warehouse,
            spark.sql(f"SELECT {batch_id % 2} AS key, {value} AS value"),
            batch_id,
        )

    for batch_id in range(50):
        add_batch(batch_id, batch_id)
    assert len(list(tmp_path.glob("latest_changes/version-*.json"))) == 1
    assert_rows_equal(spark.table("streamed.latest"), [(0, 48), (1, 49)])
    add_batch(49, -1)
    add_batch(50, 50)
    assert_rows_equal(changelog.current(warehouse), [(0, 50), (1, 49)])
    assert_rows_equal(
        warehouse.read(changelog.table),
        [(batch_id % 2, batch_id, batch_id) for batch_id in range(51)],
    )


def test_version_files_omit_keys_and_legacy_format_stays_readable(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    metadata = read_json(spark, f"{warehouse.root}/numbers/version-000000001.json")
    assert "keys" not in metadata
    write_json(
        spark,
        f"{warehouse.root}/numbers/version-000000002.json",
        metadata | {"keys": []},
    )
    assert_rows_equal(warehouse.read("numbers"), [(0,), (1,)])
