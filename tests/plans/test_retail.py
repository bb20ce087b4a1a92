import pytest

from featureworks.models.trees import EnsembleSize, TreeModel
from featureworks.plans.retail import queries, tables
from featureworks.plans.retail.enrichment import (
    store_enriched,
    store_enriched_projected,
    store_new_transactions,
)
from featureworks.plans.retail.load import load_orders
from featureworks.plans.retail.model import (
    detect_fraud,
    detect_fraud_boosted,
    flag_orders,
    compute_feature_importance,
    load_forest,
    train_boosted,
    train_forest,
    with_split,
)
from featureworks.plans.retail.workflow import RetailFraudPipeline
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import Warehouse
from featureworks.streaming.orders import LIVE_FRAUD_DETECTION, start_order_scoring
from featureworks.streaming.runner import Arrivals
from tests.support import assert_rows_equal, roc_auc, run_sql, stop


@pytest.fixture(scope="module")
def trained(spark, data, tmp_path_factory):
    """Return a warehouse with enriched orders, a saved random forest and its fraud predictions."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("retail")))
    store_enriched(
        warehouse,
        read_table(spark, data, "retail_orders"),
        queries.build_order_enricher(spark, data),
    )
    train_forest(warehouse)
    detect_fraud(warehouse)
    return warehouse


def assert_flags_fraud(scored_pdf, report):
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert scored_pdf.trnx_id.is_unique and scored_pdf.fraud_prob.between(0, 1).all()
    assert ((scored_pdf.split == "new") == scored_pdf.isfraud.isna()).all()
    assert (scored_pdf.fraud_flag == (scored_pdf.fraud_prob > 0.5)).all()
    assert len(test_pdf) / scored_pdf.isfraud.count() == pytest.approx(0.25, abs=0.025)
    assert roc_auc(test_pdf.isfraud, test_pdf.fraud_prob) > 0.7
    assert report.accuracy == pytest.approx(
        (test_pdf.isfraud == test_pdf.fraud_flag).mean()
    )


def test_load_replaces_orders_and_drops_derived_tables(spark, warehouse, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "trnx_id,join_key,shipping_zipcode,isfraud\nA,007,00227,true\nB,1,,\n"
    )
    (tmp_path / "details.csv").write_text("trnx_id,price\nA,1.5\nA,1.5\nC,2\n")
    warehouse.replace(tables.FRAUD_DETECTION, spark.range(1))
    for _ in range(2):
        loaded_df = load_orders(
            warehouse, str(tmp_path / "orders.csv"), str(tmp_path / "details.csv")
        )
        assert_rows_equal(
            loaded_df, [("A", "007", "00227", True, 2), ("B", "1", None, None, 0)]
        )
    assert warehouse.read(tables.ORDER_DETAILS).count() == 3
    assert not warehouse.exists(tables.FRAUD_DETECTION)


def test_new_transactions_include_all_orders_for_small_input(trained):
    assert_rows_equal(
        store_new_transactions(trained), trained.read(tables.ENRICHED_ORDERS)
    )


def test_random_forest_scores_every_order(trained):
    scored_pdf = trained.read(tables.FRAUD_DETECTION).toPandas()
    assert len(scored_pdf) == trained.read(tables.ENRICHED_ORDERS).count()
    assert_flags_fraud(scored_pdf, trained.read(tables.TEST_REPORT).first())


def test_is_masked_has_positive_feature_importance(trained):
    importance = compute_feature_importance(
        load_forest(trained), with_split(trained.read(tables.ENRICHED_ORDERS))
    ).toPandas()
    assert len(importance) == 9
    assert importance.baseline_accuracy.unique() == pytest.approx(
        [trained.read(tables.TEST_REPORT).first().accuracy]
    )
    assert importance.set_index("feature").importance["is_masked"] > 0


def test_streaming_scores_match_batch_scores(spark, data, trained, tmp_path):
    read_table(spark, data, "retail_orders").repartition(2).write.parquet(
        str(tmp_path / "arrivals")
    )
    source = Arrivals(str(tmp_path / "arrivals"), files_per_batch=1)
    start_order_scoring(
        trained, source, queries.build_order_enricher(spark, data)
    ).awaitTermination()
    expected = trained.read(tables.FRAUD_DETECTION).select(
        "trnx_id", "fraud_prob", "fraud_flag"
    )
    assert_rows_equal(trained.read(LIVE_FRAUD_DETECTION), expected)


def test_boosted_trees_use_balanced_class_weights(spark, data, warehouse):
    store_enriched_projected(
        warehouse,
        read_table(spark, data, "retail_orders"),
        queries.build_order_enricher(spark, data),
    )
    scored_pdf = detect_fraud_boosted(warehouse, EnsembleSize(20, 4)).toPandas()
    assert_flags_fraud(scored_pdf, warehouse.read(tables.TEST_REPORT).first())
    assert (scored_pdf.train_weight.notna() == (scored_pdf.split == "train")).all()
    non_fraud_weight, fraud_weight = scored_pdf.groupby("isfraud").train_weight.sum()
    assert fraud_weight == pytest.approx(non_fraud_weight)
    assert warehouse.read(tables.IMPORTANCE_REPORT).count() == 9 and warehouse.exists(
        tables.BOOSTED_TREES_MODEL
    )


def test_saved_models_reproduce_batch_scores_without_refitting(
    spark, data, trained, monkeypatch
):
    orders_df = read_table(spark, data, "retail_orders")
    projected_df = store_enriched_projected(
        trained, orders_df, queries.build_order_enricher(spark, data)
    )
    boosted_scores_df = flag_orders(
        train_boosted(trained, EnsembleSize(3, 3)), projected_df
    )
    forest_scores_df = flag_orders(
        load_forest(trained), trained.read(tables.ENRICHED_ORDERS)
    )
    forest_scores_df = forest_scores_df.select("trnx_id", "fraud_prob", "fraud_flag")
    monkeypatch.setattr(TreeModel, "fit", stop)
    expected = forest_scores_df.join(
        boosted_scores_df.selectExpr(
            "trnx_id", "fraud_prob AS p", "boolean(fraud_flag) AS flag"
        ),
        "trnx_id",
    )
    assert_rows_equal(queries.retail_fraud_score(spark, data, trained), expected)


def test_pipeline_resumes_from_last_completed_stage(warehouse, small_data, tmp_path):
    files = [str(tmp_path / f"{table}.csv") for table in ("orders", "details")]
    run_sql(
        small_data,
        f"COPY retail_orders TO '{files[0]}'; COPY order_details TO '{files[1]}'; SELECT 1",
    )
    ip_range_paths = (
        f"{small_data}/{table}.parquet" for table in ("ip_location", "ip_privacy")
    )
    pipeline = RetailFraudPipeline(
        warehouse, *files, *ip_range_paths, EnsembleSize(3, 3)
    )
    assert [pipeline.run(stop_after="enrich"), pipeline.run(), pipeline.run()] == [
        ["load", "enrich"],
        ["train", "score"],
        [],
    ]
    scored_df = pipeline.flagged_orders().selectExpr(
        "trnx_id", "isfraud", "fraud_flag = int(fraud_prob > 0.5)"
    )
    assert_rows_equal(
        scored_df,
        run_sql(
            small_data, "SELECT DISTINCT trnx_id, isfraud, true FROM retail_orders"
        ),
    )
    assert warehouse.exists(tables.TEST_REPORT)


def test_approx_distinct_counts_are_within_tolerance(spark, any_data):
    orders_pdf = read_table(spark, any_data, "retail_orders").toPandas()
    estimates = queries.approx_order_cardinality(spark, any_data).collect()
    assert len(estimates) == 8
    for column, count, estimate in estimates:
        assert count == orders_pdf[column].count()
        assert estimate == pytest.approx(orders_pdf[column].nunique(), rel=0.05, abs=2)


def test_materialized_lookups_are_not_recomputed(spark, small_data):
    enricher = queries.build_order_enricher(spark, small_data).materialized()
    rematerialized = enricher.materialized()
    assert rematerialized.prices.inputFiles() == enricher.prices.inputFiles()
    assert (
        rematerialized.locations.cells.inputFiles()
        == enricher.locations.cells.inputFiles()
    )
