"""Test that each streaming job matches its batch counterpart after a restart that replays a micro-batch."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featureworks.operators.pii import PiiScanner
from featureworks.plans.cards import queries as card_queries
from featureworks.plans.cards.features import CARD_FEATURES, transaction_features
from featureworks.plans.retail.queries import retail_orders_enrich
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import Warehouse
from featureworks.streaming import cards, orders, posts
from featureworks.streaming.runner import Arrivals
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def replay(spark, awkward_data, warehouse, tmp_path):
    """Run a job on three files of unordered rows, simulating a crash between the second batch's write and commit."""

    def run_with_restart(table_name, job, *job_args):
        source = Arrivals(str(tmp_path / "arrivals"), files_per_batch=1)
        df = read_table(spark, awkward_data, table_name)
        in_last_batch = F.expr("_metadata.row_index % 3 = 0")
        df.filter(~in_last_batch).repartition(2).write.parquet(source.folder)
        job(warehouse, source, *job_args).awaitTermination()
        commit_files = list(Path(warehouse.root).glob("_streams/*/commits/*1*"))
        assert commit_files
        for path in commit_files:
            path.unlink()
        df.filter(in_last_batch).coalesce(1).write.mode("append").parquet(source.folder)
        restarted_query = job(warehouse, source, *job_args)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run_with_restart


@pytest.fixture
def transactions(spark, awkward_data):
    return read_table(spark, awkward_data, "card_transactions")


def test_ingestion_deduplicates_transactions(replay, warehouse, transactions):
    replay("card_transactions", cards.ingest_transactions)
    assert_rows_equal(warehouse.read(cards.INGESTED), transactions.distinct())


def test_daily_fraud_counts_distinct_cards(spark, awkward_data, replay, warehouse):
    replay("card_transactions", cards.track_daily_fraud)
    volume_df = card_queries.daily_volume(spark, awkward_data).dropna()
    expected_df = volume_df.join(
        card_queries.daily_fraud_cards(spark, awkward_data), "tx_date", "left"
    ).fillna(0)
    assert_rows_equal(warehouse.read(cards.DAILY_FRAUD), expected_df)


def test_card_spend_matches_latest_transaction_features(
    replay, warehouse, transactions
):
    replay("card_transactions", cards.track_card_spend)
    features_df = transaction_features(transactions.fillna({"terminal_id": 0}))
    latest_df = features_df.withColumn(
        "last_datetime", F.max("tx_datetime").over(Window.partitionBy("customer_id"))
    )
    columns = ["customer_id", "last_datetime", *CARD_FEATURES]
    expected_df = (
        latest_df.filter("tx_datetime = last_datetime").select(*columns).distinct()
    )
    assert_rows_equal(cards.CARD_SPEND.current(warehouse).select(*columns), expected_df)


def test_terminal_risk_matches_batch_result(spark, awkward_data, replay, warehouse):
    replay("card_transactions", cards.track_terminal_risk)
    expected_df = card_queries.terminal_daily_risk(spark, awkward_data)
    assert_rows_equal(
        cards.TERMINAL_RISK.current(warehouse).select(*expected_df.columns), expected_df
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (cards.track_card_spend, cards.CARD_SPEND),
        (cards.track_terminal_risk, cards.TERMINAL_RISK),
    ],
)
def test_micro_batch_writes_only_changed_rows(
    spark, warehouse, transactions, tmp_path, job, table
):
    def append_and_run(df, target_warehouse=warehouse):
        df.write.mode("append").parquet(str(tmp_path / "arrivals"))
        job(target_warehouse, Arrivals(str(tmp_path / "arrivals"))).awaitTermination()
        return table.current(target_warehouse)

    is_late = F.expr(
        "(terminal_id = 1 AND date(tx_datetime) BETWEEN '2019-09-03' AND '2019-09-08') IS TRUE"
    )
    assert append_and_run(transactions.filter("tx_datetime IS NULL")).isEmpty()
    before_df = append_and_run(transactions.filter(~is_late))
    after_df = append_and_run(transactions.filter(is_late))
    written_df = spark.read.parquet(
        *set(after_df.inputFiles()) - set(before_df.inputFiles())
    ).drop("batch_id")
    assert 0 < written_df.count() < after_df.count() / 2
    previous_rows = collect_rows(before_df)
    assert_rows_equal(
        written_df, [row for row in collect_rows(after_df) if row not in previous_rows]
    )
    recomputed_df = append_and_run(
        transactions.limit(0), Warehouse(spark, str(tmp_path / "other"))
    )
    assert_rows_equal(after_df.drop("recent_days"), recomputed_df.drop("recent_days"))


def test_order_geolocation_matches_batch_result(spark, awkward_data, replay, warehouse):
    ip_range_dfs = (
        read_table(spark, awkward_data, name) for name in ("ip_location", "ip_privacy")
    )
    replay("retail_orders", orders.locate_arriving_orders, *ip_range_dfs)
    enriched_df = retail_orders_enrich(spark, awkward_data)
    expected_df = enriched_df.select(
        "trnx_id", "ip_order_loc_lat", "ip_order_loc_lng", "is_masked"
    )
    assert_rows_equal(warehouse.read(orders.LOCATED_ORDERS).drop("ip_int"), expected_df)


def test_posts_with_pii_are_flagged_exactly_once(
    spark, awkward_data, replay, warehouse
):
    replay("tweets", posts.flag_arriving_posts)
    pii_flags_df = (
        PiiScanner()
        .with_kinds(read_table(spark, awkward_data, "tweets"), "text")
        .drop("text")
    )
    assert_rows_equal(
        warehouse.read(posts.FLAGGED_POSTS),
        pii_flags_df.filter("has_phone OR has_ssn OR has_email"),
    )
