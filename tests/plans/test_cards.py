from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from featureworks.models.trees import EnsembleSize, TreeModel
from featureworks.plans.cards import features, queries, sql, tables, workflow
from featureworks.plans.cards.features import (
    build_features,
    read_features,
    refresh_features,
    transaction_features,
)
from featureworks.plans.cards.load import load_transactions, merge_labels
from featureworks.plans.cards.model import (
    MODEL_INPUTS,
    SCORING_FUNCTION,
    backtest,
    score_transactions,
    train_model,
    with_fraud_probability,
)
from featureworks.plans.cards.updates import apply_delivery
from featureworks.plans.cards.workflow import CardFraudRun
from featureworks.session import using_settings
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    SPARK_ERRORS,
    SimulatedJobFailure,
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    roc_auc,
    collect_rows,
    run_sql,
    stop,
)


@pytest.fixture
def transactions(spark, awkward_data):
    return read_table(spark, awkward_data, "card_transactions")


@pytest.fixture
def files(transactions, tmp_path):
    export_dir = str(tmp_path / "export")
    transactions.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        export_dir, compression="gzip"
    )
    return export_dir


@pytest.fixture(scope="module")
def scored(spark, data, tmp_path_factory):
    """Return a warehouse with a trained model and scores for recent transactions."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("cards")))
    queries.card_fraud_score(spark, data, warehouse)
    return warehouse


def test_load_preserves_values_and_malformed_file_leaves_tables_unchanged(
    warehouse, transactions, files, tmp_path
):
    assert_rows_equal(load_transactions(warehouse, files), transactions)
    # Corrupt a synthetic CSV record in four different ways.
    line = "1,2019-04-01 00:00:00,2,3,4.5,0,0,0,0"
    for malformed_line in (
        f"{line},extra",
        "",
        line.replace("-04-01 00:00:00", ""),
        line.replace("4.5", "4.5d"),
    ):
        (tmp_path / "bad.csv").write_text(f"{line}\n{malformed_line}\n")
        with pytest.raises(SPARK_ERRORS):
            load_transactions(warehouse, str(tmp_path / "bad.csv"))
    assert warehouse.read(tables.TRANSACTIONS).count() == transactions.count()
    assert_rows_equal(
        warehouse.read(tables.CUSTOMERS), transactions.select("customer_id").distinct()
    )
    assert_rows_equal(
        warehouse.read(tables.TERMINALS), transactions.select("terminal_id").distinct()
    )


def test_features_do_not_leak_future_transactions_or_recent_labels(transactions):
    available_label = F.when(F.col("tx_datetime") < date(2019, 7, 3), F.col("tx_fraud"))
    as_of_df = transactions.where(F.col("tx_datetime") < date(2019, 7, 11)).withColumn(
        "tx_fraud", available_label
    )
    date_filter = "date(tx_datetime) = '2019-07-10'"
    full_features, as_of_features = (
        transaction_features(df).where(date_filter) for df in (transactions, as_of_df)
    )
    assert not full_features.isEmpty()
    assert_rows_equal(as_of_features.drop("tx_fraud"), full_features.drop("tx_fraud"))


def test_salting_distributes_skewed_keys_across_partitions(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2019-04-01' + make_dt_interval(0, 0, n)"
    keys_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS n")
    skewed_df = keys_df.selectExpr(
        "id", timestamp_expr, "n % 500", "n % 200", "id / 100", "0L", "0L", "0L", "0L"
    )
    with using_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result = transaction_features(skewed_df.toDF(*tables.TRANSACTION_COLUMNS))
        plan = get_final_plan(result)
        partition_sizes = dict(result.groupBy(F.spark_partition_id()).count().collect())
    salted_joins = [
        line
        for line in plan.splitlines()
        if "SortMergeJoin" in line and "_salt" in line
    ]
    assert len(salted_joins) == 2 and "SinglePartition" not in plan
    assert (
        sum(partition_sizes.values()) == 30_000
        and max(partition_sizes.values()) < 30_000 / 5
    )


def test_features_shuffle_once_by_card_and_once_by_terminal(
    spark, data, without_broadcasts
):
    unskewed_df = read_table(spark, data, "card_transactions").withColumn(
        "terminal_id", F.expr("transaction_id % 500")
    )
    plan = get_final_plan(transaction_features(unskewed_df))
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert (
        get_final_plan(queries.card_trailing_spend(spark, data)).count("Exchange") == 1
    )


def test_incremental_refresh_matches_rebuild_after_failure_and_replay(
    warehouse, transactions, awkward_data, monkeypatch
):
    def get_unaffected_files():
        return {
            path
            for path in warehouse.read(tables.FEATURES).inputFiles()
            if "2019-05" in path or "2019-09" in path
        }

    is_late = F.expr(
        "(date(tx_datetime) BETWEEN '2019-07-03' AND '2019-07-20' AND hour(tx_datetime) = 0) IS NOT FALSE"
    )
    refresh_features(warehouse, transactions.where(~is_late), "first")
    files_before = get_unaffected_files()
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(features, "transaction_features", stop)
        refresh_features(warehouse, transactions.where(is_late), "late")
    refresh_features(warehouse, transactions.where(is_late), "late")
    monkeypatch.setattr(features, "add_delivery", stop)
    refresh_features(warehouse, transactions.where(is_late), "late")

    assert_matches_sql(read_features(warehouse), awkward_data, sql.CARD_FRAUD_FEATURES)
    assert get_unaffected_files() == files_before != set()


def test_late_labels_are_upserted_by_transaction_id(warehouse, transactions):
    merge_labels(
        warehouse,
        transactions.where("transaction_id < 900").withColumn(
            "tx_fraud", F.expr("bigint(NULL)")
        ),
    )
    merged_df = merge_labels(
        warehouse, transactions.where("transaction_id >= 900 OR tx_fraud IS NOT NULL")
    )
    outcome_expr = "if(transaction_id >= 900, 'inserted', if(tx_fraud IS NULL, 'unchanged', 'updated'))"
    assert_rows_equal(merged_df, transactions.distinct().selectExpr("*", outcome_expr))


def test_batch_can_be_reapplied_after_full_reload(warehouse, transactions, files):
    batch_df = transactions.where("month(tx_datetime) = 7").withColumn(
        "transaction_id", F.expr("-1 - transaction_id")
    )
    refresh_features(warehouse, batch_df, "july")
    load_transactions(warehouse, files)
    refresh_features(warehouse, batch_df, "july")
    assert_rows_equal(
        read_features(warehouse), transaction_features(transactions.union(batch_df))
    )


def test_batch_updates_features_and_scores_when_retried_after_failure(
    warehouse, transactions, monkeypatch
):
    final_df = transactions.distinct()
    is_recent = F.expr("(tx_datetime >= '2019-07-18') IS NOT FALSE")
    is_corrected = (
        F.col("transaction_id")
        == final_df.where("month(tx_datetime) = 9")
        .agg(F.min("transaction_id"))
        .first()[0]
    )
    initial_values = {
        "tx_fraud": F.when(~is_recent, F.col("tx_fraud")),
        "tx_datetime": F.when(
            is_corrected, F.expr("TIMESTAMP_NTZ '2019-07-16'")
        ).otherwise(F.col("tx_datetime")),
    }
    initial_df = final_df.where(
        ~is_recent | is_corrected | F.expr("transaction_id % 2 = 0")
    )
    apply_delivery(warehouse, initial_df.withColumns(initial_values))
    build_features(warehouse, warehouse.read(tables.TRANSACTIONS))
    train_model(warehouse, queries.PERIODS, EnsembleSize(5, 4))
    score_transactions(warehouse, queries.SCORE_AFTER)
    unaffected_files = {
        path
        for path in warehouse.read(tables.FEATURES).inputFiles()
        if "=2019-06" in path
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(features, "transaction_features", stop)
        apply_delivery(warehouse, final_df.where(is_recent))
    assert_rows_equal(
        apply_delivery(warehouse, final_df.where(is_recent)),
        final_df.withColumn("outcome", F.lit("unchanged")),
    )

    assert_rows_equal(read_features(warehouse), transaction_features(final_df))
    assert_rows_equal(
        warehouse.read(tables.SCORES).drop(tables.WEEK),
        score_transactions(warehouse, queries.SCORE_AFTER),
    )
    assert set() < unaffected_files < set(warehouse.read(tables.FEATURES).inputFiles())


def test_pipeline_resumes_after_failure(warehouse, files, awkward_data, monkeypatch):
    pipeline = CardFraudRun(warehouse, files, queries.PERIODS.start, date(2019, 9, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(workflow, "train_model", stop)
        pipeline.run()
    assert pipeline.run(stop_after="features") == []
    assert pipeline.run() == ["train", "score"]
    assert pipeline.run() == []
    assert replace(pipeline, score_after=queries.SCORE_AFTER).run() == ["score"]

    counts = dict(pipeline.row_counts().collect())
    assert (
        counts["snapshot"]
        == counts["features"]
        == run_sql(awkward_data, sql.CARD_FRAUD_FEATURES).num_rows
    )
    assert (
        counts["train"] + counts["test"]
        == run_sql(awkward_data, sql.CARD_TEMPORAL_SPLIT).num_rows
    )


def test_stage_error_names_missing_input_table(warehouse):
    with pytest.raises(MissingTableError, match=tables.FEATURES):
        train_model(warehouse, queries.PERIODS)
    with pytest.raises(MissingTableError, match=tables.FEATURES):
        score_transactions(warehouse, queries.SCORE_AFTER)


def test_forest_trains_on_temporal_split_and_report_includes_constant_baseline(
    scored, data
):
    split_scores = scored.read(tables.SPLIT_SCORES)
    assert_rows_equal(
        split_scores.select("transaction_id", "split"),
        run_sql(data, sql.CARD_TEMPORAL_SPLIT).select([0, 4]),
    )
    labelled_pdf = split_scores.dropna(subset="tx_fraud").toPandas()
    auc = {
        name: roc_auc(group.tx_fraud, group.fraud_prob)
        for name, group in labelled_pdf.groupby("split")
    }
    assert auc["train"] > 0.9
    report = scored.read(tables.PERFORMANCE_REPORT).select("scorer", "roc_auc")
    assert_rows_equal(report, [("forest", round(auc["test"], 3)), ("constant", 0.5)])


def test_saved_forest_matches_sql_scoring_and_meets_auc_threshold(scored):
    sql_scores = scored.sql(
        f"SELECT transaction_id, {SCORING_FUNCTION}({', '.join(MODEL_INPUTS)}) AS fraud_prob, tx_fraud "
        "FROM {features} WHERE tx_datetime > TIMESTAMP_NTZ '2019-07-15 00:00:00'"
    ).toArrow()
    assert_rows_equal(
        scored.read(tables.SCORES).select("transaction_id", "fraud_prob"),
        sql_scores.select([0, 1]),
    )
    labelled_pdf = sql_scores.to_pandas().dropna()
    assert roc_auc(labelled_pdf.tx_fraud, labelled_pdf.fraud_prob) > 0.65


def test_batch_scoring_exactly_matches_row_wise_scoring(spark, scored, monkeypatch):
    recent_df = read_features(scored).where(
        "tx_datetime > TIMESTAMP_NTZ '2019-07-15 00:00:00'"
    )
    expected = with_fraud_probability(
        TreeModel.load(spark, scored.model_folder(tables.MODEL)), recent_df
    )
    monkeypatch.setattr(TreeModel, "score", stop)
    scores = score_transactions(scored, queries.SCORE_AFTER)
    assert (
        scores.count() == expected.count()
        and scores.exceptAll(expected.select(scores.columns)).isEmpty()
    )


def test_backtest_evaluates_only_periods_with_both_classes(spark, data):
    features_df = queries.card_fraud_features(spark, data)
    valid_start = date(2019, 5, 25)
    out_of_range_start = date(2018, 1, 1)
    empty_period, valid_period = sorted(
        backtest(features_df, [valid_start, out_of_range_start]).collect()
    )
    assert tuple(empty_period) == (out_of_range_start, 0, 0, 0, 0, None, None, None)
    split_counts = run_sql(
        data,
        f"SELECT labelled_count, fraud_count FROM ({sql.CARD_SPLIT_SUMMARY}) ORDER BY split DESC",
    )
    assert [valid_period[1:3], valid_period[3:5]] == collect_rows(split_counts)
    assert (
        valid_period.roc_auc > 0.6
        and 0 < valid_period.average_precision < 1
        and 0 < valid_period.card_precision < 1
    )


def test_transaction_sample_is_a_distinct_representative_subset(spark, data):
    sampled_df = queries.transaction_sample(spark, data)
    distinct_df = read_table(spark, data, "card_transactions").distinct()
    assert (
        sampled_df.count()
        == sampled_df.intersect(distinct_df).count()
        == queries.SAMPLE_SIZE
    )
    sampled, overall = (
        df.selectExpr("avg(int(month(tx_datetime) = 4))").first()[0]
        for df in (sampled_df, distinct_df)
    )
    assert sampled == pytest.approx(overall, abs=0.01)


def test_approx_monthly_auc_is_close_to_exact_metrics(spark, any_data):
    exact_rows = sorted(collect_rows(run_sql(any_data, sql.EXACT_MONTHLY_AUC)))
    for estimate, expected in zip(
        sorted(queries.approx_monthly_auc(spark, any_data).collect()),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], abs=0.004)
