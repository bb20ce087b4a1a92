"""Card fraud analyses and jobs over the ``card_transactions`` table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.evaluation.classification import binary_confusion
from featureworks.evaluation.investigations import daily_card_precision, top_cards
from featureworks.evaluation.ranking import approx_ranking_quality, threshold_curve
from featureworks.functions.columns import all_present
from featureworks.functions.dates import date_of, midnight, month_of, week_of
from featureworks.operators.behaviour import (
    DAY_COLUMN,
    daily_panel,
    date_spine,
    with_trailing_spend,
)
from featureworks.operators.correlation import correlations
from featureworks.operators.histories import apply_to_histories, summarise_histories
from featureworks.operators.profile import label_shares
from featureworks.operators.sampling import sample_rows
from featureworks.operators.skew import find_hot_keys
from featureworks.operators.temporal_split import SplitPeriods
from featureworks.plans.cards.features import (
    CALENDAR_FEATURES,
    HISTORY,
    TERMINAL_FEATURES,
    build_features,
    legacy_transaction_features,
    with_terminal_features,
    aggregate_terminal_labels,
    transaction_features,
    with_calendar_flags,
)
from featureworks.plans.cards.model import (
    MODEL_INPUTS,
    evaluate_scores,
    backtest,
    score_transactions,
    split_transactions,
    summarise_split,
    train_model,
    transaction_scores,
)
from featureworks.plans.cards.tables import MODEL
from featureworks.plans.cards.trend import (
    combine_spending,
    spending_trend,
    summarise_spending,
)
from featureworks.sources.scratch import materialize
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import Warehouse

PERIODS = SplitPeriods(start=date(2019, 5, 25))
MODELLING_ENDS = date(2019, 6, 16)
SCORE_AFTER = date(2019, 7, 15)
BACKTEST_STARTS = (
    date(2019, 5, 25),
    date(2019, 6, 22),
    date(2019, 7, 20),
    date(2019, 8, 17),
)
LARGE_AMOUNT = 200
SAMPLE_SIZE = 20_000
HISTORY_ORDER = ("tx_datetime", "transaction_id")
TREND_COLUMNS = ("tx_time_days", "tx_amount")


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def _features_between(
    spark: SparkSession, data_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Compute features for an inclusive date range, reading only that range and its lookback window."""
    history_df = _read_transactions(spark, data_dir).filter(
        date_of("tx_datetime").between(start_date - HISTORY, end_date)
    )
    return transaction_features(history_df).filter(date_of("tx_datetime") >= start_date)


def _amount_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the transaction amount as a baseline fraud score for model comparison."""
    return transaction_scores(
        _read_transactions(spark, data_dir), amount=F.col("tx_amount")
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per date, omitting empty dates. Null timestamps are grouped under a null date."""
    by_date = _read_transactions(spark, data_dir).groupBy(
        date_of("tx_datetime").alias("tx_date")
    )
    return by_date.agg(F.count("*").alias("tx_count"))


def daily_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and its day-over-day change, zero-filling missing dates to expose outages."""
    calendar_df = date_spine(
        _read_transactions(spark, data_dir), "tx_datetime"
    ).withColumnRenamed(DAY_COLUMN, "tx_date")
    volumes_df = (
        daily_volume(spark, data_dir)
        .join(calendar_df, "tx_date", "right")
        .fillna({"tx_count": 0})
    )
    previous_day_df = volumes_df.select(
        F.date_add("tx_date", 1).alias("tx_date"), F.col("tx_count").alias("previous")
    )
    joined_df = volumes_df.join(previous_day_df, "tx_date", "left")
    return joined_df.selectExpr(
        "tx_date", "tx_count", "tx_count - previous AS count_change"
    )


def daily_fraud_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent transactions and distinct affected cards per date."""
    by_date = (
        _read_transactions(spark, data_dir)
        .filter("tx_fraud = 1")
        .groupBy(date_of("tx_datetime").alias("tx_date"))
    )
    return by_date.agg(
        F.count("*").alias("fraud_count"),
        F.count_distinct("customer_id").alias("fraud_cards"),
    )


def fraud_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of fraudulent, genuine and unlabelled transactions."""
    return label_shares(
        _read_transactions(spark, data_dir), "tx_fraud"
    ).withColumnRenamed("row_count", "tx_count")


def fraud_share_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution for each combination of the weekend and night flags."""
    distribution_df = label_shares(
        with_calendar_flags(_read_transactions(spark, data_dir)),
        "tx_fraud",
        CALENDAR_FEATURES,
    )
    return distribution_df.withColumnRenamed("row_count", "tx_count")


def transaction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deterministic sample of 20,000 distinct transactions."""
    sample_df = sample_rows(
        _read_transactions(spark, data_dir), ["transaction_id"], SAMPLE_SIZE, seed=42
    )
    return Warehouse.scratch(spark, "cards").replace("transaction_sample", sample_df)


def card_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: calendar flags, card spending and terminal risk per transaction."""
    return build_features(
        Warehouse.scratch(spark, "cards"), _read_transactions(spark, data_dir)
    )


def card_fraud_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features using the legacy definitions, for compatibility with models trained on them."""
    return legacy_transaction_features(_read_transactions(spark, data_dir))


def terminal_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's lagged fraud rates for every date on which it has transactions."""
    risk_df = with_terminal_features(
        aggregate_terminal_labels(_read_transactions(spark, data_dir))
    )
    return risk_df.selectExpr(
        "terminal_id", f"{DAY_COLUMN} AS tx_date", *TERMINAL_FEATURES
    )


def card_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense card-by-date panel of transaction totals for each day and the previous 1, 7 and 30 days."""
    panel_df = daily_panel(
        _read_transactions(spark, data_dir), "customer_id", "tx_datetime", "tx_amount"
    )
    return panel_df.withColumnsRenamed(
        {DAY_COLUMN: "tx_date", "count": "tx_count", "amount": "total_amount"}
    )


def card_trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's rolling count and mean amount over 24 hours, 7 days and 30 days."""
    df = _read_transactions(spark, data_dir).select(
        "transaction_id", "customer_id", "tx_datetime", "tx_amount"
    )
    (hot_keys,) = find_hot_keys(df, ["customer_id"])
    return with_trailing_spend(df, hot_keys, "tx_datetime", "tx_amount").filter(
        all_present("trailing_count_1")
    )


def card_group_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`spending_trend` to each card's full history in chronological order."""
    df = _read_transactions(spark, data_dir).filter(
        all_present("customer_id", "tx_datetime")
    )
    return apply_to_histories(
        df, "customer_id", HISTORY_ORDER, TREND_COLUMNS, spending_trend
    )


def card_spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`card_group_function`, but merge weekly partial aggregates so no task holds a card's full history."""
    df = _read_transactions(spark, data_dir).filter(
        all_present("customer_id", "tx_datetime")
    )
    agg_kwargs = {
        "stretch": week_of("tx_datetime"),
        "summarise": summarise_spending,
        "combine": combine_spending,
    }
    return summarise_histories(
        df, "customer_id", HISTORY_ORDER, TREND_COLUMNS, **agg_kwargs
    )


def card_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the model features and label over the modelling period."""
    features_df = _features_between(spark, data_dir, PERIODS.start, MODELLING_ENDS)
    modelling_df = features_df.filter(F.col("tx_datetime") <= midnight(MODELLING_ENDS))
    return correlations(modelling_df, [*MODEL_INPUTS, "tx_fraud"]).drop("pair_count")


def card_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split into training and test weeks with a one-week gap, excluding known compromised cards from the test set."""
    split_df = split_transactions(_read_transactions(spark, data_dir), PERIODS)
    return split_df.select(
        "transaction_id", "tx_datetime", "customer_id", "tx_fraud", "split"
    )


def card_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraud count and time range of each split, as a sanity check before training."""
    return summarise_split(card_temporal_split(spark, data_dir))


def card_fraud_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the random forest, and return fraud probabilities for the training and test sets."""
    warehouse = Warehouse.scratch(spark, "cards")
    build_features(warehouse, _read_transactions(spark, data_dir))
    return train_model(warehouse, PERIODS).select(
        "transaction_id", "customer_id", "tx_fraud", "split", "fraud_prob"
    )


def card_fraud_score(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score recent transactions with the saved fraud model, training it first if it does not exist."""
    warehouse = warehouse or Warehouse.scratch(spark, "cards")
    build_features(warehouse, _read_transactions(spark, data_dir))
    if not warehouse.exists(MODEL):
        train_model(warehouse, PERIODS)
    return score_transactions(warehouse, SCORE_AFTER)


def card_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and evaluate the fraud model at four start dates, four weeks apart."""
    features_df = _features_between(
        spark,
        data_dir,
        BACKTEST_STARTS[0],
        SplitPeriods(BACKTEST_STARTS[-1]).latest_date,
    )
    return backtest(materialize(features_df), BACKTEST_STARTS)


def top_cards_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cards per date by maximum transaction amount, as a review queue for investigators."""
    return top_cards(_amount_scores(spark, data_dir)).selectExpr(
        "day AS tx_date",
        "rank AS card_rank",
        "card AS customer_id",
        "score AS max_score",
        "label AS tx_fraud",
    )


def card_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily card precision@100 for the amount baseline, blocking cards once their fraud is detected."""
    return (
        daily_card_precision(_amount_scores(spark, data_dir))
        .drop("scorer")
        .withColumnRenamed("day", "tx_date")
    )


def card_precision_without_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`card_precision_at_k`, but detected cards stay active and can be detected again."""
    precision_df = daily_card_precision(
        _amount_scores(spark, data_dir), remove_detected=False
    )
    return precision_df.drop("scorer").withColumnRenamed("day", "tx_date")


def card_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROC AUC, average precision and card precision for the amount baseline and a constant score."""
    return evaluate_scores(
        _read_transactions(spark, data_dir).filter(all_present("tx_amount")),
        amount=F.col("tx_amount"),
    )


def fraud_binary_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix and accuracy metrics for a baseline that flags every large transaction as fraud."""
    flagged_df = _read_transactions(spark, data_dir).withColumn(
        "is_large", F.col("tx_amount") > LARGE_AMOUNT
    )
    return binary_confusion(flagged_df, label="tx_fraud", prediction="is_large")


def fraud_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives using each distinct amount as the alert threshold."""
    return threshold_curve(
        _read_transactions(spark, data_dir), label="tx_fraud", score="tx_amount"
    )


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly ranking metrics for the amount baseline, avoiding a global sort."""
    valid_df = _read_transactions(spark, data_dir).filter(all_present("tx_datetime"))
    df = valid_df.withColumn("month_start", month_of("tx_datetime"))
    metrics_df = approx_ranking_quality(
        df, label="tx_fraud", score="tx_amount", within=["month_start"]
    )
    return metrics_df.withColumnRenamed("positive_count", "fraud_count")
