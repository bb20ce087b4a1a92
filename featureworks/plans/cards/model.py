"""Training, evaluation and scoring for the card fraud random forest."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.evaluation.investigations import (
    CARDS_PER_DAY,
    card_scores,
    performance_report,
)
from featureworks.functions.columns import all_present
from featureworks.functions.dates import midnight, week_of
from featureworks.models.tree_nodes import TreeNodes
from featureworks.models.trees import (
    FOREST_SIZE,
    EnsembleSize,
    TreeModel,
    probability_forest,
)
from featureworks.operators.scoring import make_row_udf
from featureworks.operators.temporal_split import SplitPeriods, temporal_split
from featureworks.plans.cards.features import DERIVED_FEATURES
from featureworks.plans.cards.tables import (
    FEATURES,
    MODEL,
    PERFORMANCE_REPORT,
    SCORED_PERIOD,
    SCORES,
    SPLIT_REPORT,
    SPLIT_SCORES,
    TEST,
    TRAIN,
    WEEK,
    dated,
    overwrite_date_range,
)
from featureworks.session import run_concurrently
from featureworks.sources.layout import AS_READ
from featureworks.sources.scratch import materialize
from featureworks.sources.tables import create_local_dataframe
from featureworks.sources.warehouse import Warehouse

MODEL_INPUTS = ["tx_amount", *DERIVED_FEATURES]
SCORING_FUNCTION = "card_fraud_probability"
CARD_PRECISION = f"card_precision_at_{CARDS_PER_DAY}"


def split_transactions(rows: DataFrame, periods: SplitPeriods) -> DataFrame:
    """Return the deduplicated training and test transactions, identified by a ``split`` column."""
    valid_df = rows.filter(all_present("tx_datetime", "customer_id", "terminal_id"))
    return temporal_split(
        valid_df, "customer_id", "tx_datetime", "tx_fraud", periods
    ).distinct()


def summarise_split(split: DataFrame) -> DataFrame:
    """Return the total, labelled and fraudulent row counts and the timestamp range of each split."""
    return split.groupBy("split").agg(
        F.count("*").alias("row_count"),
        F.count("tx_fraud").alias("labelled_count"),
        F.count_if(F.col("tx_fraud") == 1).alias("fraud_count"),
        F.min("tx_datetime").alias("first_datetime"),
        F.max("tx_datetime").alias("last_datetime"),
    )


def transaction_scores(rows: DataFrame, **scores: Column) -> DataFrame:
    """Convert named transaction scores to the input format of the fraud investigation metrics."""
    return card_scores(
        rows, card="customer_id", time="tx_datetime", label="tx_fraud", scores=scores
    )


def evaluate_scores(rows: DataFrame, **scores: Column) -> DataFrame:
    """Compute ROC AUC, average precision and card precision for each named score and a constant baseline."""
    scores = {**scores, "constant": F.lit(0.5)}
    report_df = performance_report(transaction_scores(rows, **scores), list(scores))
    return report_df.withColumnRenamed(CARD_PRECISION, "card_precision")


def _with_filled_amount(rows: DataFrame) -> DataFrame:
    return rows.withColumn("filled_amount", F.zeroifnull("tx_amount"))


def fit_forest(split: DataFrame, size: EnsembleSize = FOREST_SIZE) -> TreeModel:
    """Fit a random forest on the labelled training rows."""
    train_df = _with_filled_amount(
        split.filter("split = 'train' AND tx_fraud IS NOT NULL")
    )
    feature_cols = ["filled_amount", *DERIVED_FEATURES]
    return TreeModel.fit(
        probability_forest(*size),
        train_df,
        ["transaction_id"],
        feature_cols,
        "tx_fraud",
    )


def with_fraud_probability(
    model: TreeModel | TreeNodes, features_df: DataFrame
) -> DataFrame:
    """Add ``fraud_prob``. Null amounts are imputed with 0, as in training."""
    return model.score(_with_filled_amount(features_df), "fraud_prob").drop(
        "filled_amount"
    )


def train_model(
    warehouse: Warehouse, periods: SplitPeriods, size: EnsembleSize = FOREST_SIZE
) -> DataFrame:
    """Snapshot the feature table, train on one period, evaluate on a later one, and save the model.

    Returns the training and test transactions with their ``fraud_prob``. The split report records the snapshot name.
    """
    snapshot_name = warehouse.snapshot(
        FEATURES, f"{datetime.now(UTC):%Y_%m_%d__%H_%M_%S_%f}"
    )
    snapshot_df = dated(
        warehouse.read(snapshot_name), periods.start, periods.latest_date
    )
    split_df = materialize(split_transactions(snapshot_df.drop(WEEK), periods))
    datasets = {
        TRAIN: split_df.filter("split = 'train'"),
        TEST: split_df.filter("split = 'test'"),
        SPLIT_REPORT: summarise_split(split_df).withColumn(
            "snapshot", F.lit(snapshot_name)
        ),
    }
    fit_model = partial(fit_forest, split_df, size)
    write_datasets = partial(warehouse.replace_all, datasets)
    model, _ = run_concurrently(warehouse.spark, [fit_model, write_datasets])

    def score_and_evaluate() -> DataFrame:
        scored_df = warehouse.replace(
            SPLIT_SCORES,
            with_fraud_probability(model, split_df).drop(*DERIVED_FEATURES),
        )
        warehouse.replace(
            PERFORMANCE_REPORT,
            evaluate_scores(
                scored_df.filter("split = 'test'"), forest=F.col("fraud_prob")
            ),
        )
        return scored_df

    return run_concurrently(
        warehouse.spark,
        [score_and_evaluate, partial(warehouse.save_model, MODEL, model)],
    )[0]


def register_scoring_function(
    warehouse: Warehouse, name: str = SCORING_FUNCTION
) -> None:
    """Register the saved model as a UDF callable from SQL, with ``MODEL_INPUTS`` as its arguments."""
    model = TreeNodes.load(warehouse.spark, warehouse.model_folder(MODEL))
    warehouse.spark.udf.register(
        name, make_row_udf(model.predict, batch_rows=10_000, fill=0.0)
    )


def score_transactions(warehouse: Warehouse, after: date) -> DataFrame:
    """Overwrite the score table with the saved model's ``fraud_prob`` for transactions after 00:00 on ``after``."""
    register_udf = partial(register_scoring_function, warehouse)
    scores_df, _ = run_concurrently(
        warehouse.spark,
        [partial(_score_transactions_after, warehouse, after), register_udf],
    )
    warehouse.replace(
        SCORED_PERIOD, create_local_dataframe(warehouse.spark, [(after,)], "after date")
    )
    return warehouse.replace(SCORES, scores_df, WEEK, AS_READ).drop(WEEK)


def rescore_transactions(
    warehouse: Warehouse, start_date: date, end_date: date
) -> None:
    """Recompute the stored scores for an inclusive date range from the current feature table."""
    scores_df = _score_transactions_after(
        warehouse, warehouse.read(SCORED_PERIOD).first().after
    )
    overwrite_date_range(
        warehouse,
        SCORES,
        dated(scores_df, start_date, end_date),
        start_date,
        end_date,
        AS_READ,
    )


def _score_transactions_after(warehouse: Warehouse, after: date) -> DataFrame:
    cutoff = midnight(after)
    recent_df = warehouse.read(FEATURES).filter(
        (F.col(WEEK) >= week_of(cutoff)) & (F.col("tx_datetime") > cutoff)
    )
    scored_df = with_fraud_probability(
        TreeNodes.load(warehouse.spark, warehouse.model_folder(MODEL)), recent_df
    )
    return scored_df.select(
        "transaction_id",
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        "fraud_prob",
        WEEK,
    )


def backtest(
    features_df: DataFrame,
    start_dates: Sequence[date],
    size: EnsembleSize = FOREST_SIZE,
) -> DataFrame:
    """Train and evaluate a new random forest for each start date to check whether performance is stable over time.

    Counts include only labelled transactions. Metrics are null unless both splits contain both classes.
    """
    spark = features_df.sparkSession

    def run_fold(start_date: date) -> tuple[tuple, DataFrame]:
        split_df = materialize(
            split_transactions(features_df, SplitPeriods(start_date)).filter(
                all_present("tx_fraud")
            )
        )
        counts_by_split = {
            row.split: (row.row_count, row.fraud_count)
            for row in summarise_split(split_df).collect()
        }
        counts = [counts_by_split.get(name, (0, 0)) for name in ("train", "test")]
        if all(0 < fraud_count < row_count for row_count, fraud_count in counts):
            scored_df = with_fraud_probability(
                fit_forest(split_df, size), split_df.filter("split = 'test'")
            )
        else:
            scored_df = split_df.withColumn("fraud_prob", F.lit(None))
        card_scores_df = materialize(
            transaction_scores(scored_df, **{str(start_date): F.col("fraud_prob")})
        )
        return (str(start_date), start_date, *counts[0], *counts[1]), card_scores_df

    fold_counts, fold_scores = zip(
        *run_concurrently(
            spark, (partial(run_fold, start_date) for start_date in start_dates)
        )
    )
    schema = "scorer string, start_date date, train_rows long, train_frauds long, test_rows long, test_frauds long"
    report_df = performance_report(
        reduce(DataFrame.unionByName, fold_scores),
        [str(start_date) for start_date in start_dates],
    )
    metrics_df = (
        create_local_dataframe(spark, fold_counts, schema)
        .join(report_df, "scorer")
        .drop("scorer")
    )
    return metrics_df.withColumnRenamed(CARD_PRECISION, "card_precision")
