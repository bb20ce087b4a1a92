"""Incremental updates to the transaction, feature and score tables from new transactions and late-arriving labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.dates import date_of
from featureworks.operators.behaviour import date_span
from featureworks.plans.cards.features import HISTORY, recompute_features
from featureworks.plans.cards.load import merge_labels
from featureworks.plans.cards.model import rescore_transactions
from featureworks.plans.cards.tables import (
    FEATURES,
    PENDING_DATES,
    SCORES,
    TRANSACTIONS,
)
from featureworks.sources.scratch import materialize
from featureworks.sources.warehouse import Warehouse


def apply_delivery(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch by transaction id, then refresh the feature and score tables if they exist.

    Only the affected date range is recomputed, and the model is not retrained. The affected dates are checkpointed
    before any data changes, so the next run completes an interrupted one. Applying a batch is idempotent.
    Returns the result of :func:`merge_labels`.
    """
    batch_df = materialize(batch_df, "zstd")
    start_date, end_date = date_span(_record_pending_dates(warehouse, batch_df), "day")
    merge_result_df = merge_labels(warehouse, batch_df)
    if start_date is not None and warehouse.exists(FEATURES):
        recompute_features(warehouse, start_date, end_date + HISTORY)
        if warehouse.exists(SCORES):
            rescore_transactions(warehouse, start_date, end_date + HISTORY)
    warehouse.drop(PENDING_DATES)
    return merge_result_df


def _record_pending_dates(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Checkpoint the dates of the incoming rows, the rows they replace, and any partially applied batch."""
    day_col = date_of("tx_datetime").alias("day")
    dates_df = batch_df.select(day_col)
    if warehouse.exists(TRANSACTIONS):
        existing_df = warehouse.read(TRANSACTIONS).select("transaction_id", day_col)
        matched_df = existing_df.join(
            batch_df.select("transaction_id"), "transaction_id", "left_semi"
        )
        dates_df = dates_df.union(matched_df.select("day"))
    if warehouse.exists(PENDING_DATES):
        dates_df = dates_df.union(warehouse.read(PENDING_DATES))
    return warehouse.replace(
        PENDING_DATES, dates_df.filter(F.col("day").isNotNull()).distinct()
    )
