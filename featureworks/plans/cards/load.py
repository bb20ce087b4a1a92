"""Transaction ingestion: full loads from files and incremental loads of later deliveries."""

from pyspark.sql import DataFrame

from featureworks.operators.upsert import upsert
from featureworks.plans.cards.tables import (
    APPLIED_DELIVERIES,
    CUSTOMERS,
    FEATURES,
    TERMINALS,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    TRANSACTIONS,
    WEEK,
    with_week,
)
from featureworks.sources.delimited import read_csv
from featureworks.sources.layout import Layout
from featureworks.sources.warehouse import Warehouse


def load_transactions(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the transactions table from headerless CSV files, then rebuild the customer and terminal tables.

    A malformed line fails the load before any table is overwritten. A successful load drops the stale feature table
    and the log of applied deliveries, so those deliveries can be reapplied.
    """
    source_df = with_week(read_csv(warehouse.spark, path, TRANSACTION_SCHEMA))
    transactions_df = warehouse.replace(
        TRANSACTIONS, source_df, WEEK, Layout.loading(source_df, path)
    )
    warehouse.drop(APPLIED_DELIVERIES, FEATURES)
    warehouse.replace_all(
        {
            CUSTOMERS: transactions_df.select("customer_id").distinct(),
            TERMINALS: transactions_df.select("terminal_id").distinct(),
        }
    )
    return transactions_df.drop(WEEK)


def add_delivery(
    warehouse: Warehouse, delivery_df: DataFrame, delivery_id: str
) -> None:
    """Append a delivery without deduplicating it, replacing any rows from a previous attempt at the same delivery."""
    source_df = with_week(delivery_df.select(*TRANSACTION_COLUMNS))
    if not warehouse.exists(TRANSACTIONS):
        warehouse.create_empty(TRANSACTIONS, source_df.schema, WEEK)
    warehouse.append(TRANSACTIONS, source_df, delivery_id)


def merge_labels(warehouse: Warehouse, delivery_df: DataFrame) -> DataFrame:
    """Upsert new transactions and late-arriving labels. An incoming row replaces all stored rows with the same ID.

    Returns all stored transactions, deduplicated by ID, with the ``outcome`` of this upsert.
    """
    source_df = with_week(delivery_df.select(*TRANSACTION_COLUMNS))
    outcomes_df = upsert(warehouse, TRANSACTIONS, source_df, "transaction_id", WEEK)
    merged_df = (
        warehouse.read(TRANSACTIONS).drop(WEEK).dropDuplicates(["transaction_id"])
    )
    return merged_df.join(outcomes_df, "transaction_id", "left").fillna(
        {"outcome": "unchanged"}
    )
