"""Table names, schema and partition layout for the card jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.dates import date_of, week_of
from featureworks.sources.layout import Layout
from featureworks.sources.warehouse import Warehouse

TRANSACTION_TYPES = {
    "transaction_id": "bigint",
    "tx_datetime": "timestamp_ntz",
    "customer_id": "bigint",
    "terminal_id": "bigint",
    "tx_amount": "double",
    "tx_time_seconds": "bigint",
    "tx_time_days": "bigint",
    "tx_fraud": "bigint",
    "tx_fraud_scenario": "bigint",
}
TRANSACTION_COLUMNS = list(TRANSACTION_TYPES)
TRANSACTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TRANSACTION_TYPES.items()
)

TRANSACTIONS = "transactions"
CUSTOMERS = "customers"
TERMINALS = "terminals"
FEATURES = "features"
APPLIED_DELIVERIES = "applied_deliveries"
PENDING_DATES = "pending_dates"
TRAIN = "train"
TEST = "test"
SPLIT_REPORT = "split_report"
SPLIT_SCORES = "split_scores"
PERFORMANCE_REPORT = "performance_report"
MODEL = "fraud_model"
SCORES = "scores"
SCORED_PERIOD = "scored_period"
PROGRESS = "run_progress"

# Large tables are partitioned by week so that late-arriving data rewrites only the affected partitions.
WEEK = "tx_week"


def with_week(df: DataFrame, timestamp_col: str = "tx_datetime") -> DataFrame:
    """Add the week partition column."""
    return df.withColumn(WEEK, week_of(timestamp_col))


def estimate_layout(transactions_df: DataFrame) -> Layout:
    """Estimate the write layout for a table with roughly one row per input transaction."""
    return Layout.suiting(with_week(transactions_df), WEEK, ["tx_datetime"])


def expand_to_full_weeks(start_date: date, end_date: date) -> tuple[date, date]:
    """Expand a date range to cover full Monday-to-Sunday weeks."""
    return start_date - timedelta(start_date.weekday()), end_date + timedelta(
        6 - end_date.weekday()
    )


def dated(
    df: DataFrame, start_date: date, end_date: date, timestamp_col: str = "tx_datetime"
) -> DataFrame:
    """Filter a stored table to an inclusive date range, with partition pruning on the week column."""
    return df.filter(
        F.col(WEEK).between(*expand_to_full_weeks(start_date, end_date))
        & date_of(timestamp_col).between(start_date, end_date)
    )


def overwrite_date_range(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    start_date: date,
    end_date: date,
    layout: Layout,
) -> None:
    """Overwrite an inclusive date range with the in-range rows of ``df``, rewriting only the affected partitions."""
    monday, sunday = expand_to_full_weeks(start_date, end_date)
    in_range = date_of("tx_datetime").between(start_date, end_date)
    retained_df = dated(warehouse.read(table), monday, sunday).filter(~in_range)
    weeks = (monday + timedelta(days) for days in range(0, (sunday - monday).days, 7))
    warehouse.replace_partitions(
        table, retained_df.unionByName(with_week(df.filter(in_range))), weeks, layout
    )
