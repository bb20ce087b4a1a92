"""Point-in-time transaction features: calendar flags, recent card spending and terminal fraud history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import all_present
from featureworks.functions.dates import date_of, night_flag, weekend_flag
from featureworks.operators.behaviour import (
    LABEL_DELAY,
    WINDOWS,
    daily_labels,
    date_span,
    delayed_risk,
    with_calendar_spend,
    with_delayed_risk,
)
from featureworks.operators.skew import find_hot_keys
from featureworks.plans.cards.load import add_delivery
from featureworks.plans.cards.tables import (
    APPLIED_DELIVERIES,
    FEATURES,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    WEEK,
    dated,
    estimate_layout,
    overwrite_date_range,
    with_week,
)
from featureworks.sources.tables import create_local_dataframe
from featureworks.sources.warehouse import Warehouse

CALENDAR_FEATURES = ["tx_during_weekend", "tx_during_night"]
CARD_FEATURES = [
    f"{name}_{days}" for days in WINDOWS for name in ("cust_avg_amount", "cust_cnt_tx")
]
TERMINAL_FEATURES = [
    f"{name}_{days}" for days in WINDOWS for name in ("nb_tx_window", "term_risk")
]
DERIVED_FEATURES = [*CALENDAR_FEATURES, *CARD_FEATURES, *TERMINAL_FEATURES]

# Maximum feature lookback, and therefore how far ahead a transaction can affect other transactions' features.
HISTORY = timedelta(max(WINDOWS) + LABEL_DELAY)


def with_calendar_flags(transactions: DataFrame) -> DataFrame:
    """Add the weekend and night flags."""
    return transactions.withColumns(
        {
            "tx_during_weekend": weekend_flag("tx_datetime"),
            "tx_during_night": night_flag("tx_datetime"),
        }
    )


def aggregate_terminal_labels(transactions: DataFrame) -> DataFrame:
    """Count labelled and fraudulent transactions per terminal and day."""
    return daily_labels(transactions, "terminal_id", "tx_datetime", "tx_fraud")


def with_terminal_features(labels_df: DataFrame) -> DataFrame:
    """Add the terminal features to the result of :func:`aggregate_terminal_labels`."""
    return _rename_terminal_features(delayed_risk(labels_df, "terminal_id"))


def _rename_terminal_features(risk_df: DataFrame) -> DataFrame:
    source_cols = (
        f"{name}_{days}" for days in WINDOWS for name in ("labelled", "risk")
    )
    return risk_df.withColumnsRenamed(
        dict(zip(source_cols, TERMINAL_FEATURES, strict=True))
    )


def transaction_features(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a non-null timestamp, card and terminal, along with their 14 derived features.

    To avoid leakage, features never use later transactions or labels that would not yet be available. A transaction
    with a null card still counts towards its terminal's history, and vice versa.
    """
    return _features(
        transactions, mean="({earlier} + zeroifnull(today_amount)) / {count}"
    )


def legacy_transaction_features(transactions: DataFrame) -> DataFrame:
    """Compute the features using their original definitions, for compatibility with models trained on them.

    Prior days include only positive amounts, and their sum is added to the mean without being divided by the count.
    The 7-day terminal features duplicate the 1-day ones. The table's last date is excluded, and terminal counts are
    null on its first date.
    """
    features_df = _features(
        transactions,
        "{earlier} + today_amount / {count}",
        counted_earlier=F.col("tx_amount") > 0,
    )
    tx_date, (min_date, max_date) = date_of("tx_datetime"), date_span(
        transactions, "tx_datetime"
    )
    count_cols = [f"nb_tx_window_{days}" for days in WINDOWS]
    return (
        features_df.filter(tx_date < max_date)
        .withColumns(
            {
                "nb_tx_window_7": F.col("nb_tx_window_1"),
                "term_risk_7": F.col("term_risk_1"),
            }
        )
        .withColumns(
            {name: F.when(tx_date > min_date, F.col(name)) for name in count_cols}
        )
    )


def _features(
    transactions: DataFrame, mean: str, counted_earlier: Column | None = None
) -> DataFrame:
    """Compute the derived features with one shuffle by card and one by terminal.

    ``mean`` is a SQL template over a window's prior-days amount (``{earlier}``) and transaction count (``{count}``).
    """
    base_df = transactions.select(*TRANSACTION_COLUMNS)
    hot_cards, hot_terminals = find_hot_keys(base_df, ["customer_id"], ["terminal_id"])
    card_exprs = []
    for days in WINDOWS:
        count_col = f"cust_cnt_tx_{days}"
        card_exprs.append(f"earlier_count_{days} + today_count AS {count_col}")
        card_exprs.append(
            f"{mean.format(earlier=f'earlier_amount_{days}', count=count_col)} AS cust_avg_amount_{days}"
        )
    spend_df = with_calendar_spend(
        base_df, hot_cards, "tx_datetime", "tx_amount", counted_earlier=counted_earlier
    )
    card_features_df = spend_df.selectExpr(*TRANSACTION_COLUMNS, *card_exprs)
    risk_df = _rename_terminal_features(
        with_delayed_risk(
            card_features_df, hot_terminals, "tx_datetime", "tx_fraud", events=base_df
        )
    )
    features_df = with_calendar_flags(risk_df.filter(all_present("customer_id")))
    return features_df.selectExpr(*TRANSACTION_COLUMNS, *DERIVED_FEATURES)


def build_features(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Rebuild and return the feature table."""
    features_df = with_week(transaction_features(transactions))
    return warehouse.replace(
        FEATURES, features_df, WEEK, estimate_layout(transactions)
    ).drop(WEEK)


def read_features(warehouse: Warehouse) -> DataFrame:
    """Read the feature table without its partition column."""
    return warehouse.read(FEATURES).drop(WEEK)


def refresh_features(
    warehouse: Warehouse, delivery_df: DataFrame, delivery_id: str
) -> None:
    """Ingest new and late-arriving transactions, recomputing features only for the affected dates.

    The delivery is recorded as applied only at the end, and every earlier step is idempotent, so a rerun or a retry
    after a failure produces the same tables.
    """
    applied_df = create_local_dataframe(
        warehouse.spark, [(delivery_id,)], "delivery_id string"
    )
    if warehouse.exists(APPLIED_DELIVERIES):
        previously_applied_df = warehouse.read(APPLIED_DELIVERIES)
        if not previously_applied_df.filter(
            F.col("delivery_id") == delivery_id
        ).isEmpty():
            return
        applied_df = previously_applied_df.unionByName(applied_df)

    add_delivery(warehouse, delivery_df, delivery_id)
    min_date, max_date = date_span(delivery_df, "tx_datetime")
    if not warehouse.exists(FEATURES):
        build_features(warehouse, warehouse.read(TRANSACTIONS))
    elif min_date is not None:
        recompute_features(warehouse, min_date, max_date + HISTORY)
    warehouse.replace(APPLIED_DELIVERIES, applied_df)


def recompute_features(warehouse: Warehouse, start_date: date, end_date: date) -> None:
    """Recompute the stored features for an inclusive date range, reading only that range and its lookback window."""
    history_df = dated(warehouse.read(TRANSACTIONS), start_date - HISTORY, end_date)
    layout = estimate_layout(dated(history_df, start_date, end_date))
    overwrite_date_range(
        warehouse,
        FEATURES,
        transaction_features(history_df),
        start_date,
        end_date,
        layout,
    )
