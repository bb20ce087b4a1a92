"""Streaming jobs for card transactions: deduplicated ingestion, daily aggregates and incremental feature updates."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureworks.functions.columns import all_present
from featureworks.functions.dates import date_of
from featureworks.operators.behaviour import DAY_COLUMN, WINDOWS, date_span
from featureworks.plans.cards.features import (
    HISTORY,
    with_terminal_features,
    aggregate_terminal_labels,
)
from featureworks.plans.cards.tables import TRANSACTION_SCHEMA
from featureworks.session import repartition_by_keys
from featureworks.sources.warehouse import Warehouse
from featureworks.streaming.runner import (
    Arrivals,
    ChangelogTable,
    start_append_query,
    start_foreach_batch_query,
)

INGESTED = "ingested_transactions"
DAILY_FRAUD = "daily_fraud"
CARD_SPEND = ChangelogTable("card_spend", ("customer_id",))
TERMINAL_RISK = ChangelogTable("terminal_risk", ("terminal_id", "tx_date"))


def ingest_transactions(warehouse: Warehouse, arrivals: Arrivals) -> StreamingQuery:
    """Ingest transactions, deduplicating by transaction ID regardless of how late duplicates arrive."""
    deduplicated_df = arrivals.read(warehouse.spark, TRANSACTION_SCHEMA).dropDuplicates(
        ["transaction_id"]
    )
    return start_append_query(warehouse, INGESTED, arrivals, deduplicated_df)


def track_daily_fraud(warehouse: Warehouse, arrivals: Arrivals) -> StreamingQuery:
    """Maintain daily counts of transactions, fraudulent transactions and distinct defrauded cards.

    Streaming does not support distinct aggregates, so cards are counted by deduplicating frauds on date and card.
    """
    transactions = arrivals.read(warehouse.spark, TRANSACTION_SCHEMA).filter(
        all_present("tx_datetime")
    )
    transactions = transactions.select(
        date_of("tx_datetime").alias("tx_date"),
        "customer_id",
        (F.col("tx_fraud") == 1).alias("fraud"),
    )
    daily_fraud_cards = transactions.filter(
        "fraud AND customer_id IS NOT NULL"
    ).dropDuplicates(["tx_date", "customer_id"])
    events = transactions.withColumn("is_card", F.lit(False)).unionByName(
        daily_fraud_cards.withColumn("is_card", F.lit(True))
    )
    daily_counts = events.groupBy("tx_date").agg(
        F.expr("count_if(NOT is_card) AS tx_count"),
        F.expr("count_if(NOT is_card AND fraud) AS fraud_count"),
        F.expr("count_if(is_card) AS fraud_cards"),
    )
    return start_foreach_batch_query(
        warehouse,
        DAILY_FRAUD,
        arrivals,
        daily_counts,
        "complete",
        lambda batch_df, _: warehouse.replace(DAILY_FRAUD, batch_df),
    )


def track_card_spend(warehouse: Warehouse, arrivals: Arrivals) -> StreamingQuery:
    """Maintain one row per card with rolling 1-, 7- and 30-day spend features as of its latest payment.

    Each row also stores the underlying daily totals, so the query is stateless and each micro-batch upserts only the
    cards it contains.
    """
    payments = arrivals.read(warehouse.spark, TRANSACTION_SCHEMA).filter(
        all_present("customer_id", "tx_datetime")
    )
    return start_foreach_batch_query(
        warehouse,
        CARD_SPEND.table,
        arrivals,
        payments,
        "append",
        partial(_update_card_spend, warehouse),
    )


def _update_card_spend(
    warehouse: Warehouse, payments: DataFrame, batch_id: int
) -> None:
    partial_totals = payments.groupBy(
        "customer_id", date_of("tx_datetime").alias(DAY_COLUMN)
    ).agg(
        F.count("*").alias("count"),
        F.zeroifnull(F.sum("tx_amount")).alias("amount"),
        F.max("tx_datetime").alias("latest"),
    )
    if warehouse.exists(CARD_SPEND.table):
        existing_df = CARD_SPEND.current(warehouse).join(
            payments.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        partial_totals = partial_totals.unionByName(
            existing_df.select("customer_id", F.inline("recent_days"))
        )
    CARD_SPEND.add(warehouse, _aggregate_card_spend(partial_totals), batch_id)


def _aggregate_card_spend(partial_totals: DataFrame) -> DataFrame:
    """Aggregate partial daily totals into one row per card, dropping days outside the longest window."""
    aggregations = (
        F.sum("count").alias("count"),
        F.sum("amount").alias("amount"),
        F.max("latest").alias("latest"),
    )
    daily_totals = (
        repartition_by_keys(partial_totals, "customer_id")
        .groupBy("customer_id", DAY_COLUMN)
        .agg(*aggregations)
    )
    age_days = F.datediff(
        F.max(DAY_COLUMN).over(Window.partitionBy("customer_id")), DAY_COLUMN
    )
    recent_totals = daily_totals.withColumn("age", age_days).filter(
        F.col("age") <= max(WINDOWS)
    )
    features = [F.max("latest").alias("last_datetime")]
    for window_days in WINDOWS:
        count_expr, amount_expr = (
            f"sum({name}) FILTER (WHERE age <= {window_days})"
            for name in ("count", "amount")
        )
        features += [
            F.expr(f"{amount_expr} / {count_expr} AS cust_avg_amount_{window_days}"),
            F.expr(f"{count_expr} AS cust_cnt_tx_{window_days}"),
        ]
    recent_days = F.sort_array(
        F.collect_list(F.struct(DAY_COLUMN, "count", "amount", "latest"))
    ).alias("recent_days")
    return recent_totals.groupBy("customer_id").agg(*features, recent_days)


def track_terminal_risk(warehouse: Warehouse, arrivals: Arrivals) -> StreamingQuery:
    """Maintain delayed fraud rates for each terminal and transaction date.

    A late-arriving payment updates all later dates whose windows include it. Each row stores its daily label counts,
    so the query is stateless and each micro-batch upserts only the changed rows.
    """
    payments = arrivals.read(warehouse.spark, TRANSACTION_SCHEMA)
    return start_foreach_batch_query(
        warehouse,
        TERMINAL_RISK.table,
        arrivals,
        payments,
        "append",
        partial(_update_terminal_risk, warehouse),
    )


def _update_terminal_risk(
    warehouse: Warehouse, payments: DataFrame, batch_id: int
) -> None:
    batch_counts = aggregate_terminal_labels(payments)
    min_date, max_date = date_span(payments, "tx_datetime")
    if min_date is None or not warehouse.exists(TERMINAL_RISK.table):
        changed_df = with_terminal_features(batch_counts)
    else:
        current_df = TERMINAL_RISK.current(warehouse).withColumnRenamed(
            "tx_date", DAY_COLUMN
        )
        in_range_df = current_df.filter(
            F.col(DAY_COLUMN).between(min_date - HISTORY, max_date + HISTORY)
        )
        existing_df = in_range_df.join(
            payments.select("terminal_id").distinct(), "terminal_id", "left_semi"
        )
        aggregations = (F.sum(name).alias(name) for name in ("labelled", "positive"))
        daily_counts = (
            batch_counts.unionByName(existing_df.select(*batch_counts.columns))
            .groupBy("terminal_id", DAY_COLUMN)
            .agg(*aggregations)
        )
        changed_df = (
            with_terminal_features(daily_counts)
            .filter(F.col(DAY_COLUMN) >= min_date)
            .join(existing_df, existing_df.columns, "left_anti")
        )
    updates_df = changed_df.withColumnRenamed(DAY_COLUMN, "tx_date")
    TERMINAL_RISK.add(warehouse, updates_df, batch_id)
