"""Full refresh of the retail tables from CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.lookups import join_lookups
from featureworks.plans.retail.tables import (
    BOOSTED_DETECTION,
    ENRICHED_ORDERS,
    ENRICHED_ORDERS_PROJECTED,
    FOREST_DETECTION,
    FRAUD_DETECTION,
    NEW_TRANSACTIONS,
    ORDER_DETAILS,
    ORDERS,
    TRAINING,
)
from featureworks.session import run_concurrently
from featureworks.sources.delimited import read_inferred_csv
from featureworks.sources.warehouse import Warehouse

CODE_COLUMNS = ("join_key", "shipping_zipcode")


def load_orders(warehouse: Warehouse, orders_path: str, details_path: str) -> DataFrame:
    """Drop the order tables and their derived tables, then load orders and line items from CSV files with headers.

    Returns the stored orders with ``detail_rows``, the number of line items per order.
    """
    spark = warehouse.spark
    orders, details = run_concurrently(
        spark,
        [
            lambda: read_inferred_csv(spark, orders_path, text_columns=CODE_COLUMNS),
            lambda: read_inferred_csv(spark, details_path),
        ],
    )
    warehouse.create_schema()
    warehouse.drop(
        ORDERS,
        ORDER_DETAILS,
        ENRICHED_ORDERS,
        ENRICHED_ORDERS_PROJECTED,
        NEW_TRANSACTIONS,
        TRAINING,
    )
    warehouse.drop(FRAUD_DETECTION, FOREST_DETECTION, BOOSTED_DETECTION)
    orders, details = warehouse.replace_all({ORDERS: orders, ORDER_DETAILS: details})

    line_counts = details.groupBy("trnx_id").agg(F.count("*").alias("detail_rows"))
    return join_lookups(orders, {"trnx_id": line_counts}, spread_by=["trnx_id"]).fillna(
        {"detail_rows": 0}
    )
