"""Streaming jobs for online orders: IP geolocation and fraud scoring with the saved model.

The IP range tables and order lines are static, so their lookups are materialized once at startup. Each micro-batch
then runs through the same transformations as the batch pipeline.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from featureworks.plans.retail.enrichment import (
    IP_POSITION,
    OrderEnricher,
    locate_orders,
    location_ranges,
    privacy_ranges,
)
from featureworks.plans.retail.model import flag_orders, load_forest
from featureworks.plans.retail.tables import ORDER_SCHEMA
from featureworks.sources.warehouse import Warehouse
from featureworks.streaming.runner import (
    Arrivals,
    write_batch_if_absent,
    with_materialized_batch,
    start_foreach_batch_query,
)

LOCATED_ORDERS = "located_orders"
LIVE_FRAUD_DETECTION = "live_fraud_detection"


def locate_arriving_orders(
    warehouse: Warehouse,
    arrivals: Arrivals,
    ip_location: DataFrame,
    ip_privacy: DataFrame,
) -> StreamingQuery:
    """Write deduplicated orders with their IP geolocation and a flag for masked IP addresses."""
    range_lookups = (
        location_ranges(ip_location).materialized(),
        privacy_ranges(ip_privacy).materialized(),
    )

    def geolocate_batch(orders: DataFrame) -> DataFrame:
        coordinate_exprs = f"{IP_POSITION.lat} AS lat", f"{IP_POSITION.lng} AS lng"
        return locate_orders(orders, *range_lookups).selectExpr(
            "trnx_id", "ip_int", *coordinate_exprs, "is_masked"
        )

    return _start_deduplicated_order_stream(
        warehouse, LOCATED_ORDERS, arrivals, geolocate_batch
    )


def start_order_scoring(
    warehouse: Warehouse, arrivals: Arrivals, enricher: OrderEnricher
) -> StreamingQuery:
    """Score deduplicated orders with the saved forest model and write each order's fraud probability and flag."""
    model = load_forest(warehouse)
    materialized_enricher = enricher.materialized()

    def score_batch(orders: DataFrame) -> DataFrame:
        return flag_orders(model, materialized_enricher.enrich(orders)).select(
            "trnx_id", "fraud_prob", "fraud_flag"
        )

    return _start_deduplicated_order_stream(
        warehouse, LIVE_FRAUD_DETECTION, arrivals, score_batch
    )


def _start_deduplicated_order_stream(
    warehouse: Warehouse,
    table: str,
    arrivals: Arrivals,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    def write_batch(orders: DataFrame, batch_id: int) -> None:
        write_batch_if_absent(warehouse, table, transform(orders), batch_id)

    deduplicated_df = arrivals.read(warehouse.spark, ORDER_SCHEMA).dropDuplicates(
        ["trnx_id"]
    )
    return start_foreach_batch_query(
        warehouse,
        table,
        arrivals,
        deduplicated_df,
        "append",
        with_materialized_batch(warehouse.spark, write_batch),
    )
