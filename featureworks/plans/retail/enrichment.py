"""Enrich orders with IP geolocation, IP masking, shipping location and average item price."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import all_present
from featureworks.functions.geo import (
    CALIFORNIA_ALBERS,
    METRES_PER_MILE,
    Position,
    great_circle_metres,
    point_text,
)
from featureworks.functions.ip import ipv4_to_number
from featureworks.operators.lookups import join_lookups
from featureworks.operators.ranges import NarrowestRanges, find_matching_ranges
from featureworks.operators.sampling import sample_rows
from featureworks.plans.retail.tables import (
    ENRICHED_ORDERS,
    ENRICHED_ORDERS_PROJECTED,
    NEW_TRANSACTIONS,
    ORDER_COLUMNS,
)
from featureworks.session import run_concurrently
from featureworks.sources.scratch import materialize
from featureworks.sources.warehouse import Warehouse

IP_POSITION = Position(lat="ip_order_loc_lat", lng="ip_order_loc_lng")
SHIPPING_POSITION = Position(lat="shipping_lat", lng="shipping_lng")
DISTANCE = "ip_to_shipping_distance"
BOUNDS = ("start_ip_int", "end_ip_int")
NEW_TRANSACTION_COUNT = 20_000


def location_ranges(ip_location: DataFrame) -> NarrowestRanges:
    """Build the IP geolocation lookup. ``has_range`` distinguishes null coordinates from an unmatched IP address."""
    ranges = ip_location.selectExpr(*BOUNDS, "lat", "lng", "true").toDF(
        *BOUNDS, *IP_POSITION, "has_range"
    )
    tiebreakers = [
        "start_ip_int",
        *(sort_key for name in IP_POSITION for sort_key in (F.isnull(name), name)),
    ]
    return NarrowestRanges.build(
        ranges, *BOUNDS, values=[*IP_POSITION, "has_range"], ties=tiebreakers
    )


def privacy_ranges(ip_privacy: DataFrame) -> NarrowestRanges:
    """Build the ``is_masked`` lookup (proxy, Tor exit or VPN). Ties prefer true, then false, then null."""
    ranges = ip_privacy.selectExpr(*BOUNDS, "proxy OR tor OR vpn AS is_masked")
    tiebreaker = F.expr("CASE is_masked WHEN true THEN 0 WHEN false THEN 1 ELSE 2 END")
    return NarrowestRanges.build(
        ranges, *BOUNDS, values=["is_masked"], ties=[tiebreaker]
    )


def _mean_position() -> list[Column]:
    return [
        F.avg("lat").alias(SHIPPING_POSITION.lat),
        F.avg("lng").alias(SHIPPING_POSITION.lng),
    ]


def zip_centroids(ip_location: DataFrame) -> DataFrame:
    """Compute each zip code's centroid as the mean coordinates of its IP ranges."""
    by_zip = ip_location.filter(all_present("postal")).groupBy(
        F.col("postal").alias("shipping_zipcode")
    )
    return by_zip.agg(*_mean_position())


def average_item_prices(order_details: DataFrame) -> DataFrame:
    """Compute the unweighted mean line item price per order."""
    return order_details.groupBy("trnx_id").agg(
        F.avg("price").alias("avg_price_per_item")
    )


def _with_ip_int(orders: DataFrame) -> DataFrame:
    return orders.withColumn("ip_int", ipv4_to_number("ip_address"))


def _deduplicate_and_join(
    orders: DataFrame,
    lookups: dict[str, DataFrame],
    how: str = "left",
    per_order: Sequence[DataFrame] = (),
) -> DataFrame:
    """Deduplicate orders and join the lookups, spreading skewed keys (gateway IPs, busy zip codes) across tasks."""
    deduplicated = orders.dropDuplicates(["trnx_id"])
    # Join the per-order tables first, while the orders are still partitioned by trnx_id.
    for table in per_order:
        deduplicated = deduplicated.join(table, "trnx_id", how)
    return join_lookups(
        deduplicated, lookups, spread_by=["trnx_id"], how=how, keys_like=orders
    )


def locate_orders(
    orders: DataFrame,
    *ranges: NarrowestRanges,
    centroids: DataFrame | None = None,
    per_order: Sequence[DataFrame] = (),
) -> DataFrame:
    """Deduplicate orders and add ``ip_int`` and the matching values from each lookup in ``ranges``.

    The zip code ``centroids`` and ``per_order`` tables are also joined, if provided.
    """
    orders_with_ip = _with_ip_int(orders)
    distinct_ips = materialize(orders_with_ip.select("ip_int").distinct())
    matches = (index.lookup(distinct_ips, "ip_int") for index in ranges)
    lookups = {
        "ip_int": reduce(
            lambda left, right: left.join(right, "ip_int", "full"), matches
        )
    }
    if centroids is not None:
        lookups["shipping_zipcode"] = centroids
    return _deduplicate_and_join(orders_with_ip, lookups, per_order=per_order)


def join_location_ranges(orders: DataFrame, ip_location: DataFrame) -> DataFrame:
    """Join each order to every location range that contains its IP address."""
    order_ips = _with_ip_int(orders).select("trnx_id", "ip_int")
    matches = find_matching_ranges(
        order_ips, "ip_int", ip_location.drop("join_key"), *BOUNDS
    )
    return _deduplicate_and_join(order_ips, {"ip_int": matches}, "inner").select(
        "trnx_id", *matches.columns
    )


def block_centroids(orders: DataFrame, ip_location: DataFrame) -> DataFrame:
    """Compute each order's shipping zip code centroid using only the ranges that start in the order's IP block."""

    def with_composite_key(df: DataFrame, zip_column: str) -> DataFrame:
        composite_key = F.struct("join_key", F.col(zip_column).alias("zip_code"))
        return df.filter(all_present("join_key", zip_column)).withColumn(
            "place", composite_key
        )

    by_block_and_zip = with_composite_key(ip_location, "postal").groupBy("place")
    centroids = by_block_and_zip.agg(
        F.count("*").alias("location_count"), *_mean_position()
    )
    order_keys = with_composite_key(orders, "shipping_zipcode").select(
        "trnx_id", "place"
    )
    return _deduplicate_and_join(order_keys, {"place": centroids}, "inner").drop(
        "place"
    )


def with_distance(orders: DataFrame) -> DataFrame:
    """Add the great-circle distance from the IP location to the shipping zip code, in metres and in miles."""
    with_metres = orders.withColumn(
        DISTANCE, great_circle_metres(IP_POSITION, SHIPPING_POSITION)
    )
    return with_metres.withColumn(
        "distance_in_miles", F.col(DISTANCE) / METRES_PER_MILE
    )


@dataclass(frozen=True)
class OrderEnricher:
    """Enrich orders from lookups that are each reduced to one row per key before the join.

    Every order is preserved: unmatched lookups and missing inputs produce nulls.
    """

    locations: NarrowestRanges
    privacy: NarrowestRanges
    centroids: DataFrame
    prices: DataFrame
    is_stored: bool = False

    @classmethod
    def of(
        cls, order_details: DataFrame, ip_location: DataFrame, ip_privacy: DataFrame
    ) -> "OrderEnricher":
        """Build an enricher from the source tables."""
        ranges = location_ranges(ip_location), privacy_ranges(ip_privacy)
        return cls(
            *ranges, zip_centroids(ip_location), average_item_prices(order_details)
        )

    def materialized(self) -> "OrderEnricher":
        """Return an enricher with materialized lookups, for reuse across batches of orders."""
        if self.is_stored:
            return self
        range_jobs = self.locations.materialized, self.privacy.materialized
        table_jobs = partial(materialize, self.centroids), partial(
            materialize, self.prices
        )
        return OrderEnricher(
            *run_concurrently(self.prices.sparkSession, [*range_jobs, *table_jobs]),
            is_stored=True,
        )

    def enrich(self, orders: DataFrame) -> DataFrame:
        """Deduplicate orders and add masking, IP and shipping coordinates, great-circle distance and mean price."""
        return _enrich_with_great_circle_distance(self._join(orders))

    def enrich_projected(self, orders: DataFrame) -> DataFrame:
        """Like :meth:`enrich`, but measure distance in the California Albers equal-area projection."""
        distance = CALIFORNIA_ALBERS.distance_metres(IP_POSITION, SHIPPING_POSITION)
        return _select_enriched_columns(
            self._join(orders).withColumn(DISTANCE, distance), DISTANCE
        )

    def _join(self, orders: DataFrame) -> DataFrame:
        return locate_orders(
            orders,
            self.locations,
            self.privacy,
            centroids=self.centroids,
            per_order=[self.prices],
        )


def legacy_enrichment(
    orders: DataFrame,
    order_details: DataFrame,
    ip_location: DataFrame,
    ip_privacy: DataFrame,
) -> DataFrame:
    """Enrich orders using the legacy coordinate logic, for models that were trained on those values.

    Zip code centroids use only ranges in the order's IP block. Both positions are null unless both lookups match.
    """
    per_order = block_centroids(orders, ip_location), average_item_prices(order_details)
    located = locate_orders(
        orders,
        location_ranges(ip_location),
        privacy_ranges(ip_privacy),
        per_order=per_order,
    )
    both_matched = all_present("has_range", "location_count")
    positions = {
        name: F.when(both_matched, F.col(name))
        for name in (*IP_POSITION, *SHIPPING_POSITION)
    }
    return _enrich_with_great_circle_distance(located.withColumns(positions))


def _enrich_with_great_circle_distance(orders: DataFrame) -> DataFrame:
    points = {
        "ip_point": point_text(IP_POSITION),
        "shipping_point": point_text(SHIPPING_POSITION),
    }
    return _select_enriched_columns(
        with_distance(orders).withColumns(points),
        *points,
        DISTANCE,
        "distance_in_miles",
    )


def _select_enriched_columns(orders: DataFrame, *extra_columns: str) -> DataFrame:
    position_columns = [*IP_POSITION, *SHIPPING_POSITION]
    return orders.selectExpr(
        *ORDER_COLUMNS,
        "is_masked",
        *position_columns,
        *extra_columns,
        "avg_price_per_item",
    )


def store_enriched(
    warehouse: Warehouse, orders: DataFrame, enricher: OrderEnricher
) -> DataFrame:
    """Overwrite and return the enriched orders table."""
    return warehouse.replace(ENRICHED_ORDERS, enricher.enrich(orders))


def store_enriched_projected(
    warehouse: Warehouse, orders: DataFrame, enricher: OrderEnricher
) -> DataFrame:
    """Overwrite and return the enriched orders table that uses projected distances."""
    return warehouse.replace(
        ENRICHED_ORDERS_PROJECTED, enricher.enrich_projected(orders)
    )


def store_new_transactions(warehouse: Warehouse, seed: int = 42) -> DataFrame:
    """Overwrite the new transactions table, used to test scoring, with a deterministic sample of enriched orders."""
    sample = sample_rows(
        warehouse.read(ENRICHED_ORDERS), ["trnx_id"], NEW_TRANSACTION_COUNT, seed
    )
    return warehouse.replace(NEW_TRANSACTIONS, sample)
