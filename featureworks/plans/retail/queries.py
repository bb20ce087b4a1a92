"""Retail fraud analyses and jobs over the order and IP range tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import all_present
from featureworks.operators.encoding import Vocabulary
from featureworks.operators.profile import approx_cardinality, flag_overlap
from featureworks.plans.retail.enrichment import (
    OrderEnricher,
    block_centroids,
    average_item_prices,
    legacy_enrichment,
    locate_orders,
    location_ranges,
    privacy_ranges,
    join_location_ranges,
    store_enriched,
    store_enriched_projected,
    store_new_transactions,
    with_distance,
    zip_centroids,
)
from featureworks.plans.retail.model import (
    CATEGORICAL_COLUMNS,
    detect_fraud,
    detect_fraud_boosted,
    fit_forest,
    compute_feature_importance,
    score_orders,
    train_boosted,
    train_forest,
    with_split,
)
from featureworks.plans.retail.tables import BOOSTED_TREES_MODEL, FOREST_MODEL
from featureworks.session import run_concurrently
from featureworks.sources.tables import read_table
from featureworks.sources.warehouse import Warehouse

BUCKET_WIDTH_MILES = 100


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_orders")


def _read_lookup_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("order_details", "ip_location", "ip_privacy")
    ]


def build_order_enricher(spark: SparkSession, data_dir: str) -> OrderEnricher:
    """Build an enricher from the lookup tables in ``data_dir``."""
    return OrderEnricher.of(*_read_lookup_tables(spark, data_dir))


def _vocabulary(orders: DataFrame) -> Vocabulary:
    """Fit a category vocabulary on the labelled orders and save it for use on other tables."""
    vocabulary = Vocabulary.fit(
        orders.filter(all_present("isfraud")), CATEGORICAL_COLUMNS
    )
    Warehouse.scratch(orders.sparkSession, "retail").save_model(
        "order_vocabulary", vocabulary
    )
    return vocabulary


def approx_order_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column in the orders, to help choose its encoding."""
    orders = _read_orders(spark, data_dir)
    return approx_cardinality(
        orders, [name for name, dtype in orders.dtypes if dtype == "string"]
    )


def order_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean item price of each order that has line items. Orphaned line items are excluded."""
    prices = average_item_prices(read_table(spark, data_dir, "order_details"))
    return prices.join(
        _read_orders(spark, data_dir).select("trnx_id").distinct(), "trnx_id"
    )


def zip_code_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of every zip code in the IP location table."""
    return zip_centroids(read_table(spark, data_dir, "ip_location"))


def order_ip_range_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to every location range that contains its IP address."""
    return join_location_ranges(
        _read_orders(spark, data_dir), read_table(spark, data_dir, "ip_location")
    )


def order_block_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's shipping zip code centroid, computed from the ranges in its IP block."""
    return block_centroids(
        _read_orders(spark, data_dir), read_table(spark, data_dir, "ip_location")
    )


def masked_fraud_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that are fraudulent, come from a masked IP address, or both."""
    orders = locate_orders(
        _read_orders(spark, data_dir),
        privacy_ranges(read_table(spark, data_dir, "ip_privacy")),
    )
    overlap = flag_overlap(orders, fraud=F.col("isfraud"), masked=F.col("is_masked"))
    return overlap.withColumnRenamed("row_count", "order_count")


def fraud_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by IP-to-shipping distance, in 100-mile buckets."""
    ranges = read_table(spark, data_dir, "ip_location")
    located = locate_orders(
        _read_orders(spark, data_dir),
        location_ranges(ranges),
        centroids=zip_centroids(ranges),
    )
    bucket_start = (
        F.floor(F.col("distance_in_miles") / BUCKET_WIDTH_MILES) * BUCKET_WIDTH_MILES
    ).cast("int")
    counts = (
        with_distance(located)
        .groupBy(bucket_start.alias("band_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.count("isfraud").alias("labelled_count"),
            F.count_if("isfraud").alias("fraud_count"),
        )
    )
    return counts.withColumn(
        "fraud_rate", F.try_divide("fraud_count", "labelled_count")
    )


def retail_orders_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return enriched orders with great-circle distances. Also write a sample as new transactions."""
    warehouse = Warehouse.scratch(spark, "retail")
    enriched = store_enriched(
        warehouse, _read_orders(spark, data_dir), build_order_enricher(spark, data_dir)
    )
    store_new_transactions(warehouse)
    return enriched


def retail_orders_enrich_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return enriched orders with projected distances."""
    warehouse = Warehouse.scratch(spark, "retail")
    return store_enriched_projected(
        warehouse, _read_orders(spark, data_dir), build_order_enricher(spark, data_dir)
    )


def retail_orders_enrich_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders using the legacy coordinate logic, for models trained on those values."""
    return legacy_enrichment(
        _read_orders(spark, data_dir), *_read_lookup_tables(spark, data_dir)
    )


def order_ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the categorical columns using a vocabulary fitted on the labelled orders."""
    orders = _read_orders(spark, data_dir)
    encoded = _vocabulary(orders).encode(
        orders.select("trnx_id", *CATEGORICAL_COLUMNS).distinct(), suffix="_code"
    )
    return encoded.drop(*CATEGORICAL_COLUMNS)


def order_one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's sparse one-hot vector and amount, using a vocabulary fitted on the labelled orders."""
    orders = _read_orders(spark, data_dir)
    vectors = _vocabulary(orders).one_hot(orders.dropDuplicates(["trnx_id"]))
    return vectors.select(
        "trnx_id", "vector_size", "hot_positions", "total_trnx_amount"
    )


def retail_fraud_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the orders, train and save the random forest, and score every order with the saved model."""
    warehouse = Warehouse.scratch(spark, "retail")
    store_enriched(
        warehouse, _read_orders(spark, data_dir), build_order_enricher(spark, data_dir)
    )
    train_forest(warehouse)
    return detect_fraud(warehouse)


def retail_fraud_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the orders, train and save class-weighted boosted trees, and score every order."""
    warehouse = Warehouse.scratch(spark, "retail")
    store_enriched_projected(
        warehouse, _read_orders(spark, data_dir), build_order_enricher(spark, data_dir)
    )
    return detect_fraud_boosted(warehouse)


def retail_fraud_score(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Drop the label and score every order in SQL with both saved models, training any missing model first."""
    warehouse = warehouse or Warehouse.scratch(spark, "retail")
    orders = _read_orders(spark, data_dir)
    enricher = build_order_enricher(spark, data_dir).materialized()

    def score_with_forest() -> DataFrame:
        warehouse.replace(
            "unlabelled_orders",
            store_enriched(warehouse, orders, enricher).drop("isfraud"),
        )
        if not warehouse.exists(FOREST_MODEL):
            train_forest(warehouse)
        return score_orders(warehouse, "unlabelled_orders").toDF(
            "trnx_id", "forest_prob", "forest_flag"
        )

    def score_with_boosted_trees() -> DataFrame:
        warehouse.replace(
            "unlabelled_projected",
            store_enriched_projected(warehouse, orders, enricher).drop("isfraud"),
        )
        if not warehouse.exists(BOOSTED_TREES_MODEL):
            train_boosted(warehouse)
        scored = score_orders(warehouse, "unlabelled_projected", boosted=True)
        return scored.selectExpr(
            "trnx_id",
            "fraud_prob AS boosted_prob",
            "boolean(fraud_flag) AS boosted_flag",
        )

    forest_scores, boosted_scores = run_concurrently(
        spark, [score_with_forest, score_with_boosted_trees]
    )
    return forest_scores.join(boosted_scores, "trnx_id")


def retail_fraud_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of the random forest's nine features on the test split."""
    warehouse = Warehouse.scratch(spark, "retail")
    enriched = store_enriched(
        warehouse, _read_orders(spark, data_dir), build_order_enricher(spark, data_dir)
    )
    return compute_feature_importance(fit_forest(enriched), with_split(enriched))
