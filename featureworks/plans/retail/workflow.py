"""Resumable retail fraud pipeline, from file ingestion to scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from featureworks.models.trees import FOREST_SIZE, EnsembleSize
from featureworks.plans.retail.enrichment import (
    DISTANCE,
    OrderEnricher,
    store_enriched,
    store_new_transactions,
)
from featureworks.plans.retail.load import load_orders
from featureworks.plans.retail.model import detect_fraud, train_forest
from featureworks.plans.retail.tables import (
    ENRICHED_ORDERS,
    FRAUD_DETECTION,
    ORDER_DETAILS,
    ORDERS,
    PROGRESS,
)
from featureworks.plans.stages import Stage, run_stages
from featureworks.sources.warehouse import Warehouse

STAGES = ("load", "enrich", "train", "score")


@dataclass(frozen=True)
class RetailFraudPipeline:
    """Load the ``orders`` and ``details`` CSV files, enrich them from Parquet IP ranges, train a model and score.

    Each stage reads the tables that upstream stages wrote to ``warehouse``.
    """

    warehouse: Warehouse
    orders: str
    details: str
    ip_location: str
    ip_privacy: str
    forest: EnsembleSize = FOREST_SIZE

    def run(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including ``stop_after``, and return their names."""
        warehouse = self.warehouse
        stages = [
            Stage(
                "load",
                (self.orders, self.details),
                lambda: load_orders(warehouse, self.orders, self.details),
            ),
            Stage("enrich", (self.ip_location, self.ip_privacy), self._enrich),
            Stage("train", self.forest, lambda: train_forest(warehouse, self.forest)),
            Stage("score", "", lambda: detect_fraud(warehouse)),
        ]
        return run_stages(warehouse, PROGRESS, stages, stop_after)

    def enricher(self) -> OrderEnricher:
        """Build an enricher from the stored line items and the IP range tables."""
        ranges = map(
            self.warehouse.spark.read.parquet, (self.ip_location, self.ip_privacy)
        )
        return OrderEnricher.of(self.warehouse.read(ORDER_DETAILS), *ranges)

    def flagged_orders(self) -> DataFrame:
        """Return each order of a completed run with its enrichment features, split, fraud probability and flag."""
        enriched = self.warehouse.read(ENRICHED_ORDERS)
        flags = self.warehouse.read(FRAUD_DETECTION).drop("isfraud")
        return enriched.select(
            "trnx_id", "isfraud", "is_masked", "avg_price_per_item", DISTANCE
        ).join(flags, "trnx_id")

    def _enrich(self) -> None:
        store_enriched(self.warehouse, self.warehouse.read(ORDERS), self.enricher())
        store_new_transactions(self.warehouse)
