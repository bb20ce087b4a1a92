"""Resumable card fraud pipeline, from file ingestion to scoring."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.models.trees import FOREST_SIZE, EnsembleSize
from featureworks.operators.temporal_split import SplitPeriods
from featureworks.plans.cards import tables
from featureworks.plans.cards.features import build_features
from featureworks.plans.cards.load import load_transactions
from featureworks.plans.cards.model import score_transactions, train_model
from featureworks.plans.stages import Stage, run_stages
from featureworks.sources.warehouse import Warehouse

STAGES = ("load", "features", "train", "score")
DATASETS = (
    tables.TRANSACTIONS,
    tables.CUSTOMERS,
    tables.TERMINALS,
    tables.FEATURES,
    tables.TRAIN,
    tables.TEST,
    tables.SCORES,
)


@dataclass(frozen=True)
class CardFraudRun:
    """Load the files in ``input_folder``, build features, train from ``training_start`` and score recent transactions.

    Each stage reads only upstream outputs from ``warehouse``, and raises ``MissingTableError`` if they are missing.
    """

    warehouse: Warehouse
    input_folder: str
    training_start: date
    score_after: date
    forest: EnsembleSize = FOREST_SIZE

    def run(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run pending stages up to and including ``stop_after``, and return their names."""
        warehouse = self.warehouse
        periods = SplitPeriods(self.training_start)
        stages = [
            Stage(
                "load",
                self.input_folder,
                lambda: load_transactions(warehouse, self.input_folder),
            ),
            Stage(
                "features",
                "",
                lambda: build_features(warehouse, warehouse.read(tables.TRANSACTIONS)),
            ),
            Stage(
                "train",
                (periods, self.forest),
                lambda: train_model(warehouse, periods, self.forest),
            ),
            Stage(
                "score",
                self.score_after,
                lambda: score_transactions(warehouse, self.score_after),
            ),
        ]
        return run_stages(warehouse, tables.PROGRESS, stages, stop_after)

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` of each ``dataset`` written by a completed run."""
        tables_by_dataset = {name: name for name in DATASETS}
        tables_by_dataset["snapshot"] = (
            self.warehouse.read(tables.SPLIT_REPORT).first().snapshot
        )
        count_dfs = (
            self.warehouse.read(table).agg(
                F.lit(dataset).alias("dataset"), F.count("*").alias("row_count")
            )
            for dataset, table in tables_by_dataset.items()
        )
        return reduce(DataFrame.unionByName, count_dfs)
