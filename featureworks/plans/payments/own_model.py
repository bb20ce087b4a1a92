"""Score payments with an externally trained model loaded from a file."""

import json
from collections.abc import Callable, Sequence
from typing import Any, BinaryIO

import numpy as np
from pyspark.sql import DataFrame

from featureworks.functions.coding import predicted_label
from featureworks.functions.columns import quote_all
from featureworks.operators.scoring import load_batch_model, make_row_udf
from featureworks.plans.payments.detection import KEY
from featureworks.sources.warehouse import Warehouse

SCORES = "payment_scores"


def logistic_scores(model: dict, rows: np.ndarray) -> np.ndarray:
    """Compute probabilities from a logistic regression model's ``intercept`` and ``weights``."""
    log_odds = model["intercept"] + (rows * model["weights"]).sum(axis=1)
    return np.exp(-np.logaddexp(0, -log_odds))


def score_with_model_file(
    warehouse: Warehouse,
    payments: DataFrame,
    model_path: str,
    feature_columns: Sequence[str],
    load: Callable[[BinaryIO], Any] = json.load,
    predict: Callable[[Any, np.ndarray], np.ndarray] = logistic_scores,
) -> DataFrame:
    """Overwrite the scores table with each payment's ``score`` and ``prediction``, both null if a feature is missing.

    ``load`` deserializes the model file and ``predict`` maps a matrix of ``feature_columns`` to one score per row. The
    defaults expect a logistic regression model in JSON.
    """
    score_udf = make_row_udf(
        load_batch_model(warehouse.spark, model_path, load, predict)
    )
    scored_df = payments.select(
        KEY, score_udf(*quote_all(feature_columns)).alias("score")
    )
    return warehouse.replace(
        SCORES, scored_df.withColumn("prediction", predicted_label("score"))
    )
