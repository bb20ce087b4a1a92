"""A random forest for large datasets with few distinct rows, trained on pattern counts using aggregations and joins.

MLlib bootstraps by sampling each row Poisson(1) times per tree. Duplicate rows are indistinguishable to a tree, and the
sum of n such draws is Poisson(n). One draw per pattern and tree therefore matches MLlib's sampling distribution, though
not its random numbers. MLlib itself does not support per-tree sample weights.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.columns import column, feature_array
from featureworks.models.trees import EnsembleSize
from featureworks.operators.lookups import adaptive_skew_join
from featureworks.sources.scratch import materialize

NODE_KEYS = ["tree", "node"]
MIN_ROWS = 250_000
MIN_ROWS_PER_PATTERN = 20


def counting_pays(row_count: int, pattern_count: int) -> bool:
    """Return whether there are enough rows, in total and per pattern, to justify a shuffle at every tree level."""
    return row_count >= max(MIN_ROWS, MIN_ROWS_PER_PATTERN * pattern_count)


def forest_probabilities(
    patterns: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    count: str,
    size: EnsembleSize,
    seed: int = 0,
) -> DataFrame:
    """Fit a forest on ``count`` rows per pattern and return the ``probability`` of label 1 for each ``key``.

    ``patterns`` must have one row per combination of features and 0/1 label. Patterns with a count of 0 are scored but
    not used for training. As in ``probability_forest``, each node considers sqrt(number of features) candidates.
    """
    counts_df = patterns.select(
        column(key).alias("key"),
        feature_array(features).alias("inputs"),
        column(label).cast("long").alias("label"),
        column(count).alias("count"),
    )
    max_features = math.ceil(math.sqrt(len(features)))
    leaf_df = fit_leaf_probabilities(
        bootstrap_sample(counts_df, size.trees, seed),
        size.max_depth,
        max_features,
        seed,
    )
    # Average as decimals so the result does not depend on summation order.
    probability = F.avg(F.col("share").cast("decimal(19, 18)")).cast("double")
    return leaf_df.groupBy(F.col("key").alias(key)).agg(
        probability.alias("probability")
    )


def bootstrap_sample(counts_df: DataFrame, trees: int, seed: int) -> DataFrame:
    """Return one row per pattern and ``tree``, with a bootstrap ``weight`` drawn from Poisson(``count``)."""

    @F.arrow_udf("array<long>")
    def sample_weights(hashes: pa.Array, counts: pa.Array) -> pa.Array:
        generators = map(np.random.default_rng, hashes.to_numpy().view(np.uint64))
        weights = [
            rng.poisson(count, trees)
            for rng, count in zip(generators, counts.to_numpy(), strict=True)
        ]
        return pa.array(weights, pa.list_(pa.int64()))

    bootstrap_weights = sample_weights(
        F.xxhash64(F.lit(seed), "inputs", "label"), "count"
    )
    return counts_df.select(
        "key",
        "inputs",
        "label",
        F.posexplode(bootstrap_weights).alias("tree", "weight"),
    )


def fit_leaf_probabilities(
    samples: DataFrame, max_depth: int, choices: int, seed: int
) -> DataFrame:
    """Grow all trees level by level and add ``share``, the weighted fraction of label 1 in each row's leaf.

    ``samples`` comes from :func:`bootstrap_sample`. Node n has children 2n and 2n + 1. Each node considers ``choices``
    randomly selected features.
    """
    assigned_df = materialize(samples.withColumn("node", F.lit(1).cast("long")))
    child_node = F.expr("coalesce(2 * node + int(inputs[axis] > threshold), node)")
    for depth in range(max_depth):
        splits = _find_best_splits(
            assigned_df.filter(f"weight > 0 AND node >= {2**depth}"), choices, seed
        )
        reassigned_df = adaptive_skew_join(
            assigned_df, splits, NODE_KEYS, "left"
        ).withColumn("node", child_node)
        assigned_df = materialize(reassigned_df.select(*assigned_df.columns))
    leaves = assigned_df.groupBy(*NODE_KEYS).agg(
        F.expr("try_divide(sum(weight * label), sum(weight)) AS share")
    )
    return adaptive_skew_join(assigned_df, leaves, NODE_KEYS)


def _find_best_splits(assigned_df: DataFrame, choices: int, seed: int) -> DataFrame:
    """Return the ``axis`` and ``threshold`` that most reduce label variance per node, omitting nodes with no gain."""
    values_df = assigned_df.select(
        *NODE_KEYS, "weight", "label", F.posexplode("inputs").alias("axis", "threshold")
    )
    histogram_df = values_df.groupBy(*NODE_KEYS, "axis", "threshold").agg(
        F.expr("sum(weight) AS drawn"), F.expr("sum(weight * label) AS positive")
    )
    random_axis_order = Window.partitionBy(*NODE_KEYS).orderBy(
        F.xxhash64(F.lit(seed), *NODE_KEYS, "axis"), "axis"
    )
    axis_window = Window.partitionBy(*NODE_KEYS, "axis")
    left, left_positive = (
        F.sum(name).over(axis_window.orderBy("threshold"))
        for name in ("drawn", "positive")
    )
    right = F.sum("drawn").over(axis_window) - left
    right_positive = F.sum("positive").over(axis_window) - left_positive
    gain = (
        (left_positive / left - F.try_divide(right_positive, right)) ** 2 * left * right
    )
    scored_df = histogram_df.withColumns(
        {"choice": F.dense_rank().over(random_axis_order), "gain": gain}
    )
    best_split = F.min(F.struct(-F.col("gain"), "axis", "threshold")).alias("best")
    candidates_df = scored_df.filter(f"choice <= {choices} AND gain > 0")
    return (
        candidates_df.groupBy(*NODE_KEYS)
        .agg(best_split)
        .select(*NODE_KEYS, "best.axis", "best.threshold")
    )
