"""Pairwise Pearson correlation in a single scan.

Thirty columns produce hundreds of pairs, far more aggregates than Spark can compile efficiently. Instead, each task
computes the sums for all pairs with a few matrix products, and Spark merges one row per pair and task.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import quote_all
from featureworks.operators.batches import columns_to_matrix
from featureworks.sources.tables import create_local_dataframe

PER_SIDE_COLUMNS = [
    f"{name}_{side}" for name in ("mean", "spread", "low", "high") for side in "ab"
]
MOMENTS_SCHEMA = "pair long, " + ", ".join(
    f"{name} double" for name in ("n", "joint", *PER_SIDE_COLUMNS)
)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` for each ordered column pair, over rows where both values are present.

    The correlation is null if either column is constant on those rows.
    """
    numeric_df = df.selectExpr(*(f"double({name})" for name in quote_all(columns)))
    moments_df = numeric_df.mapInArrow(_pair_moments, MOMENTS_SCHEMA).filter("n > 0")
    pair_window = "OVER (PARTITION BY pair)"
    centred_df = moments_df.selectExpr(
        "*",
        *(
            f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window} AS off_{side}"
            for side in "ab"
        ),
    )
    merged_df = centred_df.groupBy("pair").agg(
        F.expr("bigint(sum(n)) AS n"),
        F.expr("sum(joint + n * (off_a * off_b)) AS joint"),
        F.expr(
            "sum(spread_a + n * (off_a * off_a)) * sum(spread_b + n * (off_b * off_b)) AS spreads"
        ),
        F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies"),
    )

    # (a, b) and (b, a) share a join key, so the result is exactly symmetric.
    pairs = [
        (a, b, min(i, j) * len(columns) + max(i, j))
        for (i, a), (j, b) in product(enumerate(columns), repeat=2)
    ]
    pairs_df = create_local_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string, pair long"
    )
    coefficient = (
        "if(column_a = column_b, 1D, greatest(-1D, least(1D, joint / sqrt(spreads))))"
    )
    return pairs_df.join(merged_df, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "zeroifnull(n) AS pair_count",
        f"if(varies AND spreads > 0, {coefficient}, NULL) AS correlation",
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's centred sums per pair. Matrix entry [a, b] describes column a where b is present."""
    shift = None
    sums = 0.0
    minima = np.inf
    maxima = -np.inf
    for batch in batches:
        values = columns_to_matrix(batch.columns)
        is_present = ~np.isnan(values)
        if shift is None:
            # Shift by the median to avoid catastrophic cancellation in columns with a large mean and small variance.
            shift = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0.0)
        shifted = np.where(is_present, values - shift, 0.0)
        indicators = is_present.astype(float)
        sums += np.stack(
            [
                indicators.T @ indicators,
                shifted.T @ indicators,
                (shifted**2).T @ indicators,
                shifted.T @ shifted,
            ]
        )
        present_rows = [values[mask] for mask in is_present.T]
        minima = np.minimum(
            minima,
            np.column_stack(
                [np.fmin.reduce(rows, initial=np.inf) for rows in present_rows]
            ),
        )
        maxima = np.maximum(
            maxima,
            np.column_stack(
                [np.fmax.reduce(rows, initial=-np.inf) for rows in present_rows]
            ),
        )
    if shift is None:
        return

    count, total, sum_squares, sum_products = sums
    mean = total / np.maximum(count, 1)
    a, b = np.triu_indices(len(shift))
    result = {
        "pair": a * len(shift) + b,
        "n": count[a, b],
        "joint": (sum_products - total * mean.T)[a, b],
    }
    column_stats = {
        "mean": mean + shift[:, None],
        "spread": sum_squares - total * mean,
        "low": minima,
        "high": maxima,
    }
    for name, matrix in column_stats.items():
        result |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    yield pa.record_batch(result)
