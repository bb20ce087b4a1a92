"""Exact and approximate quantiles of multiple numeric columns. Null and NaN values are ignored per column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.ordering import slice_by_value, values_at_ranks
from featureworks.operators.reshape import fill_missing_keys, unpivot_columns

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact quantiles with linear interpolation, returning one row per column that has values.

    Spark's built-in ``percentile`` buffers all distinct values of a column in one task. This function uses row counts
    to locate the slices containing the required ranks, and sorts only those.
    """

    def get_bounding_ranks(count: Column) -> Column:
        return F.array(
            *(
                round_fn(level * (count - 1))
                for level in levels.values()
                for round_fn in (F.floor, F.ceil)
            )
        )

    def interpolate(index: int, level: float) -> Column:
        lower, upper = (
            f"max(if(request = {request}, value, NULL))"
            for request in (2 * index, 2 * index + 1)
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * (({level}D * (max(total_rows) - 1)) % 1)"
        )

    sliced = slice_by_value(
        unpivot_columns(df, columns, "double"), "value", df.count() * len(columns)
    )
    bounding_values = values_at_ranks(
        sliced, "value", get_bounding_ranks, ["column_name"]
    )
    quantiles = (
        interpolate(index, level).alias(name)
        for index, (name, level) in enumerate(levels.items())
    )
    return bounding_values.groupBy("column_name").agg(*quantiles)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.00025,
) -> DataFrame:
    """Compute ``value_count`` and approximate quantiles per column, within a relative rank error of ``rank_error``.

    Scans the data once and shuffles only the sketches.
    """
    sketch = F.percentile_approx("value", list(levels.values()), round(1 / rank_error))
    by_column = unpivot_columns(df, columns, "double").groupBy("column_name")
    estimates = by_column.agg(
        F.count("*").alias("value_count"),
        *(sketch[i].alias(n) for i, n in enumerate(levels)),
    )
    return fill_missing_keys(estimates, "column_name", columns, counts=["value_count"])
