"""Regression metrics. Rows with a null actual or predicted value are excluded."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column, sql_number
from featureworks.operators.profile import histograms
from featureworks.sources.tables import create_local_dataframe

DISTRIBUTION_SCHEMA = "bin_index int, bin_start double, bin_end double, residual_count long, density double"


def error_metrics(
    df: DataFrame, *, actual: str, predictors: Mapping[str, Column]
) -> DataFrame:
    """Compute ``row_count``, ``mae``, ``mse`` and ``rmse`` for each ``predictor`` in a single scan."""

    def build_metrics(name: str, error: Column) -> Column:
        return F.struct(
            F.lit(name).alias("predictor"),
            F.count(error).alias("row_count"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error * error).alias("mse"),
        )

    metrics = F.array(
        *(
            build_metrics(name, column(actual) - predicted)
            for name, predicted in predictors.items()
        )
    )
    return (
        df.agg(metrics.alias("entries"))
        .select(F.inline("entries"))
        .withColumn("rmse", F.sqrt("mse"))
    )


def residual_distribution(
    df: DataFrame, *, actual: str, predicted: Column, bins: int = 50
) -> DataFrame:
    """Return an equal-width histogram of residuals, with a Gaussian kernel ``density`` estimate at each bin midpoint.

    The bandwidth follows Scott's rule. The density is null if all residuals are equal.
    """
    residuals_df = df.select((column(actual) - predicted).alias("residual")).dropna()
    histogram = sorted(
        histograms(residuals_df, ["residual"], bins).drop("column_name").collect()
    )
    row_count, stddev = residuals_df.agg(
        F.count("*"), F.stddev_samp("residual")
    ).first()
    densities = [None] * len(histogram)
    if stddev:
        bandwidth = stddev * row_count**-0.2
        offsets = (
            f"(residual - {sql_number((row.bin_start + row.bin_end) / 2)})"
            for row in histogram
        )
        kernel_exprs = (
            f"sum(exp({offset} * {offset} * {sql_number(-0.5 / bandwidth**2)}))"
            for offset in offsets
        )
        normaliser = row_count * bandwidth * math.sqrt(math.tau)
        densities = [
            kernel_sum / normaliser
            for kernel_sum in residuals_df.selectExpr(*kernel_exprs).first()
        ]
    result_rows = [
        (*row, density) for row, density in zip(histogram, densities, strict=True)
    ]
    return create_local_dataframe(df.sparkSession, result_rows, DISTRIBUTION_SCHEMA)
