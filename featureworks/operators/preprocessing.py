"""Imputation, binning and scaling, plus a fitted preprocessor that also applies categorical encoding."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.coding import equal_width_bin
from featureworks.functions.columns import column, quote, quote_all, sql_number
from featureworks.operators.encoding import Vocabulary
from featureworks.operators.profile import most_frequent_value
from featureworks.operators.quantiles import exact_quantiles
from featureworks.sources.files import read_json, write_json


def compute_fill_values(
    df: DataFrame, *, median: Sequence[str] = (), commonest: Sequence[str] = ()
) -> dict:
    """Compute the exact median or the mode of each given column. Columns with no values are omitted."""
    medians = (
        dict(exact_quantiles(df, median, {"median": 0.5}).collect()) if median else {}
    )
    modes = {name: most_frequent_value(df, name) for name in commonest}
    return medians | {name: value for name, value in modes.items() if value is not None}


def fill_missing(df: DataFrame, fill_values: Mapping) -> DataFrame:
    """Replace null and NaN with each column's fill value. Unlike ``fillna``, fractional values are not truncated."""

    def impute(name: str, value):
        without_nan = (
            F.nanvl(column(name), F.lit(value))
            if isinstance(value, float)
            else column(name)
        )
        return F.coalesce(without_nan, F.lit(value))

    return df.withColumns(
        {name: impute(name, value) for name, value in fill_values.items()}
    )


def value_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Sequence[float]]:
    """Return the min and max of each column, or 0 for both if it has no values."""
    exprs = (f"nanvl(double({name}), NULL)" for name in quote_all(columns))
    ranges = df.selectExpr(
        *(f"array(zeroifnull(min({x})), zeroifnull(max({x})))" for x in exprs)
    ).first()
    return dict(zip(columns, ranges, strict=True))


def with_bins(
    df: DataFrame,
    bins: Mapping[str, int],
    suffix: str,
    *,
    overflow: bool = False,
    ranges: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Add ``<column><suffix>`` with each value's equal-width bin. ``ranges`` defaults to the value ranges of ``df``."""
    ranges = ranges or value_ranges(df, list(bins))
    return df.withColumns(
        {
            name
            + suffix: equal_width_bin(name, *ranges[name], count, overflow=overflow)
            for name, count in bins.items()
        }
    )


def class_weight(training: DataFrame, label_col: str) -> Column:
    """Return a class-balancing weight: the training negative-to-positive ratio for positive rows, otherwise 1."""
    is_positive = column(label_col).cast("int") == 1
    num_positive, num_negative = training.agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).first()
    return F.when(is_positive, num_negative / max(num_positive, 1)).otherwise(1.0)


@dataclass(frozen=True)
class MinMaxScaling:
    """Imputes a constant, then scales each column's training range to [0, 1]. Out-of-range values are not clipped."""

    fill: float
    ranges: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls, training: DataFrame, columns: Sequence[str], fill: float = 0.0
    ) -> "MinMaxScaling":
        """Compute the min and max of the imputed columns in a single scan."""
        exprs = [_fill_missing_sql(name, fill) for name in columns]
        ranges = (
            training.selectExpr(*(f"array(min({x}), max({x}))" for x in exprs)).first()
            if columns
            else ()
        )
        return cls(fill, dict(zip(columns, ranges, strict=True)))

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Write the scaled values to ``<column><suffix>``. They are null if the training set was empty."""

        def build_scale_sql(name: str, low: float | None, high: float | None) -> str:
            if low is None:
                return "double(NULL)"
            return f"({_fill_missing_sql(name, self.fill)} - {sql_number(low)}) / {sql_number(high - low or 1.0)}"

        return df.withColumns(
            {
                name + suffix: F.expr(build_scale_sql(name, *bounds))
                for name, bounds in self.ranges.items()
            }
        )

    def scale(self, columns: Sequence[pa.Array]) -> list[np.ndarray]:
        """Apply the equivalent of :meth:`transform` to Arrow columns, given in the order of ``ranges``."""
        arrays = (
            values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
            for values in columns
        )
        imputed = (np.where(np.isnan(values), self.fill, values) for values in arrays)
        return [
            (x - low) / (high - low or 1.0)
            for x, (low, high) in zip(imputed, self.ranges.values(), strict=True)
        ]


def _fill_missing_sql(name: str, fill: float) -> str:
    return f"coalesce(nanvl(double({quote(name)}), NULL), {sql_number(fill)})"


@dataclass(frozen=True)
class Preprocessor:
    """Ordinal-encodes categorical columns and imputes and scales numeric ones. Fitted once on training data."""

    vocabulary: Vocabulary
    scaling: MinMaxScaling

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        categorical: Sequence[str],
        numeric: Sequence[str],
        fill: float = 0.0,
    ) -> "Preprocessor":
        """Fit the vocabulary and the scaling ranges on ``training``."""
        return cls(
            Vocabulary.fit(training, categorical),
            MinMaxScaling.fit(training, numeric, fill),
        )

    @property
    def inputs(self) -> list[str]:
        """The input column names, categorical first and then numeric."""
        return [*self.vocabulary.categories, *self.scaling.ranges]

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Write each encoded or scaled input to ``<column><suffix>``, overwriting the input column by default."""
        return self.scaling.transform(self.vocabulary.encode(df, suffix), suffix)

    def batch_transform(self) -> Callable[[Sequence[pa.Array]], np.ndarray]:
        """Return :meth:`transform` as a function from Arrow columns, in ``inputs`` order, to a feature matrix."""
        encode = self.vocabulary.batch_encoder()
        scale = self.scaling.scale
        split = len(self.vocabulary.categories)
        return lambda columns: np.column_stack(
            [*encode(columns[:split]), *scale(columns[split:])]
        ).astype(float)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted preprocessor to a new directory."""
        self.vocabulary.save(spark, path)
        write_json(
            spark,
            f"{path}/scaling.json",
            {"fill": self.scaling.fill, "ranges": self.scaling.ranges},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by :meth:`save`."""
        return cls(
            Vocabulary.load(spark, path),
            MinMaxScaling(**read_json(spark, f"{path}/scaling.json")),
        )
