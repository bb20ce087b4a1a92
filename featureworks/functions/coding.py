"""Stateless integer encodings: category mapping, binning and thresholding."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureworks.functions.columns import column


def map_codes(value: Column | str, codes: Mapping[str, int], default: int) -> Column:
    """Map strings to integer codes by exact match, using ``default`` for unmapped and null values."""
    encoded = F.lit(default)
    for category, code in codes.items():
        encoded = F.when(column(value) == category, code).otherwise(encoded)
    return encoded


def equal_width_bin(
    value: Column | str,
    low: Column | float,
    high: Column | float,
    bins: int,
    *,
    overflow: bool = False
) -> Column:
    """Return the zero-based bin index of a value between ``low`` and ``high``, or 0 if the bounds are equal.

    Nulls stay null. Out-of-range values are clamped to the nearest bin, and ``high`` falls in the last bin. With
    ``overflow``, values at or above ``high`` go in an extra bin, as in SQL's ``width_bucket``.
    """
    value = column(value).cast("double")
    low = F.lit(low)
    high = F.lit(high)
    bin_index = F.greatest(
        F.floor(F.try_divide(bins * (value - low), high - low)), F.lit(0)
    )
    return F.when(
        value.isNotNull(), F.least(bin_index, F.lit(bins if overflow else bins - 1))
    ).cast("int")


def predicted_label(probability: Column | str) -> Column:
    """Return 1 if the probability is above 0.5, otherwise 0. Nulls stay null."""
    return (column(probability) > 0.5).cast("int")
