"""Helpers for unpivoting columns to long format, so one aggregation covers all of them in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from featureworks.functions.columns import quote_all
from featureworks.sources.tables import create_local_dataframe


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``column_name`` and ``value``, dropping null and NaN values."""
    quoted_cols = quote_all(columns)
    cast_df = df.selectExpr(
        *quote_all(keep),
        *(f"CAST({name} AS {value_type}) AS {name}" for name in quoted_cols),
    )
    return cast_df.unpivot(quote_all(keep), quoted_cols, "column_name", "value").dropna(
        subset=["value"]
    )


def fill_missing_keys(
    df: DataFrame, key_col: str, keys: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Ensure a row for each of ``keys``. Added rows have 0 in the ``counts`` columns and null elsewhere."""
    expected_keys = create_local_dataframe(
        df.sparkSession, [(key,) for key in keys], f"{key_col} string"
    )
    return expected_keys.join(df, key_col, "left").fillna(0, subset=list(counts))
