"""Helpers for adding result columns to a DataFrame of any schema. Results replace columns of the same name."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from featureworks.functions.columns import column, quote, quote_all
from featureworks.llm.words import SLICE_BYTES, text_slices

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def _exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with ``working_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_columns(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Select the columns packed by :func:`pack_columns`, followed by ``result_cols``."""
    passthrough_cols = _exclude_columns(
        packed.schema["row"].dataType.names, result_cols
    )
    return packed.select(
        *(f"row.{quote(name)}" for name in passthrough_cols), *result_cols
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the fields of an expensive struct as columns. It is evaluated once per row, even when filtering on them."""
    return df.select(
        *quote_all(_exclude_columns(df.columns, field_names)), F.inline(F.array(struct))
    )


def with_text_results(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str | StructType,
    text: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by calling ``compute(texts, *extra_cols)`` on Arrow arrays of bounded size.

    With long texts, Spark's default batch takes tens of megabytes in both the JVM and the Python worker, so this
    sets a smaller batch size on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    result_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = list(to_arrow_type(result_schema))

    @F.arrow_udf(result_schema)
    def compute_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in text_slices(inputs[0], slice_bytes):
                columns = compute(*(values[row_slice] for values in inputs))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    valid_text = F.make_valid_utf8(column(text).cast("string"))
    return with_struct_fields(
        df, compute_results(F.struct(valid_text, *extra_cols)), result_schema.names
    )
