"""Batch inference with any model that maps a feature matrix to one prediction per row."""

import io
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.batches import columns_to_matrix, lists_to_matrix
from featureworks.sources.files import get_file_size, read_bytes

BatchModel = Callable[[np.ndarray], np.ndarray]

BATCH_ROWS = 1000
MAX_MODEL_BYTES = 512 << 20
ARROW_TYPES = {"int": pa.int32(), "double": pa.float64()}


def load_batch_model(
    spark: SparkSession,
    path: str,
    load: Callable[[BinaryIO], Any],
    predict: Callable[[Any, np.ndarray], np.ndarray],
) -> BatchModel:
    """Load an externally trained model. The file is broadcast to executors, and each worker calls ``load`` once."""
    if get_file_size(spark, path) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is over {MAX_MODEL_BYTES} bytes; ship it with spark.files and open it in the model"
        )
    model_broadcast = spark.sparkContext.broadcast({"content": read_bytes(spark, path)})

    def predict_batch(rows: np.ndarray) -> np.ndarray:
        cache = model_broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = load(io.BytesIO(cache["content"]))
        return predict(cache["loaded"], rows)

    return predict_batch


def make_row_udf(
    model: BatchModel,
    return_type: str = "double",
    *,
    batch_rows: int = BATCH_ROWS,
    fill: float | None = None,
) -> Callable[..., Column]:
    """Wrap a model in a UDF over its feature columns, for use in ``select`` or ``spark.udf.register``.

    The model receives batches of 1 to ``batch_rows`` rows. Predictions stay aligned with their input rows, so no
    shuffle or join is needed. Rows with a null or NaN feature return null, unless ``fill`` gives a value to impute.
    """

    @F.arrow_udf(return_type)
    def score(*columns: pa.Array) -> pa.Array:
        return _score_batch(
            model, columns_to_matrix(columns), return_type, batch_rows, fill
        )

    return score


def make_batch_udf(
    model: BatchModel, return_type: str = "double", *, batch_rows: int = BATCH_ROWS
) -> Callable[..., Column]:
    """Wrap a model in a UDF that maps an array of feature vectors to an array of predictions."""

    @F.arrow_udf(f"array<{return_type}>")
    def score(batches: pa.Array) -> pa.Array:
        predictions = _score_batch(
            model,
            lists_to_matrix(batches.flatten()),
            return_type,
            batch_rows,
            fill=None,
        )
        end_offsets = np.cumsum(batches.value_lengths().fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), predictions, mask=batches.is_null()
        )

    return score


def register_batching_udtfs(spark: SparkSession, batch_rows: int = BATCH_ROWS) -> None:
    """Register SQL table functions that batch the input and unbatch the output of a :func:`make_batch_udf` UDF.

    ``batch_rows(TABLE(SELECT id, inputs ...))`` returns ``ids`` and ``inputs`` arrays of 1 to ``batch_rows`` elements.
    ``unbatch_rows(ids, outputs)`` zips two arrays and explodes them into rows of ``id`` and ``output``.
    """

    @F.arrow_udtf(returnType="ids array<bigint>, inputs array<array<double>>")
    class BatchRows:
        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            offsets = np.append(np.arange(0, len(rows), batch_rows), len(rows))
            ids = rows.column(0).cast(pa.int64())
            inputs = rows.column(1).cast(pa.list_(pa.float64()))
            yield pa.table(
                [pa.ListArray.from_arrays(offsets, values) for values in (ids, inputs)],
                ["ids", "inputs"],
            )

    spark.udtf.register("batch_rows", BatchRows)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION unbatch_rows(ids ARRAY<BIGINT>, outputs ARRAY<DOUBLE>) "
        "RETURNS TABLE (id BIGINT, output DOUBLE) RETURN SELECT inline(arrays_zip(ids, outputs))"
    )


def _score_batch(
    model: BatchModel,
    rows: np.ndarray,
    return_type: str,
    batch_rows: int,
    fill: float | None,
) -> pa.Array:
    if fill is not None:
        rows = np.where(np.isnan(rows), fill, rows)
    has_missing = np.isnan(rows).any(axis=1)
    valid_indices = np.flatnonzero(~has_missing)
    predictions = np.zeros(len(rows))
    for start in range(0, len(valid_indices), batch_rows):
        batch_indices = valid_indices[start : start + batch_rows]
        predictions[batch_indices] = np.asarray(model(rows[batch_indices])).reshape(
            len(batch_indices)
        )
    return pa.array(predictions, mask=has_missing).cast(ARROW_TYPES[return_type])
