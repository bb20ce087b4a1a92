"""Convert Arrow batches to NumPy matrices and grouped rows, for logic that column expressions cannot express."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def columns_to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric columns into a matrix, converting nulls to NaN."""
    return np.column_stack(
        [
            values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
            for values in columns
        ]
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length numeric lists as the rows of a matrix, converting nulls to NaN."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = (
        lists.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def sum_over_batches(
    df: DataFrame, batch_func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-length vector over all batches. Each task emits one partial sum, and only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_func(batch) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"place": np.arange(total.size), "value": total})

    sums_df = (
        df.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("sum"))
    )
    return sums_df.toArrow().sort_by("place").column("sum").to_numpy()


def sorted_groups(
    batches: Iterable[pa.RecordBatch], key_count: int, max_rows: int | None = None
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield ``(key, rows)`` for each group, split into chunks of at most ``max_rows`` if given.

    The batches must be sorted by their first ``key_count`` columns, which form the grouping key.
    """
    for key, slices in groupby(_slices_by_key(batches, key_count), itemgetter(0)):
        buffer = None
        for _, rows in slices:
            buffer = rows if buffer is None else pa.concat_tables([buffer, rows])
            while max_rows and len(buffer) > max_rows:
                yield key, buffer[:max_rows]
                buffer = buffer[max_rows:]
        yield key, buffer


def _slices_by_key(
    batches: Iterable[pa.RecordBatch], key_count: int
) -> Iterator[tuple[tuple, pa.Table]]:
    for batch in batches:
        key_arrays, table = batch.columns[:key_count], pa.table(batch)
        codes = [
            pc.dictionary_encode(array, null_encoding="encode").indices.to_numpy()
            for array in key_arrays
        ]
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        group_keys = zip(*(array.take(starts).to_pylist() for array in key_arrays))
        yield from zip(
            group_keys,
            (
                table[start:end]
                for start, end in pairwise([*starts.tolist(), len(table)])
            ),
        )
