"""Apply a user-defined function to each entity's event history, passed as one aligned list per column."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, StructType

from featureworks.functions.columns import quote, quote_all
from featureworks.operators.batches import sorted_groups
from featureworks.session import repartition_by_keys

Measures = Mapping[str, float | None]

RESULTS_PER_BATCH = 10_000
ROWS_PER_PIECE = 50_000


def apply_to_histories(
    events: DataFrame,
    entity: str,
    order: Sequence[str],
    columns: Sequence[str],
    func: Callable[..., Measures],
) -> DataFrame:
    """Call ``func`` once per entity with ``columns`` as complete, aligned lists sorted by ``order``, preserving nulls.

    Returns one row with ``measure`` and ``measure_value`` per result entry. The longest history must fit in a single
    worker's memory. If the function can be computed in chunks, use :func:`summarise_histories` to avoid this limit.
    """
    return _explode_measures(
        _apply_to_groups(events, [entity], order, columns, func), entity
    )


def summarise_histories(
    events: DataFrame,
    entity: str,
    order: Sequence[str],
    columns: Sequence[str],
    *,
    stretch: Column,
    summarise: Callable[..., Measures],
    combine: Callable[[list[Measures]], Measures],
    max_rows: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Like :func:`apply_to_histories`, but process each history in chunks to limit memory use.

    Histories are partitioned by ``stretch``, an expression such as the date that must be non-decreasing in ``order``.
    ``summarise`` receives up to ``max_rows`` consecutive events as aligned lists; ``combine`` receives the partial
    results in order.
    """
    partials_df = _apply_to_groups(
        events.withColumn("_stretch", stretch),
        [entity, "_stretch"],
        order,
        columns,
        summarise,
        max_rows,
    )
    combined_df = _apply_to_groups(
        partials_df,
        [entity],
        ["_stretch", "_piece"],
        ["_measures"],
        lambda partials: combine(list(map(dict, partials))),
    )
    return _explode_measures(combined_df, entity)


def _explode_measures(measures_df: DataFrame, entity: str) -> DataFrame:
    return measures_df.select(
        quote(entity), F.explode("_measures").alias("measure", "measure_value")
    )


def _apply_to_groups(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    func: Callable[..., Measures],
    max_rows: int | None = None,
) -> DataFrame:
    """Compute ``_measures`` per group or chunk (``_piece``) by streaming sorted partitions through ``func``."""
    schema = StructType([events.schema[key] for key in keys])
    schema.add("_piece", LongType()).add(
        "_measures", MapType(StringType(), DoubleType())
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk_index, (key, rows) in enumerate(
            sorted_groups(batches, len(keys), max_rows)
        ):
            measures = func(
                *(values.to_pylist() for values in rows.columns[len(keys) :])
            )
            yield dict(
                zip(arrow_schema.names, (*key, chunk_index, list(measures.items())))
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter_results(batches)
        while records := list(islice(results, RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    sorted_df = repartition_by_keys(events, *keys).sortWithinPartitions(
        *quote_all([*keys, *order])
    )
    return sorted_df.select(*quote_all([*keys, *columns])).mapInArrow(
        process_partition, schema
    )
