"""Partition, cache and deduplicate training data for iterative algorithms."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import quote, quote_all
from featureworks.session import cached

WEIGHT_COLUMN = "_weight"
ROWS_PER_PARTITION = 250_000
SMALL_TABLE_PARTITIONS = 8
SMALL_TABLE_ROWS_PER_PARTITION = 2500


class NoTrainingRowsError(ValueError):
    """Raised when the training data is empty."""


def choose_partition_count(row_count: int) -> int:
    """Return a partition count that balances parallelism against the task overhead of each training pass."""
    small_table_partitions = min(
        SMALL_TABLE_PARTITIONS, row_count // SMALL_TABLE_ROWS_PER_PARTITION
    )
    return max(1, small_table_partitions, row_count // ROWS_PER_PARTITION)


@contextmanager
def training_rows(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache ``rows`` with deterministic partitioning and sort order that depend only on the data.

    MLlib generates random numbers per partition, in row order. Fixing both makes a seeded fit reproducible on any
    cluster, and ensures that a partition recomputed after an executor failure is identical to the original.
    """
    row_count = rows.count()
    key_cols = quote_all(keys)
    if row_count == 0:
        raise NoTrainingRowsError("there are no rows to train on")
    with cached(
        rows.repartition(
            choose_partition_count(row_count), *key_cols
        ).sortWithinPartitions(*key_cols)
    ) as df:
        yield df


def deduplicate_with_weights(
    rows: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Deduplicate on ``columns``, keeping groups with a positive total weight and storing it in ``WEIGHT_COLUMN``.

    This preserves any loss that is a sum over rows, and reduces encoded features to a small table before training.
    """
    total_weight = F.sum(quote(weight)) if weight else F.count("*")
    return (
        rows.groupBy(*quote_all(columns))
        .agg(total_weight.alias(WEIGHT_COLUMN))
        .filter(f"{WEIGHT_COLUMN} > 0")
    )
