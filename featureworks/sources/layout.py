"""Strategies for distributing the rows of a partitioned table across write tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column

ROWS_PER_WRITER = 1_500_000
MIN_ROWS_PER_FILE = 10_000
MIN_BYTES_PER_READER = 8 << 20


@dataclass(frozen=True)
class Layout:
    """File layout for a partitioned write. It never affects the table's contents.

    ``rebalance`` produces a few full-sized files per partition at the cost of a full shuffle. Otherwise, each task
    writes one file for every partition it has rows for. ``writers`` coalesces the tasks first, and ``order`` sorts
    the rows within each file.
    """

    rebalance: bool = False
    writers: int | None = None
    order: Sequence[str] = ()

    @classmethod
    def suiting(
        cls, reference_df: DataFrame, partition_by: str, order: Sequence[str] = ()
    ) -> "Layout":
        """Choose a layout from row counts, rebalancing only if few rows or many partitions would cause small files.

        ``reference_df`` should be cheap to scan and have roughly as many rows per partition as the output.
        """
        partition_counts = reference_df.groupBy(
            column(partition_by).alias("partition")
        ).count()
        num_rows, num_partitions = partition_counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        num_cores = reference_df.sparkSession.sparkContext.defaultParallelism
        num_writers = num_cores * math.ceil(num_rows / (num_cores * ROWS_PER_WRITER))
        if num_rows <= num_writers * num_partitions * MIN_ROWS_PER_FILE:
            return REBALANCED
        return cls(writers=num_writers, order=order)

    @classmethod
    def loading(cls, rows: DataFrame, path: str) -> "Layout":
        """Choose a layout for ``rows`` read from ``path``, rebalancing only if the input splits are small or few.

        Small splits would produce tiny files, and too few would leave most cores idle. Only file sizes are read.
        """
        spark = rows.sparkSession
        num_splits = rows.rdd.getNumPartitions()
        if 2 * num_splits < spark.sparkContext.defaultParallelism:
            return REBALANCED
        (total_bytes,) = (
            spark.read.format("binaryFile")
            .load(path)
            .agg(F.zeroifnull(F.sum("length")))
            .first()
        )
        return (
            AS_READ if total_bytes >= num_splits * MIN_BYTES_PER_READER else REBALANCED
        )

    def deal(self, rows: DataFrame, partition_by: str) -> DataFrame:
        """Distribute ``rows`` across write tasks, rebalancing or coalescing as configured."""
        if self.rebalance:
            return rows.hint("rebalance", column(partition_by))
        return rows.coalesce(self.writers) if self.writers else rows


REBALANCED = Layout(rebalance=True)
# For data read directly from large files or from a table with the same partitioning.
AS_READ = Layout()
