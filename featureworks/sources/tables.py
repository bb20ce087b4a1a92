"""Helpers for reading Parquet tables and creating small DataFrames on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Set ``spread`` to ensure enough parallelism for expensive per-row work."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return ensure_min_partitions(df) if spread else df


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a stored table if it has fewer input splits than cores. Larger tables are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, such as fitted parameters. Uses Arrow to avoid Python workers."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(target_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(target_schema)), target_schema
    )
