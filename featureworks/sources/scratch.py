"""Storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="featureworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, namespaced by Spark application ID."""
    return f"{_get_scratch_root(spark).rstrip('/')}/featureworks-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` and read it back to truncate its lineage. ``compression`` defaults to the session's codec.

    Uses Parquet instead of ``checkpoint()`` to preserve column pruning and size estimates downstream.
    """
    path = new_scratch_path(frame.sparkSession, "frame")
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
