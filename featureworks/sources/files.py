"""I/O helpers for small files, such as settings and saved parameters, on any Hadoop-compatible file system."""

import json
from posixpath import dirname
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted glob matches relative to ``folder``, or an empty list if the directory does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def write_parquet_if_absent(df: DataFrame, path: str) -> None:
    """Write Parquet unless ``path`` exists. Output is staged and renamed so that partial writes are never visible."""
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if not fs.exists(hadoop_path):
        # Readers of the parent directory skip names that start with an underscore.
        staging_path = f"{dirname(path)}/_unfinished-{uuid4().hex}"
        df.write.parquet(staging_path)
        if not fs.rename(
            _resolve_hadoop_path(df.sparkSession, staging_path)[1], hadoop_path
        ):
            raise OSError(f"could not create {path}")


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if it exists. Output is staged and renamed so that partial writes are never visible."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    staging_path = hadoop_path.suffix(f".{uuid4().hex}.unfinished")
    stream = fs.create(staging_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(staging_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a new JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())
