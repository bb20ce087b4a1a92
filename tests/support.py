"""Helpers for comparing results and inspecting plans."""

import math
import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

WKT_POINT_PATTERN = re.compile(r"POINT\((\S+) (\S+)\)")
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments, **keywords):
    """Raise SimulatedJobFailure. Patch this over any step to fail the job at that point."""
    raise SimulatedJobFailure


def get_data_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_queries_concurrently(
    spark: SparkSession, data_dirs: Mapping[Callable, str]
) -> dict[Callable, Future[DataFrame]]:
    """Run the queries concurrently, each on its data directory.

    Model fits are long sequences of small jobs that would otherwise leave cores idle.
    """
    with ThreadPoolExecutor() as pool:
        return {
            query: pool.submit(query, spark, data_dir)
            for query, data_dir in data_dirs.items()
        }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a float tolerance of 1e-9 relative or 1e-7 absolute."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else list(map(tuple, expected))
    )
    actual_rows = collect_rows(actual)
    assert len(actual_rows) == len(expected_rows)
    for got, wanted in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert got == wanted or all(
            _is_close(*pair) for pair in zip(got, wanted, strict=True)
        ), (got, wanted)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    result = actual.toArrow()
    expected = run_sql(data_dir, sql)
    assert result.column_names == expected.column_names
    assert list(map(_normalise_type, result.schema.types)) == list(
        map(_normalise_type, expected.schema.types)
    )
    assert_rows_equal(result, expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_recovers_from_shuffle_loss(df: DataFrame) -> None:
    """Assert that the rows are unchanged after half of each shuffle's map outputs are lost and recomputed."""
    jvm = df.sparkSession._jvm

    def get_shuffle_statuses() -> dict:
        statuses = (
            jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
        )
        return dict(
            jvm.java.util.HashMap(
                jvm.scala.jdk.javaapi.CollectionConverters.asJava(statuses)
            )
        )

    existing_ids = set(get_shuffle_statuses())
    expected_rows = df.collect()
    query_statuses = [
        status
        for shuffle_id, status in get_shuffle_statuses().items()
        if shuffle_id not in existing_ids
    ]
    for status in query_statuses:
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(
                map_index, status.mapStatuses()[map_index].location()
            )
    remaining_outputs = sum(
        status.numAvailableMapOutputs() for status in query_statuses
    )

    assert sorted(map(repr, df.collect())) == sorted(map(repr, expected_rows))
    assert (
        sum(status.numAvailableMapOutputs() for status in query_statuses)
        > remaining_outputs
    )


def roc_auc(labels: Iterable, scores: Iterable[float]) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    is_positive = np.array(list(labels)) == 1
    ranks = pd.Series(list(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def _normalise_type(kind: pa.DataType) -> str:
    return f"list<{kind.value_type}>" if pa.types.is_list(kind) else str(kind)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value, 9) + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if (
        isinstance(got, str)
        and isinstance(wanted, str)
        and WKT_POINT_PATTERN.match(got)
        and WKT_POINT_PATTERN.match(wanted)
    ):
        coordinates = (
            map(float, WKT_POINT_PATTERN.fullmatch(text).groups())
            for text in (got, wanted)
        )
        return all(map(_is_close, *coordinates))
    return got == wanted
