"""Registration of scalar user-defined functions (UDFs) for use in SQL."""

from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import quote

SQL_TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}


def drop_functions(spark: SparkSession, *names: str) -> None:
    """Drop the named temporary functions if they exist."""
    for name in names:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {quote(name)}")


def register_python_function(
    spark: SparkSession, name: str, func: Callable, return_type: str | None = None
) -> None:
    """Register a scalar Python function as an Arrow-optimized UDF callable from SQL. Nulls are passed as None.

    If ``return_type`` is omitted, it is inferred from the function's return annotation.
    """
    return_type = return_type or _infer_return_type(func)
    drop_functions(spark, name)
    spark.udf.register(name, F.udf(func, return_type, useArrow=True))


def register_sql_function(
    spark: SparkSession, name: str, parameters: str, expression: str
) -> None:
    """Register an expression as a SQL UDF over ``parameters``, e.g. ``'x DOUBLE'``. Spark inlines it at call sites."""
    drop_functions(spark, name)
    spark.sql(
        f"CREATE TEMPORARY FUNCTION {quote(name)}({parameters}) RETURN {expression}"
    )


def _infer_return_type(func: Callable) -> str:
    annotation = get_type_hints(func).get("return")
    for python_type, sql_type in SQL_TYPES.items():
        if annotation in (python_type, python_type | None):
            return sql_type
    raise TypeError(f"give the SQL type that {func!r} returns")
