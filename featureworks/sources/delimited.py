"""Readers for plain or compressed CSV files with optionally double-quoted fields.

All readers fail on malformed records instead of returning nulls. Spark only validates the columns that a query
uses, so write out the full DataFrame before selecting from it.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from featureworks.functions.columns import column
from featureworks.operators.ordering import number_rows

# RFC 4180: embedded quotes are escaped by doubling, and backslashes are literal.
STRICT_CSV_OPTIONS = {
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

# Required format for each data type. By default, Spark would parse "2019" as a timestamp and "4.5d" as a number.
VALUE_FORMATS = {
    IntegralType: r"[+-]?\d+",
    FractionalType: r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|[+-]?inf(?:inity)?)",
    BooleanType: r"(?i:true|false)",
    DateType: r"\d{4}-\d\d-\d\d",
    TimestampNTZType: r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    *,
    header: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema.

    Files with a ``header`` may contain blank lines. ``multi_line`` also allows line breaks in quoted fields, but
    limits parallelism to one task per file. In a headerless file, every line must be a record.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_schema = StructType(
        [StructField(name, StringType()) for name in target_schema.names]
    )
    if multi_line:
        raw_df = _read_multi_line_records(spark, path, string_schema, header)
    elif header:
        raw_df = _read_records(spark, path, string_schema, header)
    else:
        record = F.from_csv("value", string_schema.toDDL(), STRICT_CSV_OPTIONS)
        raw_df = spark.read.text(path).select(record.alias("record")).select("record.*")
    return raw_df.select(*map(_parse_field, target_schema))


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    *,
    text_columns: Iterable[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema from all rows.

    ``text_columns`` are always read as strings, which preserves leading zeros in codes.
    """
    inferred_schema = (
        spark.read.options(**STRICT_CSV_OPTIONS)
        .csv(path, header=True, multiLine=multi_line, inferSchema=True)
        .schema
    )
    string_columns = {name.lower() for name in text_columns}
    missing_columns = string_columns - {name.lower() for name in inferred_schema.names}
    if missing_columns:
        raise ValueError(f"{path} has no columns {sorted(missing_columns)}")
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.lower() in string_columns
            else field
        )
        for field in inferred_schema
    ]
    return read_csv(spark, path, StructType(fields), header=True, multi_line=multi_line)


def read_numbered_csv(
    spark: SparkSession, path: str, schema: str | StructType, index_column: str
) -> DataFrame:
    """Read headerless CSV files and add a consecutive, zero-based row index across the files in name order."""
    file_block = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return number_rows(read_csv(spark, path, schema), index_column, run=file_block)


def _read_records(
    spark: SparkSession, path: str, schema: StructType, header: bool, **options
) -> DataFrame:
    # Disabling enforceSchema makes Spark validate each file's header against the schema.
    return spark.read.options(**STRICT_CSV_OPTIONS, **options).csv(
        path, schema, header=header, enforceSchema=not header
    )


def _read_multi_line_records(
    spark: SparkSession, path: str, schema: StructType, header: bool
) -> DataFrame:
    """Read each file using its first line ending as ``lineSep``. Auto-detection would rewrite quoted line breaks."""
    file_path = F.col("_metadata.file_path")
    first_splits = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    lines = first_splits.select(
        file_path, "value", F.monotonically_increasing_id().alias("place")
    )
    line_endings = lines.groupBy("file_path").agg(
        F.min_by(F.col("value").endswith("\r"), "place").alias("crlf")
    )
    has_crlf = file_path.isin(
        [row.file_path for row in line_endings.filter("crlf").collect()]
    )
    dfs = (
        _read_records(
            spark, path, schema, header, multiLine=True, lineSep=line_sep
        ).filter(file_filter)
        for line_sep, file_filter in (("\n", ~has_crlf), ("\r\n", has_crlf))
    )
    return reduce(DataFrame.union, dfs)


def _parse_field(field: StructField) -> Column:
    raw_value = column(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    pattern = next(
        (
            regex
            for data_type, regex in VALUE_FORMATS.items()
            if isinstance(field.dataType, data_type)
        ),
        ".*",
    )
    parsed_value = F.when(
        raw_value.rlike(rf"\A(?:{pattern})\z"), raw_value.try_cast(field.dataType)
    )
    error_message = F.concat(
        F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), raw_value
    )
    return F.when(
        raw_value != "", F.coalesce(parsed_value, F.raise_error(error_message))
    ).alias(field.name)
