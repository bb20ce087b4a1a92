"""Reader for unquoted, backslash-escaped delimited text.

Spark's CSV reader only honours escapes inside quotes, so these files are read as lines and split into fields with
column expressions. An escaped line feed continues a record on the next line, which may be in another input split.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class EscapedTextFormat:
    """A strict, reusable file format that preserves whitespace and empty strings and treats quotes as literals."""

    delimiter: str = ","
    null_marker: str = r"\N"
    header: bool = True

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read plain or compressed files. A wrong field count or an unparseable value raises when evaluated."""
        target_schema = StructType.fromDDL(schema)
        delimiter = re.escape(self.delimiter)
        # Possessive quantifiers avoid recursion in the regex engine, so fields can be arbitrarily long.
        field_pattern = rf"(?s)\G((?:[^\\{delimiter}]++|\\.)*+){delimiter}"
        fields = F.regexp_extract_all(
            F.concat("text", F.lit(self.delimiter)), F.lit(field_pattern)
        )
        records = _read_records(spark, path, self.header).withColumn("fields", fields)

        is_well_formed = (
            F.size("fields") == len(target_schema)
        ) & ~_has_line_continuation()
        error = F.raise_error(
            F.concat(
                F.lit(f"a record does not have {len(target_schema)} fields in "), "file"
            )
        )
        validated_df = records.select(
            "file",
            F.when(is_well_formed, F.col("fields")).otherwise(error).alias("fields"),
        )
        return validated_df.select(
            *(self._value(index, field) for index, field in enumerate(target_schema))
        )

    def _value(self, index: int, field: StructField) -> Column:
        raw_value = F.col("fields")[index]
        parsed_value = F.regexp_replace(raw_value, r"(?s)\\(.)", "$1").try_cast(
            field.dataType
        )
        error = F.raise_error(
            F.concat(F.lit(f"unreadable value of {field.name} in "), "file")
        )
        return F.when(
            raw_value != self.null_marker, F.coalesce(parsed_value, error)
        ).alias(field.name)


def _has_line_continuation() -> Column:
    """Check whether the text ends in an odd number of backslashes, which escapes the following line feed."""
    return F.expr(
        r"endswith(text, '\\') AND (length(text) - length(trim(TRAILING '\\' FROM text))) % 2 = 1"
    )


def _read_records(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """Read complete records as (file, text) rows.

    Continued lines are first merged within each input split. Only the first fragment and an incomplete last fragment
    can belong to a record that crosses a split boundary, so the per-file second pass gets at most two rows per split.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )
    fragments = _merge_continued_lines(lines, within=["file", "block"], order=["line"])
    at_split_boundary = (F.col("piece") == 0) | _has_line_continuation()
    boundary_records = _merge_continued_lines(
        fragments.filter(at_split_boundary), within=["file"], order=["block", "piece"]
    )
    if header:
        boundary_records = boundary_records.filter("piece > 0")
    return (
        fragments.filter(~at_split_boundary)
        .select("file", "text")
        .unionByName(boundary_records.select("file", "text"))
    )


def _merge_continued_lines(
    df: DataFrame, within: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Concatenate each continued line with the next and number the resulting fragments from 0."""
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = df.select(
        *within,
        F.struct(*order, "text").alias("part"),
        F.count_if(~_has_line_continuation()).over(preceding_window).alias("piece"),
    )
    merged_text = F.array_join(F.sort_array(F.collect_list("part"))["text"], "\n")
    return numbered_df.groupBy(*within, "piece").agg(merged_text.alias("text"))
