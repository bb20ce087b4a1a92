"""Data profiling: missing values, ranges, distributions, cardinality and class balance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from featureworks.functions.coding import equal_width_bin
from featureworks.functions.columns import all_present, quote, quote_all, sql_text
from featureworks.operators.quantiles import QUARTILES, exact_quantiles
from featureworks.operators.reshape import fill_missing_keys, unpivot_columns

RARE_SHARE = 0.01


@dataclass(frozen=True)
class ColumnRoles:
    """The modelling role of each column: identifier, target, or categorical or numeric feature."""

    identifier: str
    target: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, id_col: str, target_col: str) -> "ColumnRoles":
        """Infer the roles from the schema. String and boolean columns are categorical."""
        features = [
            field
            for field in df.schema
            if field.name.lower() not in (id_col.lower(), target_col.lower())
        ]
        categorical = tuple(
            field.name
            for field in features
            if isinstance(field.dataType, StringType | BooleanType)
        )
        numeric = tuple(
            field.name for field in features if isinstance(field.dataType, NumericType)
        )
        return cls(id_col, target_col, categorical, numeric)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The feature column names."""
        return self.categorical + self.numeric


def _missing_count(df: DataFrame, name: str) -> str:
    """Build SQL that counts a column's nulls, plus NaNs for floating-point columns."""
    quoted = quote(name)
    is_float = df.schema[name].dataType.typeName() in ("float", "double")
    return f"count(*) - count({f'nanvl({quoted}, NULL)' if is_float else quoted})"


def missing_profile(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute ``missing_count``, ``missing_share`` and ``missing_rank`` per group and column.

    The rank is 1-based, and null for columns with no missing values.
    """
    columns = [name for name in df.columns if name not in within]
    structs = (
        f"struct(-({_missing_count(df, name)}) AS negated, {sql_text(name)} AS name)"
        for name in columns
    )
    ranked = F.expr(f"sort_array(array({', '.join(structs)})) AS ranked")
    counts = df.groupBy(*quote_all(within)).agg(F.count("*").alias("rows"), ranked)
    return counts.select(
        "*", F.posexplode("ranked").alias("place", "entry")
    ).selectExpr(
        *quote_all(within),
        "entry.name AS column_name",
        "-entry.negated AS missing_count",
        "try_divide(missing_count, rows) AS missing_share",
        "if(missing_count > 0, place + 1, NULL) AS missing_rank",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a typed row per numeric column: count, mean, sample standard deviation, min, max and exact quartiles."""
    stats = (
        unpivot_columns(df, columns, "double")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    summary = stats.join(exact_quantiles(df, columns), "column_name")
    ordered = summary.select(
        "column_name",
        "value_count",
        "mean_value",
        "stddev_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
    return fill_missing_keys(ordered, "column_name", columns, counts=["value_count"])


def most_frequent_value(df: DataFrame, name: str):
    """Return the mode of the column's non-null values, breaking ties by lowest value, or None if it has no values."""
    counts = (
        df.filter(all_present(name))
        .groupBy(quote(name))
        .agg(F.count("*").alias("_rows"))
    )
    mode_row = counts.orderBy(F.desc("_rows"), quote(name)).first()
    return None if mode_row is None else mode_row[0]


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins. The last bin includes its upper edge.

    A constant column gets a range of width 1 centred on its value, and a column with no values produces no rows.
    """
    values = unpivot_columns(df, columns, "double")
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    edges = F.expr(f"min(value) - {margin} AS low"), F.expr(
        f"max(value) + {margin} AS high"
    )
    ranges = values.groupBy("column_name").agg(*edges)
    # Safe to broadcast: the ranges have one row per column regardless of data volume.
    binned = values.join(F.broadcast(ranges), "column_name").withColumns(
        {"bin_index": equal_width_bin("value", F.col("low"), F.col("high"), bins)}
    )
    all_bins = ranges.withColumn(
        "bin_index", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    counts = (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("column_name", "low", "high", "bin_index")
        .agg(F.count("value").alias("value_count"))
    )
    return counts.selectExpr(
        "column_name",
        "bin_index",
        f"low + bin_index * (high - low) / {bins} AS bin_start",
        f"low + (bin_index + 1) * (high - low) / {bins} AS bin_end",
        "value_count",
    )


def label_shares(
    df: DataFrame, label_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``row_count`` and ``percentage`` of each label, including null, per group or for the whole table."""
    counts = df.groupBy(*quote_all([*within, label_col])).agg(
        F.count("*").alias("row_count")
    )
    if within:
        total = F.sum("row_count").over(Window.partitionBy(*quote_all(within)))
    else:
        total = counts.agg(F.sum("row_count")).scalar()
    return counts.withColumn("percentage", 100 * F.col("row_count") / total)


def category_shares(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Compute the frequency of each ``category`` per column.

    ``labelled_rows`` counts the rows with a non-null target, and ``row_share`` is their fraction of all rows.
    """
    categories = unpivot_columns(
        df, columns, "string", keep=[target_col]
    ).withColumnRenamed("value", "category")
    counts = categories.groupBy("column_name", "category").agg(
        F.count(quote(target_col)).alias("labelled_rows")
    )
    return counts.withColumn(
        "row_share", F.col("labelled_rows") / df.agg(F.count("*")).scalar()
    )


def rare_categories(
    df: DataFrame,
    columns: Sequence[str],
    target_col: str,
    threshold: float = RARE_SHARE,
) -> DataFrame:
    """Return the categories with too few labelled rows to train on: ``row_share`` strictly below ``threshold``."""
    return category_shares(df, columns, target_col).filter(
        F.col("row_share") < threshold
    )


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``value_count`` and exact ``distinct_count`` of each column's non-null values."""
    by_column = unpivot_columns(df, columns, "string").groupBy("column_name")
    counts = by_column.agg(
        F.count("*").alias("value_count"),
        F.count_distinct("value").alias("distinct_count"),
    )
    return fill_missing_keys(
        counts, "column_name", columns, counts=["value_count", "distinct_count"]
    )


def approx_cardinality(
    df: DataFrame, columns: Sequence[str], sketch_bits: int = 14
) -> DataFrame:
    """Approximate :func:`cardinality` with a ``distinct_estimate`` from a theta sketch of k = 2 ** ``sketch_bits``.

    The estimate is exact up to k distinct values; above that, its relative standard error is 1 / sqrt(k).
    """
    by_column = unpivot_columns(df, columns, "string").groupBy("column_name")
    # Hash the values first, because the sketch ignores empty strings.
    estimate = F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64("value"), sketch_bits)
    )
    counts = by_column.agg(
        F.count("*").alias("value_count"), estimate.alias("distinct_estimate")
    )
    return fill_missing_keys(
        counts, "column_name", columns, counts=["value_count", "distinct_estimate"]
    )


def column_profile(
    df: DataFrame, roles: ColumnRoles, rare_limit: float = RARE_SHARE
) -> DataFrame:
    """Profile each column: role, missing values, category counts if categorical, and min, max and mean if numeric."""
    role_by_column = {roles.identifier: "id", roles.target: "target"}
    role_by_column |= dict.fromkeys(roles.categorical, "categorical") | dict.fromkeys(
        roles.numeric, "numeric"
    )

    def build_stats_sql(name: str, role: str) -> str:
        value_sql = (
            f"double({quote(name) if role in ('numeric', 'target') else 'NULL'})"
        )
        return (
            f"struct({sql_text(name.lower())} AS column_name, '{role}' AS column_role, count(*) AS row_count, "
            f"{_missing_count(df, name)} AS missing_count, "
            f"min({value_sql}) AS min_value, max({value_sql}) AS max_value, avg({value_sql}) AS mean_value)"
        )

    structs = ", ".join(
        build_stats_sql(name, role) for name, role in role_by_column.items()
    )
    stats = df.selectExpr(f"array({structs}) AS entries").selectExpr("inline(entries)")
    category_counts = (
        category_shares(df, roles.categorical, roles.target)
        .groupBy(F.lower("column_name").alias("column_name"))
        .agg(
            F.count("*").alias("labels"),
            F.count_if(F.col("row_share") < rare_limit).alias("rare"),
        )
    )
    return stats.join(category_counts, "column_name", "left").selectExpr(
        "column_name",
        "column_role",
        "row_count",
        "missing_count",
        "try_divide(missing_count, row_count) AS missing_share",
        "if(column_role = 'categorical', zeroifnull(labels), NULL) AS distinct_labels",
        "if(column_role = 'categorical', zeroifnull(rare), NULL) AS rare_labels",
        "min_value",
        "max_value",
        "mean_value",
    )


def flag_overlap(df: DataFrame, **flags: Column) -> DataFrame:
    """Return one row of overlap counts for two named flags: each total, both, and each alone. Null counts as false."""
    (first_name, first), (second_name, second) = (
        (name, flag.eqNullSafe(True)) for name, flag in flags.items()
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_if(first).alias(f"{first_name}_total"),
        F.count_if(second).alias(f"{second_name}_total"),
        F.count_if(first & second).alias(f"{first_name}_and_{second_name}"),
        F.count_if(first & ~second).alias(f"{first_name}_only"),
        F.count_if(second & ~first).alias(f"{second_name}_only"),
    )
