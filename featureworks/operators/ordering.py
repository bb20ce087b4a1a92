"""Global running totals, ranks and row numbers without a single-partition sort.

The table is range-partitioned into slices. Each slice is sorted independently, and its offset comes from a small
table of per-slice totals.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.columns import column, quote_all
from featureworks.session import get_shuffle_partitions
from featureworks.sources.scratch import materialize

SLICE_COLUMN = "_slice"
MIN_SLICE_BITS = 9
MAX_SLICE_BITS = 16
SAMPLES_PER_SLICE = 8
MAX_REQUESTED_RANKS = 100_000
MAP_SIDE_TOP_K_LIMIT = 1000


def _slice_bits(df: DataFrame) -> int:
    """Return log2 of the slice count, targeting several slices per shuffle partition."""
    target_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    return min(max(target_bits, MIN_SLICE_BITS), MAX_SLICE_BITS)


def slice_by_random_key(df: DataFrame, random_key: Column) -> DataFrame:
    """Add ``SLICE_COLUMN`` from the leading bits of a random 64-bit key, which are already uniformly distributed."""
    return df.withColumn(SLICE_COLUMN, F.shiftright(random_key, 64 - _slice_bits(df)))


def slice_by_value(
    df: DataFrame, value_col: str, max_rows: int | None = None
) -> DataFrame:
    """Add ``SLICE_COLUMN`` by range-partitioning a numeric column that has no missing values.

    Boundaries come from a sample of bounded size and affect only load balancing, never the result. Pass an upper
    bound on the row count as ``max_rows`` to skip the counting scan.
    """
    max_rows = df.count() if max_rows is None else max_rows
    fraction = min(1.0, (SAMPLES_PER_SLICE << _slice_bits(df)) / max(max_rows, 1))
    sample = (
        df.select(column(value_col).cast("double"))
        .sample(fraction, seed=0)
        .toArrow()
        .column(0)
        .to_pylist()
    )
    return slice_by_boundaries(df, value_col, sorted(sample)[::SAMPLES_PER_SLICE])


def slice_by_boundaries(
    df: DataFrame, value_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``SLICE_COLUMN``, starting a new slice at each of ``boundaries``."""
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    # Adding zero normalizes -0.0 to 0.0; Bucketizer's binary search would otherwise treat them as distinct.
    numeric_df = df.withColumn("_number", column(value_col).cast("double") + 0.0)
    sliced = Bucketizer(
        splits=splits, inputCol="_number", outputCol="_bucket"
    ).transform(numeric_df)
    return sliced.withColumn(
        SLICE_COLUMN, F.coalesce(F.col("_bucket").cast("int"), F.lit(0))
    ).drop("_number", "_bucket")


def _slice_key(within: Sequence[str]) -> Column:
    """Build a null-safe struct join key from the group columns and the slice."""
    return F.struct(*quote_all(within), SLICE_COLUMN).alias("_key")


def _slice_totals(
    sliced: DataFrame, measures: Sequence[str], within: Sequence[str], descending: bool
) -> DataFrame:
    """Compute, per group and slice, the sums over that slice, the preceding slices and the whole group.

    The window has one row per slice, so about 2 ** ``MAX_SLICE_BITS`` at most, even if the group is the whole table.
    """
    window = Window.partitionBy(*quote_all(within)).orderBy(
        F.desc(SLICE_COLUMN) if descending else F.asc(SLICE_COLUMN)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = sliced.groupBy(*quote_all(within), SLICE_COLUMN).agg(
        *(F.sum(name).alias(f"_own_{name}") for name in measures)
    )
    return sums.select(
        *quote_all(within),
        _slice_key(within),
        *(f"_own_{name}" for name in measures),
        *(
            F.zeroifnull(F.sum(f"_own_{name}").over(preceding_window)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(
            F.sum(f"_own_{name}").over(full_window).alias(f"total_{name}")
            for name in measures
        ),
    )


def running_totals(
    sliced: DataFrame,
    order_by: str,
    measures: Sequence[str],
    within: Sequence[str] = (),
    *,
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<measure>``, the inclusive cumulative sum, and ``total_<measure>``, the group total.

    ``sliced`` must have a ``SLICE_COLUMN`` derived from ``order_by``, and ``order_by`` must be unique in each group.
    """
    slice_window = Window.partitionBy("_key").orderBy(
        column(order_by).desc() if descending else column(order_by)
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = _slice_totals(sliced, measures, within, descending).drop(*within)
    joined = sliced.select("*", _slice_key(within)).join(totals, "_key")
    running = {
        f"running_{name}": F.col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    temp_cols = (
        f"_{prefix}_{name}" for prefix in ("own", "before") for name in measures
    )
    return joined.withColumns(running).drop("_key", SLICE_COLUMN, *temp_cols)


def values_at_ranks(
    sliced: DataFrame,
    value_col: str,
    ranks_fn: Callable[[Column], Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Select the values at exact ranks in each group's ascending order.

    ``ranks_fn`` maps a group's row count to an array of 0-based ranks, and may also reference the group columns.
    Only the few slices containing those ranks are shuffled. Returns the group columns, ``total_rows``, ``request``
    (the index in that array) and ``value``.
    """
    totals = _slice_totals(
        sliced.withColumn("rows", F.lit(1)), ["rows"], within, descending=False
    )
    rank_offsets = (
        totals.select(
            "*", F.posexplode(ranks_fn(F.col("total_rows"))).alias("request", "_rank")
        )
        .withColumn("_place", F.col("_rank") - F.col("_before_rows"))
        .filter("_place >= 0 AND _place < _own_rows")
        .select("_key", "total_rows", "request", "_place")
    )
    collected = rank_offsets.limit(MAX_REQUESTED_RANKS + 1).toArrow()
    if collected.num_rows > MAX_REQUESTED_RANKS:
        raise ValueError(
            f"more than {MAX_REQUESTED_RANKS} ranks are wanted; use running_totals for so many groups"
        )
    requests = F.broadcast(
        sliced.sparkSession.createDataFrame(collected, rank_offsets.schema)
    )

    candidates = sliced.select(
        _slice_key(within), column(value_col).alias("value")
    ).join(requests, "_key", "left_semi")
    value_counts = candidates.groupBy("_key", "value").count()
    ranked = value_counts.withColumn(
        "_through", F.sum("count").over(Window.partitionBy("_key").orderBy("value"))
    )
    matches = ranked.join(requests, "_key").filter(
        "_place >= _through - count AND _place < _through"
    )
    return matches.select(
        *(f"_key.{name}" for name in quote_all(within)),
        "total_rows",
        "request",
        "value",
    )


def number_rows(df: DataFrame, output_col: str, run: Column | None = None) -> DataFrame:
    """Add consecutive 0-based row numbers in the current row order, for example after ``orderBy``.

    ``run`` identifies and orders blocks of consecutive rows; it defaults to the partition id. The rows are
    materialized once, so a task retry cannot renumber them, and only one row per run is ever sorted.
    """
    run = F.spark_partition_id() if run is None else run
    materialized = materialize(
        df.withColumns({"_run": run, "_sequence": F.monotonically_increasing_id()})
    )
    run_stats = materialized.groupBy("_run").agg(
        F.count("*").alias("rows"), F.min("_sequence").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_run")) - F.col("rows")
    # Materialize the offsets so Spark knows their size and can broadcast them instead of shuffling the rows.
    offsets = materialize(
        run_stats.select("_run", (preceding_rows - F.col("first")).alias("_shift"))
    )
    numbered = materialized.join(offsets, "_run").withColumn(
        output_col, F.col("_sequence") + F.col("_shift")
    )
    return numbered.selectExpr(*quote_all([output_col, *df.columns]))


def top_k_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``rank_col``. ``order_by`` must break all ties.

    No task processes a whole group: for a small ``k`` Spark applies the limit to each partition before the shuffle,
    and for a larger one the limit is first applied to salted subgroups.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(column(rank_col) <= k)

    if k > MAP_SIDE_TOP_K_LIMIT:
        salt = F.pmod(
            F.xxhash64(*quote_all(df.columns)),
            F.lit(get_shuffle_partitions(df.sparkSession)),
        )
        df = take_top_k(df, *quote_all(within), salt)
    return take_top_k(df, *quote_all(within))
