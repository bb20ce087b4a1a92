"""Deterministic sampling, shuffling, splitting and fold assignment with exact sizes.

``keys`` are the columns that uniquely identify a row. For a given seed and input, results do not depend on partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column, quote, quote_all, sql_number
from featureworks.functions.draws import draw, uniform_by_key
from featureworks.operators.ordering import (
    running_totals,
    slice_by_random_key,
    values_at_ranks,
)
from featureworks.session import repartition_by_keys
from featureworks.sources.scratch import materialize

COPIES_PER_CHUNK = 10_000
SAMPLE_MARGIN = 1.5
MAX_TOP_K_SAMPLE = 100_000


def _random_sort_key(keys: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a 128-bit random sort key, wide enough to avoid ties between distinct keys."""
    return F.struct(
        draw(keys, seed, namespace).alias("high"),
        draw(keys, seed, f"{namespace} ties").alias("low"),
    )


def _with_random_slices(rows: DataFrame, order: Column) -> DataFrame:
    return slice_by_random_key(rows.withColumn("_order", order), F.col("_order.high"))


def _group_quota_condition(
    rows: DataFrame, order: Column, group_col: Column, quotas: Mapping[object, int]
) -> Column:
    """Build a predicate matching exactly the first ``quotas[value]`` rows of each group in random order.

    Rows are compared with the sort key at their group's cutoff rank, which avoids shuffling the table.
    """
    quota = F.create_map(*(F.lit(x) for entry in quotas.items() for x in entry))[
        F.col("_group")
    ]
    sliced_df = _with_random_slices(rows.withColumn("_group", group_col), order)
    cutoffs_df = values_at_ranks(
        sliced_df, "_order", lambda _: F.array(quota - 1), ["_group"]
    )
    condition = F.lit(False)
    for group_value, (high, low) in cutoffs_df.select("_group", "value").collect():
        cutoff = F.expr(f"struct({sql_number(high)} AS high, {sql_number(low)} AS low)")
        condition |= group_col.eqNullSafe(group_value) & (order <= cutoff)
    return condition


def _global_quota_condition(rows: DataFrame, order: Column, count: int) -> Column:
    return _group_quota_condition(rows, order, F.lit(0), {0: count})


def exact_split(
    rows: DataFrame, keys: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Randomly assign ``test_fraction`` of the rows, rounded up, to 'test' and the rest to 'train'.

    Adds the assignment as ``split`` and the test set size as ``test_rows``.
    """
    test_size = math.ceil(rows.count() * Fraction(str(test_fraction)))
    is_test = _global_quota_condition(
        rows, _random_sort_key(keys, seed, "exact split"), test_size
    )
    split = F.when(is_test, "test").otherwise("train")
    return rows.withColumns(
        {"split": split, "test_rows": F.lit(test_size).cast("long")}
    )


def undersample(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    seed: int,
    classes: Sequence = (0, 1),
) -> DataFrame:
    """Flag ``class_quota`` random rows per class as ``kept``, where the quota is the size of the minority class."""
    labels_df = materialize(rows.select(*quote_all([*keys, label])))
    quota = min(
        labels_df.agg(
            *(F.count_if(column(label) == value) for value in classes)
        ).first()
    )
    is_sampled = _group_quota_condition(
        labels_df,
        _random_sort_key(keys, seed, "undersample"),
        column(label),
        dict.fromkeys(classes, quota),
    )
    return rows.withColumns(
        {"class_quota": F.lit(quota).cast("long"), "kept": is_sampled}
    )


def sample_rows(
    rows: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``size`` distinct keys (or all, if there are fewer), returning one row per key.

    Selects the keys with the lowest random values. A threshold filter slightly oversamples without a shuffle, and the
    threshold is raised if too few rows remain after deduplication.
    """
    random_value = uniform_by_key(keys, seed, "sample")
    fraction = SAMPLE_MARGIN * (size + 10) / max(rows.count(), 1)
    while True:
        candidates_df = materialize(
            rows.filter(random_value < fraction).dropDuplicates(list(keys))
        )
        candidate_count = candidates_df.count()
        if candidate_count >= size or fraction >= 1:
            break
        fraction *= 4
    if candidate_count <= size:
        return candidates_df
    order = _random_sort_key(keys, seed, "sample")
    if size <= MAX_TOP_K_SAMPLE:
        return (
            candidates_df.withColumn("_order", order)
            .orderBy("_order")
            .limit(size)
            .drop("_order")
        )
    return candidates_df.filter(_global_quota_condition(candidates_df, order, size))


def shuffle_positions(
    rows: DataFrame,
    keys: Sequence[str],
    seed: int,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based position in a uniformly random permutation of its group."""
    sliced_df = _with_random_slices(
        rows, _random_sort_key(keys, seed, "shuffle")
    ).withColumn("_row", F.lit(1))
    ranked_df = running_totals(sliced_df, "_order", ["_row"], within)
    return ranked_df.withColumn(name, F.col("running__row") - 1).selectExpr(
        *quote_all([*rows.columns, name])
    )


def stratified_folds(
    rows: DataFrame, keys: Sequence[str], label: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    ranked_df = shuffle_positions(rows, keys, seed, "fold", within=[label])
    return ranked_df.withColumn("fold", (F.col("fold") % num_folds).cast("int"))


def with_row_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a surrogate key that is independent of partitioning: the row's hash and its index among its duplicates.

    Duplicates are counted before the shuffle and expanded again in chunks, so large groups are spread across tasks.
    """
    quoted_cols = quote_all(rows.columns)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = (
        f"xxhash64({', '.join(f'{c}, isnull({c})' for c in quoted_cols)}) AS _hash"
    )
    counts_df = rows.groupBy(*quoted_cols).agg(F.count("*").alias("_copies"))
    chunks_df = counts_df.selectExpr(
        "*",
        row_hash,
        f"explode(sequence(0L, _copies - 1, {COPIES_PER_CHUNK})) AS _first",
    )
    repartitioned_df = repartition_by_keys(chunks_df, "_hash", "_first")
    index_expr = f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK}, _copies) - 1)) AS _copy"
    return repartitioned_df.selectExpr("*", index_expr).selectExpr(
        *quoted_cols, f"struct(_hash AS hash, _copy AS copy) AS {quote(name)}"
    )
