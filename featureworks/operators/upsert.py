"""Upserts into warehouse tables that rewrite only the affected partitions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column, quote, quote_all
from featureworks.operators.lookups import MAX_BROADCAST_KEYS
from featureworks.sources.layout import Layout
from featureworks.sources.scratch import materialize
from featureworks.sources.warehouse import Warehouse

# Up to this row count, a full shuffle is cheaper than the extra passes needed to avoid it.
FEW_ROWS = 250_000


def get_partition_values(df: DataFrame, partition_col: str) -> set:
    """Return the distinct partition values in ``df``. With one per table directory, they are safe to collect."""
    return {value for (value,) in df.select(quote(partition_col)).distinct().collect()}


def partition_filter(partition_col: str, values: Collection) -> Column:
    """Build a partition-pruning predicate for ``values``, which may include None for the null partition."""
    in_values = column(partition_col).isin(
        [value for value in values if value is not None]
    )
    return in_values | column(partition_col).isNull() if None in values else in_values


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``. Intended for stored data, since the input is scanned more than once.

    For large inputs with few duplicates, only the keys and the duplicated rows are shuffled.
    """
    if rows.count() <= FEW_ROWS:
        return rows.dropDuplicates([key])
    key_counts_df = rows.groupBy(column(key).alias("_repeated")).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter("count > 1").select("_repeated")
    )
    if duplicate_keys_df.count() > MAX_BROADCAST_KEYS:
        return rows.dropDuplicates([key])
    join_condition = column(key).eqNullSafe(F.col("_repeated"))
    unique_df, duplicates_df = (
        rows.join(F.broadcast(duplicate_keys_df), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates([key]))


def upsert(
    warehouse: Warehouse, table: str, source_df: DataFrame, key: str, partition_col: str
) -> DataFrame:
    """Upsert ``source_df`` into a table by ``key``, replacing matching rows. Duplicates on either side count once.

    Returns the ``key`` and ``outcome`` of each source row: 'inserted', 'updated' or 'unchanged'. The upsert is
    idempotent, including when it is retried after a partial failure.
    """
    if not warehouse.exists(table):
        layout = Layout.suiting(source_df, partition_col, [key])
        created_df = warehouse.replace(
            table, deduplicate_by_key(source_df, key), partition_col, layout
        )
        return created_df.selectExpr(quote(key), "'inserted' AS outcome")

    updates_df = materialize(deduplicate_by_key(source_df, key), "zstd")
    keys_df = updates_df.select(quote(key))
    target_df = warehouse.read(table)
    source_partitions = get_partition_values(updates_df, partition_col)
    delete_only_partitions = (
        get_partition_values(target_df.join(keys_df, key, "left_semi"), partition_col)
        - source_partitions
    )
    affected_df = target_df.filter(
        partition_filter(partition_col, source_partitions | delete_only_partitions)
    )
    outcomes_df = materialize(
        _classify_changes(affected_df.dropDuplicates([key]), updates_df, key)
    )

    unmatched_df = affected_df.join(keys_df, key, "left_anti")
    if delete_only_partitions and not delete_only_partitions <= get_partition_values(
        unmatched_df, partition_col
    ):
        # A partition overwrite cannot clear a partition that becomes empty, so rewrite the whole table.
        warehouse.replace(
            table,
            target_df.join(keys_df, key, "left_anti").unionByName(updates_df),
            partition_col,
        )
    else:
        layout = Layout.suiting(
            affected_df.unionByName(updates_df), partition_col, [key]
        )
        warehouse.replace_partitions(
            table, unmatched_df.unionByName(updates_df), layout=layout
        )
    return outcomes_df


def _classify_changes(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    row_struct = F.struct(*quote_all(source_df.columns))
    new_df = source_df.select(quote(key), row_struct.alias("new"))
    old_df = target_df.select(quote(key), row_struct.alias("old"))
    outcome_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS outcome"
    return new_df.join(old_df, key, "left").selectExpr(quote(key), outcome_expr)
