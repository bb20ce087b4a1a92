"""Skew-aware joins between a large DataFrame and lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column, quote_all
from featureworks.operators.skew import HotKeys, find_hot_keys

JoinKey = str | tuple[str, ...]

MAX_BROADCAST_KEYS = 1_000_000


def join_lookups(
    df: DataFrame,
    lookups: Mapping[JoinKey, DataFrame],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left- or inner-join ``df`` to each table in ``lookups``, a mapping from join key to lookup table.

    Lookups within the session's broadcast threshold need no shuffle. For the rest, a single scan detects hot keys,
    including null. Those keys are salted with a hash of ``spread_by``, and only their lookup rows are replicated.
    Adaptive query execution handles any remaining skew. If ``df`` is expensive to compute, pass ``keys_like``, a
    cheaper DataFrame with a similar key distribution, to scan instead.
    """
    shuffle_keys = [
        key for key, lookup_df in lookups.items() if not _is_broadcastable(lookup_df)
    ]
    hot_keys = dict(
        zip(
            shuffle_keys,
            find_hot_keys(
                df if keys_like is None else keys_like, *map(_key_columns, shuffle_keys)
            ),
        )
    )
    joined_df = df
    for key, lookup_df in lookups.items():
        join_columns = _key_columns(key)
        if key not in hot_keys:
            joined_df = joined_df.join(lookup_df, join_columns, how)
            continue
        # Join key types must match so that equal keys hash identically on both sides.
        lookup_df = lookup_df.withColumns(
            {name: column(name).cast(df.schema[name].dataType) for name in join_columns}
        )
        if hot_keys[key]:
            joined_df = _salted_join(
                joined_df, lookup_df, hot_keys[key], spread_by, how
            )
        else:
            joined_df = adaptive_skew_join(joined_df, lookup_df, join_columns, how)
    return joined_df


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    left = df.withColumn("_salt", hot_keys.salt(spread_by))
    right = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot_keys.salt_count() - 1))
    )
    return left.join(right, [*hot_keys.names, "_salt"], how).drop("_salt")


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions can be split by adaptive query execution.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not the case for a lookup just
    grouped by the same keys. Adding the key hash to the join keys forces a separate shuffle and makes the sort cheap.
    """
    key_hash = F.hash(*quote_all(keys))
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``MAX_BROADCAST_KEYS``; larger tables are shuffled.

    Expects a materialized table of fixed-width keys.
    """
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df
