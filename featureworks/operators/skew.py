"""Hot key detection and salting for skewed data."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import quote_all, sql_number
from featureworks.session import get_shuffle_partitions

MAX_HOT_KEYS = 10_000
TRACKED_PER_HOT_KEY = 50
SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """Values of the key columns ``names``, including null, that would fill at least half a shuffle partition.

    ``loads`` maps each key's hash to its row count as a multiple of the average partition size. The choice of hot keys
    only affects how work is distributed, never the result.
    """

    names: Sequence[str]
    loads: Mapping[int, float]

    def __bool__(self) -> bool:
        return bool(self.loads)

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        return self._among(self.loads) if self else F.lit(False)

    def salt_count(self) -> Column:
        """Return the salt bucket count for a row's key: a power of two proportional to its load, or 1 if not hot."""
        bucket_counts = {
            key: 2 ** math.ceil(math.log2(SALTS_PER_PARTITION * load))
            for key, load in self.loads.items()
        }
        count_expr = F.lit(1)
        for count in sorted(set(bucket_counts.values())):
            count_expr = F.when(
                self._among(key for key, n in bucket_counts.items() if n == count),
                count,
            ).otherwise(count_expr)
        return count_expr

    def salt(self, salt_cols: Sequence[str]) -> Column:
        """Return each row's salt. Exact duplicates are spread by partition ID, which is stable across task retries."""
        return F.pmod(
            F.hash(*quote_all(salt_cols), F.spark_partition_id()), self.salt_count()
        )

    def _among(self, hashes: Iterable[int]) -> Column:
        return F.expr(
            f"{_hash_expr(self.names)} IN ({', '.join(map(sql_number, hashes))})"
        )


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Find the hot keys for each list of key columns in a single pass, using one bounded-size sketch per list."""
    if not keys:
        return []
    num_partitions = get_shuffle_partitions(df.sparkSession)
    top_k = min(2 * num_partitions, MAX_HOT_KEYS)
    sketch_exprs = (
        f"approx_top_k({_hash_expr(key_cols)}, {top_k}, {TRACKED_PER_HOT_KEY * top_k})"
        for key_cols in keys
    )
    total_rows, *top_k_counts = df.selectExpr("count(*)", *sketch_exprs).first()
    return [
        HotKeys(
            key_cols,
            {
                key: num_partitions * count / total_rows
                for key, count in counts
                if top_k * count >= total_rows
            },
        )
        for key_cols, counts in zip(keys, top_k_counts, strict=True)
    ]


def _hash_expr(key_cols: Sequence[str]) -> str:
    return f"xxhash64({', '.join(quote_all(key_cols))})"
