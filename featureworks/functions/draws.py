"""Deterministic, hash-based pseudorandom numbers.

Each value is a hash of the row's key rather than its position. Results are therefore independent of partitioning,
and a task retried after executor loss produces the same values as its first attempt.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureworks.functions.columns import all_present, quote_all, sql_number, sql_text

DOUBLE_PRECISION_BITS = 53


def draw(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a pseudorandom 64-bit integer per key. Different salts give independent values for the same seed."""
    return F.expr(
        f"xxhash64({sql_text(salt)}, {sql_number(seed)}, {', '.join(quote_all(keys))})"
    )


def uniform_by_key(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) per key, preserving the sort order of :func:`draw`."""
    return (
        F.shiftright(draw(keys, seed, salt), 64 - DOUBLE_PRECISION_BITS)
        / 2.0**DOUBLE_PRECISION_BITS
        + 0.5
    )


def split_label(keys: Sequence[str], test_fraction: float, seed: int) -> Column:
    """Assign about ``test_fraction`` of the keys to 'test' and the rest to 'train', without a shuffle."""
    return F.when(
        uniform_by_key(keys, seed, "split") < test_fraction, "test"
    ).otherwise("train")


def labelled_split(
    label: str, keys: Sequence[str], test_fraction: float, seed: int
) -> Column:
    """Split labelled rows with :func:`split_label` and assign unlabelled rows to 'new'."""
    return F.when(all_present(label), split_label(keys, test_fraction, seed)).otherwise(
        "new"
    )
