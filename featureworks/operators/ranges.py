"""Range joins for 32-bit integers, such as IPv4 addresses.

A join on ``BETWEEN`` alone compares every key with every range. Instead, each range is indexed by the cells it
overlaps in a grid sized for its width, and each key probes one cell per grid. This turns the match into an
equi-join in which a range is replicated at most 17 times, even if it spans the whole address space.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import all_present, column, quote, quote_all
from featureworks.sources.scratch import materialize

MAX_UINT32 = 2**32 - 1
CELL_BITS = (4, 12, 20, 28)
CELLS_PER_RANGE = 16


def _index_ranges_by_cell(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each range into one row per overlapping cell, clipped to that cell as ``_low`` and ``_high``."""
    when_clauses = " ".join(
        f"WHEN _end - _start < {CELLS_PER_RANGE << bits} THEN {bits}"
        for bits in CELL_BITS
    )
    clipped = ranges.filter(all_present(start_col, end_col)).selectExpr(
        "*",
        f"greatest(bigint({quote(start_col)}), 0L) AS _start",
        f"least(bigint({quote(end_col)}), {MAX_UINT32}L) AS _end",
        f"CASE {when_clauses} END AS _bits",
    )
    cells = clipped.filter("_start <= _end").selectExpr(
        "*",
        "explode(sequence(shiftright(_start, _bits), shiftright(_end, _bits))) AS _cell",
    )
    return cells.selectExpr(
        *quote_all(ranges.columns),
        "_bits",
        "_cell",
        "greatest(_start, shiftleft(_cell, _bits)) AS _low",
        "least(_end, shiftleft(_cell + 1, _bits) - 1) AS _high",
    )


def _probe_range_index(
    df: DataFrame, key_col: str, range_index: DataFrame
) -> DataFrame:
    """Join each key to the index entries containing it. Keys are deduplicated first, so each is looked up once."""
    keys = df.select(quote(key_col)).filter(all_present(key_col)).distinct()
    probes = keys.selectExpr("*", f"explode(array{CELL_BITS}) AS _bits")
    probes = probes.selectExpr(
        "*", f"shiftright(bigint({quote(key_col)}), _bits) AS _cell"
    )
    matches = probes.join(range_index, ["_bits", "_cell"]).filter(
        f"{quote(key_col)} BETWEEN _low AND _high"
    )
    return matches.drop("_bits", "_cell", "_low", "_high")


def find_matching_ranges(
    df: DataFrame, key_col: str, ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each distinct ``key_col`` value to every row of ``ranges`` that contains it. Both bounds are inclusive."""
    return _probe_range_index(
        df, key_col, _index_ranges_by_cell(ranges, start_col, end_col)
    )


@dataclass(frozen=True)
class NarrowestRanges:
    """An index for looking up the narrowest range that contains a key."""

    cells: DataFrame

    @classmethod
    def build(
        cls,
        ranges: DataFrame,
        start_col: str,
        end_col: str,
        values: Sequence[str],
        ties: Sequence[Column | str],
    ) -> "NarrowestRanges":
        """Index the ranges with their ``values`` columns, breaking ties in width by ascending ``ties``.

        Among ranges covering the same interval of a cell, only the best match is kept, so duplicate and deeply nested
        ranges are pruned before the join.
        """
        candidate = F.struct(
            column(end_col) - column(start_col),
            *ties,
            F.struct(*quote_all(values)).alias("values"),
        )
        range_index = _index_ranges_by_cell(
            ranges.select(quote(start_col), quote(end_col), candidate.alias("_choice")),
            start_col,
            end_col,
        )
        return cls(
            range_index.groupBy("_bits", "_cell", "_low", "_high").agg(
                F.min("_choice").alias("_choice")
            )
        )

    def materialized(self) -> "NarrowestRanges":
        """Return a materialized copy of the index for reuse across lookups."""
        return NarrowestRanges(materialize(self.cells))

    def lookup(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return each distinct key with the values of its narrowest matching range. Unmatched keys are dropped."""
        best = (
            _probe_range_index(df, key_col, self.cells)
            .groupBy(quote(key_col))
            .agg(F.min("_choice").alias("_choice"))
        )
        return best.select(quote(key_col), "_choice.values.*")
