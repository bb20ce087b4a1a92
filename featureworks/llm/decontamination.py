"""Detect benchmark contamination in training documents using suffix arrays (based on Lee et al., 2022).

Each task splits its documents into size-bounded shards, builds a suffix array per shard, and binary-searches it for
every suffix of the benchmark. The benchmark is sent to the executors in blocks of a controlled size.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column
from featureworks.llm.expressions import text_digest
from featureworks.llm.rows import pack_columns, unpack_columns, with_text_results
from featureworks.llm.suffix_arrays import ShardIndex
from featureworks.llm.words import ALPHANUMERIC, split_words
from featureworks.operators.lookups import adaptive_skew_join
from featureworks.sources.scratch import materialize

SEARCH_RESULTS_SCHEMA = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against ``benchmark``, a DataFrame with ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match requires at least
    ``min_words`` consecutive words of an item, or all the words of a shorter item. Items with no words never match,
    items that share an id count as one, and a null id is reported as an empty string.

    A benchmark of up to ``block_bytes`` needs one pass over the documents and no shuffle. Each additional block needs
    another pass, whose matches are joined back. Neither ``block_bytes`` nor ``shard_bytes`` affects the results.
    """

    benchmark: DataFrame
    min_words: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 8 << 20

    def find_matches(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add benchmark overlap columns. Rows are matched independently, and null text is treated as empty.

        - ``n_words``, the word count, and ``n_hit``, the number of words covered by at least one match
        - ``matches``, the longest exact matches as ``(start, length, item_id, item_start)``, in zero-based word offsets
        - ``longest_match``, the maximum match length or 0, and ``item_ids``, the matched ids as sorted strings
        """
        matches = F.col("matches")
        metrics = {
            "n_hit": _count_covered_words(matches),
            "longest_match": F.zeroifnull(F.array_max(matches["length"])),
            "item_ids": F.sort_array(F.array_distinct(matches["item_id"])),
        }
        return unpack_columns(
            self._search(documents, text).withColumns(metrics),
            "n_words",
            "matches",
            *metrics
        )

    def remove_contaminated(
        self, documents: DataFrame, text: str = "text"
    ) -> DataFrame:
        """Drop rows that match the benchmark and return the rest unchanged."""
        return unpack_columns(
            self._search(documents, text).filter(F.size("matches") == 0)
        )

    def _search(self, documents: DataFrame, text: str) -> DataFrame:
        items = self.benchmark.selectExpr(
            "coalesce(string(item_id), '') AS item_id", "make_valid_utf8(text) AS text"
        )
        items = items.filter("text IS NOT NULL").distinct()
        n_blocks = math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
            / self.block_bytes
        )
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        packed = pack_columns(documents, text=column(text))
        result = self._search_block(packed, items.filter(block_id == 0))
        if n_blocks > 1:
            texts = packed.select("text", text_digest(F.col("text")).alias("digest"))
            block_results = (
                self._search_block(texts, items.filter(block_id == i))
                for i in range(1, n_blocks)
            )
            exploded = (
                materialize(df.select("digest", F.explode("matches").alias("match")))
                for df in block_results
            )
            extra_matches = (
                reduce(DataFrame.union, exploded)
                .groupBy("digest")
                .agg(F.collect_set("match").alias("more"))
            )
            result = adaptive_skew_join(
                result.withColumn("digest", text_digest(F.col("text"))),
                extra_matches,
                ["digest"],
                "left",
            )
            result = result.withColumn(
                "matches", F.coalesce(F.concat("matches", "more"), "matches")
            )
        return result.withColumn("matches", F.sort_array("matches"))

    def _search_block(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        item_ids, item_texts = (
            values.combine_chunks() for values in items.toArrow().columns
        )
        item_words = split_words(item_texts, ALPHANUMERIC)
        min_words = self.min_words

        def search_shard(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
            words = split_words(texts, ALPHANUMERIC)
            hits = ShardIndex(words).longest_matches(item_words, min_words)
            fields = [
                hits["start"],
                hits["length"],
                item_ids.take(hits["item"]),
                hits["item_start"],
            ]
            matches = pa.StructArray.from_arrays(
                fields, ["start", "length", "item_id", "item_start"]
            )
            offsets = np.searchsorted(hits["text"], np.arange(len(texts) + 1))
            return words.counts, pa.ListArray.from_arrays(offsets, matches)

        return with_text_results(
            documents,
            search_shard,
            SEARCH_RESULTS_SCHEMA,
            "text",
            slice_bytes=self.shard_bytes,
        )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["start"] + match["length"])
        return make_state(
            acc["covered"] + max_end - F.greatest(acc["reach"], match["start"]), max_end
        )

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), merge_match)["covered"]
