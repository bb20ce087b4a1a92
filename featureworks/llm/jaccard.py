"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (based on Rong et al., 2017).

Shingles are globally ordered: rare shingles by hash, followed by common shingles. The ordering is range-partitioned
into fragments, and each document's shingle set is split into the corresponding segments, so no shingle of a document
is shuffled twice. Each fragment counts the overlaps between its segments, and the partial overlaps are summed per pair.

Only rare shingles generate candidate pairs in this pass, a bounded number each. Fragments of common shingles, such as
boilerplate, only complete the overlap count for pairs that can still reach the threshold. Two documents can also match
without sharing a rare shingle, as in a large cluster of near-duplicates. Such documents consist mostly of common
shingles and share one of their least frequent ones, so prefix filtering (Xiao et al., 2008) adds them as candidates.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.columns import column
from featureworks.llm import fragments
from featureworks.llm.components import connected_components
from featureworks.llm.expressions import text_digest
from featureworks.llm.rows import pack_columns, unpack_columns, with_text_results
from featureworks.operators.lookups import (
    broadcast_if_small,
    join_lookups,
    adaptive_skew_join,
)
from featureworks.session import get_shuffle_partitions
from featureworks.sources.scratch import materialize

PAIR_COLUMNS = ["id_a", "size_a", "id_b", "size_b"]
COMMON_FRAGMENT_BITS = 2


@dataclass(frozen=True)
class _Overlaps:
    """Intermediate results of one pass over the fragments. Only ``members`` includes non-representative documents."""

    members: DataFrame
    rare_pairs: DataFrame
    common_segments: DataFrame
    prefixes: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle. Null or blank text has no shingles and never matches. Ids are integers, and rows with a null id are
    ignored. Rows with the same id are treated as one document, using the text with the smallest digest.

    A shingle is rare if it occurs in at most ``rare_limit`` distinct texts. Each fragment holds about
    ``fragment_postings`` shingles, and fragments are distributed over at most ``max_tasks`` tasks. These three settings
    only affect how the work is distributed, not the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    rare_limit: int = 8
    fragment_postings: int = 1_500_000
    max_tasks: int = 50_000
    doc_id: str = "doc_id"
    text: str = "text"

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and a mapping from each document to its representative.

        The first DataFrame has ``id_a < id_b``, their ``overlap`` and ``similarity``. The second has each document's
        id, ``n_shingles`` and ``representative``, the smallest id with the same text. A cluster of n near-duplicates
        can produce n * (n - 1) / 2 pairs, whereas :meth:`components` needs only about n.
        """
        overlaps = self._overlaps(documents)
        candidates = self._across_components(
            overlaps.prefixes.withColumn("component", F.col("id"))
        )
        matches = self._complete(
            overlaps.rare_pairs.union(candidates), overlaps.common_segments
        )
        pairs = matches.selectExpr(
            "id_a",
            "id_b",
            "overlap",
            "overlap / (size_a + size_b - overlap) AS similarity",
        )
        members = overlaps.members.select("id", "size", "representative")
        return pairs, members.toDF(self.doc_id, "n_shingles", "representative")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's id, ``n_shingles`` and ``component_id`` (its connected component's smallest id)."""
        components = self._components(documents).select("id", "size", "component")
        return components.toDF(self.doc_id, "n_shingles", "component_id")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one unmodified row for the smallest document id in each component. Rows with a null id are kept."""
        components = self._components(documents).withColumn(
            "stays", F.col("id") == F.col("component")
        )
        duplicates = materialize(
            components.filter("NOT stays OR n_rows > 1").select("id", "digest", "stays")
        )
        rows = self._rows(documents)
        unique_rows = rows.join(
            broadcast_if_small(duplicates.select("id")), "id", "left_anti"
        )
        tied_rows = rows.join(
            broadcast_if_small(duplicates.filter("stays")),
            ["id", "digest"],
            "left_semi",
        )
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.col("row").cast("string"))
        )
        return unpack_columns(
            unique_rows.select("row").union(
                tied_rows.withColumn("place", rank).filter("place = 1").select("row")
            )
        )

    def _rows(self, documents: DataFrame) -> DataFrame:
        text = column(self.text)
        return pack_columns(
            documents,
            id=column(self.doc_id).cast("long"),
            text=text,
            digest=text_digest(text),
        )

    def _components(self, documents: DataFrame) -> DataFrame:
        """Build components from rare pairs and one hub per prefix shingle, then check only cross-component pairs."""
        overlaps = self._overlaps(documents)
        edges = self._complete(
            overlaps.rare_pairs.union(self._with_hubs(overlaps.prefixes)),
            overlaps.common_segments,
        )
        components = connected_components(edges.select("id_a", "id_b"))
        cross_edges = self._complete(
            self._across_components(_label(overlaps.prefixes, components, "id")),
            overlaps.common_segments,
        )
        if not cross_edges.isEmpty():
            components = connected_components(
                components.union(cross_edges.select("id_a", "id_b"))
            )
        return _label(overlaps.members, components, "representative")

    def _overlaps(self, documents: DataFrame) -> _Overlaps:
        members, texts = self._collapse_copies(
            self._rows(documents).filter("id IS NOT NULL").drop("row")
        )
        n_postings = (
            members.filter("id = representative").agg(F.sum("size")).first()[0] or 0
        )
        results = materialize(self._count_in_fragments(texts, n_postings))
        common_by_doc = results.filter("id_b IS NULL").groupBy(
            F.col("id_a").alias("id"), F.col("size_a").alias("size")
        )
        common = common_by_doc.agg(
            F.array_distinct(F.flatten(F.collect_list("grams"))).alias("grams")
        )
        common = materialize(common.withColumn("n_common", F.size("grams")))
        rare_pairs = results.filter("id_b IS NOT NULL").filter(
            self._suffices(F.least("size_a", "size_b"))
        )
        rare_pairs = rare_pairs.groupBy(*PAIR_COLUMNS).agg(
            F.sum("overlap").alias("overlap")
        )
        for side in "ab":
            rare_pairs = rare_pairs.join(
                _alias_for_side(common.select("id", "n_common"), side),
                f"id_{side}",
                "left",
            )
        max_overlap = F.col("overlap") + F.least(
            F.zeroifnull("n_common_a"), F.zeroifnull("n_common_b")
        )
        candidates = rare_pairs.filter(self._suffices(max_overlap)).select(
            *PAIR_COLUMNS, "overlap"
        )
        return _Overlaps(
            members, candidates, _common_segments(common), self._prefixes(common)
        )

    def _count_in_fragments(self, texts: DataFrame, n_postings: int) -> DataFrame:
        """Count overlaps in one shuffle. Above ``max_tasks`` fragments, each task subdivides and sorts its range."""
        n_fragments = max(
            get_shuffle_partitions(texts.sparkSession),
            math.ceil(n_postings / self.fragment_postings),
        )
        n_tasks = min(n_fragments, self.max_tasks)
        split_fn = partial(
            fragments.deal_segments,
            width=self.shingle_words,
            fragments=n_tasks,
            rare_limit=self.rare_limit,
        )
        segments = texts.mapInArrow(
            split_fn, fragments.SEGMENTS_SCHEMA
        ).repartitionById(n_tasks, "fragment")
        if n_fragments > n_tasks:
            refine_fn = partial(
                fragments.refine_segments,
                fragments=n_tasks * math.ceil(n_fragments / n_tasks),
            )
            segments = segments.mapInArrow(
                refine_fn, fragments.SEGMENTS_SCHEMA
            ).sortWithinPartitions("fragment")
        count_fn = partial(
            fragments.count_overlaps,
            rare_limit=self.rare_limit,
            buffer=2 * self.fragment_postings,
        )
        return segments.mapInArrow(count_fn, fragments.RESULTS_SCHEMA)

    def _collapse_copies(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document with its shingle set ``size`` and ``representative``, and the representatives' texts."""
        width = self.shingle_words

        def count_shingles(texts: pa.Array) -> list[np.ndarray]:
            return [
                np.bincount(
                    fragments.shingle_sets(texts, width)[1], minlength=len(texts)
                )
            ]

        sizes = materialize(
            with_text_results(rows, count_shingles, "size long", "text").drop("text")
        )
        per_id = sizes.groupBy("id").agg(
            F.min(F.struct("digest", "size")).alias("text"),
            F.count("*").alias("n_rows"),
        )
        documents = per_id.select("id", "text.*", "n_rows")
        representatives = (
            documents.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("id").alias("first"))
        )
        joined = join_lookups(
            documents, {"digest": representatives}, spread_by=["id"], keys_like=sizes
        )
        members = materialize(
            joined.withColumn("representative", F.coalesce("first", "id")).drop("first")
        )
        join_keys = ["id", "digest"]
        duplicates = materialize(
            sizes.join(
                members.filter("id = representative"), join_keys, "left_anti"
            ).select(*join_keys)
        )
        return members, rows.join(
            broadcast_if_small(duplicates), join_keys, "left_anti"
        ).select("id", "text")

    def _prefixes(self, common: DataFrame) -> DataFrame:
        """Return each document's prefix: its least frequent common shingles.

        The prefix is long enough that any matching pair with no shared rare shingle must share a prefix shingle.
        ``remaining`` counts the document's shingles from this one onward, an upper bound on the overlap of a pair
        whose first shared shingle is this one.
        """
        mostly_common = common.filter(
            100 * F.col("n_common").cast("long") >= self.min_percent * _as_long("size")
        )
        postings = mostly_common.select(
            "id", "size", "n_common", F.explode("grams").alias("gram")
        )
        with_counts = adaptive_skew_join(
            postings, postings.groupBy("gram").count(), ["gram"]
        )
        rank = F.row_number().over(Window.partitionBy("id").orderBy("count", "gram"))
        ranked = with_counts.withColumn("remaining", F.col("n_common") - rank + 1)
        prefixes = ranked.filter(
            100 * _as_long("remaining") >= self.min_percent * _as_long("size")
        ).filter("count > 1")
        return materialize(prefixes.select("gram", "id", "size", "remaining"))

    def _with_hubs(self, prefixes: DataFrame) -> DataFrame:
        """Pair the documents sharing a prefix shingle with its hub, the one with the lowest ``size / remaining``."""
        sort_key = F.struct(
            (F.col("size") / F.col("remaining")).alias("own"), "size", "id", "remaining"
        )
        hubs = (
            prefixes.groupBy("gram")
            .agg(F.min(sort_key).alias("hub"))
            .select("gram", "hub.*")
        )
        return self._proposals(
            adaptive_skew_join(
                _alias_for_side(prefixes, "a", "gram"),
                _alias_for_side(hubs, "b", "gram"),
                ["gram"],
            )
        )

    def _across_components(self, prefixes: DataFrame) -> DataFrame:
        """Generate all cross-component candidate pairs that could reach the threshold from a shared prefix shingle.

        The smaller set, b, must be able to meet the threshold against a set of its own size. Each document is first
        checked against a component's best-case bounds, and is joined to the component's members only if it passes.
        """
        smaller_side = prefixes.filter(
            self._suffices(F.col("remaining"), "size", "size")
        )
        bounds = smaller_side.groupBy("gram", "component").agg(
            F.min("size").alias("size"), F.max("remaining").alias("remaining")
        )
        probes = (
            adaptive_skew_join(
                _alias_for_side(prefixes, "a", "gram"),
                _alias_for_side(bounds, "b", "gram"),
                ["gram"],
            )
            .filter("component_a != component_b AND size_b <= size_a")
            .filter(self._suffices(F.least("remaining_a", "remaining_b")))
            .drop("size_b", "remaining_b")
        )
        pairs = adaptive_skew_join(
            probes, _alias_for_side(smaller_side, "b", "gram"), ["gram", "component_b"]
        )
        return self._proposals(
            pairs.filter("size_b < size_a OR (size_b = size_a AND id_b < id_a)")
        )

    def _proposals(self, pairs: DataFrame) -> DataFrame:
        candidates = pairs.filter("id_a != id_b").filter(
            self._suffices(F.least("remaining_a", "remaining_b"))
        )
        endpoints = [
            F.struct(
                F.col(f"id_{side}").alias("id"), F.col(f"size_{side}").alias("size")
            )
            for side in "ab"
        ]
        ordered = candidates.select(
            F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
        )
        return ordered.select("a.*", "b.*", F.lit(0)).toDF(*PAIR_COLUMNS, "overlap")

    def _complete(self, candidates: DataFrame, common_segments: DataFrame) -> DataFrame:
        """Sum each candidate pair's rare and common partial overlaps, and keep the pairs that meet the threshold."""
        rare_overlaps = materialize(
            candidates.groupBy(*PAIR_COLUMNS).agg(F.max("overlap").alias("overlap"))
        )
        with_a = adaptive_skew_join(
            rare_overlaps, _alias_for_side(common_segments, "a", "fragment"), ["id_a"]
        )
        with_both = adaptive_skew_join(
            with_a,
            _alias_for_side(common_segments, "b", "fragment"),
            ["id_b", "fragment"],
        )
        common_overlaps = with_both.select(
            *PAIR_COLUMNS, F.size(F.array_intersect("grams_a", "grams_b"))
        )
        totals = (
            rare_overlaps.union(common_overlaps)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("overlap").alias("overlap"))
        )
        return materialize(totals.filter(self._suffices(F.col("overlap"))))

    def _suffices(
        self, overlap: Column, size_a: str = "size_a", size_b: str = "size_b"
    ) -> Column:
        """Return whether ``overlap`` meets the Jaccard threshold for sets of the given sizes."""
        return (100 + self.min_percent) * overlap.cast("long") >= self.min_percent * (
            _as_long(size_a) + _as_long(size_b)
        )


def _as_long(name: str) -> Column:
    return F.col(name).cast("long")


def _alias_for_side(df: DataFrame, side: str, *shared_cols: str) -> DataFrame:
    """Suffix every column except ``shared_cols`` with the given side of the pair."""
    return df.toDF(
        *(name if name in shared_cols else f"{name}_{side}" for name in df.columns)
    )


def _common_segments(common: DataFrame) -> DataFrame:
    """Split each document's common shingles into segments by hash range."""
    fragment = F.explode(F.sequence(F.lit(0), F.lit(2**COMMON_FRAGMENT_BITS - 1)))
    segment = F.filter(
        "grams",
        lambda gram: F.shiftrightunsigned(gram, 64 - COMMON_FRAGMENT_BITS)
        == F.col("fragment"),
    )
    return common.withColumn("fragment", fragment).select(
        "id", "fragment", segment.alias("grams")
    )


def _label(df: DataFrame, components: DataFrame, join_key: str) -> DataFrame:
    """Add the ``component`` of the id in ``join_key``, defaulting to the id itself."""
    joined = adaptive_skew_join(
        df, components.withColumnRenamed("id", join_key), [join_key], "left"
    )
    return joined.withColumn("component", F.coalesce("component", join_key))
