"""Corpus-wide text deduplication by hashing paragraphs, lines or sentences.

Texts are split into units, and each unit is normalised and hashed. A single aggregation finds the first occurrence of
each digest, so even a line that appears in a third of the corpus is reduced to one row per task before the shuffle.
Any text between a document's first occurrences is a duplicate.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column
from featureworks.llm.expressions import (
    WORD,
    find_all,
    let,
    replace_spans,
    running,
    text_digest,
    with_text_slicer,
)
from featureworks.llm.rows import pack_columns, unpack_columns
from featureworks.operators.lookups import adaptive_skew_join

# A unit includes its terminator and trailing whitespace, so concatenating the units reproduces the text.
UNIT_PATTERNS = {
    "paragraph": r"(?s).+?(?:\n\h*+\r?\n\s*+|\z)",
    "line": r"(?s).[^\n]*+\s*+",
    "sentence": r"(?s).[^\n.!?。]*+(?:[.!?](?!\s)[^\n.!?。]*+)*+[.!?。]?\s*+",
}


def deduplicate_text_units(
    documents: DataFrame,
    rank_by: Sequence[str] = ("doc_id",),
    text: str = "text",
    unit: str = "sentence",
    min_words: int = 25,
) -> DataFrame:
    """Deduplicate text units, keeping the first occurrence by ``rank_by`` and then by position in the text.

    Units are compared after normalising case and whitespace. A ``sentence`` also ends at a line break and, unlike a
    ``line`` or ``paragraph``, is still detected in a passage pasted into the middle of other text. Duplicate lines and
    paragraphs are removed regardless of length, as is text made up entirely of duplicates. ``sentence`` mode also
    removes duplicate lines; other duplicate sentences are removed only in runs of at least ``min_words`` words,
    because short phrases naturally recur in otherwise unique lines. Pass 1 to remove every duplicate sentence.

    Adds ``removed_spans`` (``start`` and ``end`` in the original text, and a count of ``words``), the total
    ``n_removed_words``, and the ``deduplicated`` text. Every row is returned. Null text stays null, null ranks sort
    first, ties in rank are broken by a hash of the text, and rows with the same rank and text count as one document.
    """
    text_col = F.col("text")
    ranks = (column(name).alias(f"rank_{i}") for i, name in enumerate(rank_by))
    packed = pack_columns(
        documents,
        text=F.make_valid_utf8(column(text)),
        document=F.struct(*ranks, F.xxhash64(column(text))),
    )
    unit_types = [unit, "line"] if unit == "sentence" else [unit]
    units = [
        F.coalesce(find_all(text_col, UNIT_PATTERNS[unit_type]), F.array())
        for unit_type in unit_types
    ]
    normalised = F.lower(F.array_join(find_all(F.col("unit"), WORD), " "))
    positions = (
        F.collect_list(F.when(F.col("level") == level, F.col("first.place")))
        for level in range(len(unit_types))
    )
    first_occurrences = (
        packed.select("document", F.posexplode(F.array(*units)).alias("level", "units"))
        .select("document", "level", F.posexplode("units").alias("place", "unit"))
        .groupBy("level", text_digest(normalised))
        .agg(F.min(F.struct("document", "place")).alias("first"))
        .groupBy("first.document")
        .agg(F.array(*map(F.sort_array, positions)).alias("originals"))
    )

    def find_duplicate_spans(level: int) -> Column:
        min_span_words = min_words if unit_types[level] == "sentence" else 1

        def should_remove(span: Column) -> Column:
            return (span["words"] > 0) & (
                (span["words"] >= min_span_words) | (F.size(first_positions) == 0)
            )

        first_positions = F.coalesce(F.col("originals")[level], F.array())
        return F.filter(
            let(
                units[level],
                lambda level_units: _spans_between_units(level_units, first_positions),
            ),
            should_remove,
        )

    spans = F.col("removed_spans")
    cleaned = (
        adaptive_skew_join(packed, first_occurrences, ["document"], "left")
        .withColumn(
            "removed_spans",
            let(
                F.concat(*map(find_duplicate_spans, range(len(unit_types)))),
                lambda duplicates: _merge_spans(text_col, duplicates),
            ),
        )
        .withColumn(
            "n_removed_words",
            F.aggregate(
                spans["words"], F.lit(0).cast("long"), lambda total, n: total + n
            ),
        )
        .withColumn(
            "deduplicated", replace_spans(text_col, spans, lambda span: F.lit(""))
        )
    )
    return unpack_columns(cleaned, "removed_spans", "n_removed_words", "deduplicated")


def _spans_between_units(units: Column, positions: Column) -> Column:
    """Return the spans before, between and after the units at the sorted ``positions``, including empty spans."""

    def build_spans(char_offsets: Column, word_offsets: Column) -> Column:
        def build_span(prev_pos: Column, next_pos: Column) -> Column:
            start = char_offsets[prev_pos + 1]
            end = char_offsets[next_pos]
            n_words = word_offsets[next_pos] - word_offsets[prev_pos + 1]
            return F.struct(
                start.alias("start"), end.alias("end"), n_words.alias("words")
            )

        return F.zip_with(
            F.array_prepend(positions, -1),
            F.array_append(positions, F.size(units)),
            build_span,
        )

    lengths = F.transform(units, F.length)
    word_counts = F.transform(units, lambda unit: F.regexp_count(unit, F.lit(WORD)))
    return let(
        running(lengths),
        lambda char_offsets: let(
            running(word_counts),
            lambda word_offsets: build_spans(char_offsets, word_offsets),
        ),
    )


def _merge_spans(text: Column, spans: Column) -> Column:
    """Sort the ``spans`` of ``text`` and merge overlapping or adjacent ones."""

    def merge(
        slice_text: Callable[[Column, Column], Column], starts: Column, ends: Column
    ) -> Column:
        def build_span(start: Column, end: Column) -> Column:
            n_words = F.regexp_count(slice_text(start, end), F.lit(WORD))
            return F.struct(
                start.alias("start"), end.alias("end"), n_words.alias("words")
            )

        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(merged_starts, merged_ends, build_span)

    sorted_bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    merged = with_text_slicer(
        text,
        lambda slice_text: let(
            sorted_bounds, lambda bounds: merge(slice_text, bounds[0], bounds[1])
        ),
    )
    return F.when(F.size(spans) > 0, merged).otherwise(spans)
