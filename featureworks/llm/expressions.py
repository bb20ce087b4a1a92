"""Column expressions for text and spans that run in near-linear time in the text length.

Offsets are zero-based and measured in code points. Span ends are exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest, wide enough to avoid collisions at any corpus size. Null is treated as empty."""
    return F.unhex(
        F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 2 * DIGEST_BYTES)
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a Java regex."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute a prefix scan of an integer array, starting from 0, so element i aggregates the first i values.

    Appending copies the array, so results are accumulated in blocks of about sqrt(n) elements.
    """

    def scan_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1

        def append_value(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        def append_block(blocks: Column, start: Column) -> Column:
            carry = F.slice(F.element_at(blocks, -1), -1, 1)
            scanned = F.aggregate(
                F.slice(items, start, block_size), carry, append_value
            )
            return F.concat(blocks, F.array(F.slice(scanned, 2, block_size)))

        initial = F.array(F.array(F.lit(0))).cast("array<array<int>>")
        return F.flatten(
            F.aggregate(
                F.sequence(F.lit(1), F.size(items) + 1, block_size),
                initial,
                append_block,
            )
        )

    return let(values, scan_blocks)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the :func:`find_all` matches as ``(start, end, value)``. The pattern must not match an empty string."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        ends = running(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(matches, F.slice(ends, 2, F.size(matches)), build_span)

    return let(F.coalesce(find_all(text, pattern), F.array()), locate_matches)


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(substr)``, where ``substr(start, end)`` extracts a substring of ``text``.

    Slicing uses a fixed-width encoding because ``substring`` scans a string from the beginning on every call.
    """

    def bind_slicer(encoded: Column) -> Column:
        def substr(start: Column, end: Column) -> Column:
            byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32"
            )

        return body(substr)

    return let(F.encode(text, "UTF-32"), bind_slicer)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. ``spans`` must be sorted by start.

    A span that starts inside an earlier one is merged into it and gets no replacement of its own.
    """

    def rebuild(substr: Callable[[Column, Column], Column], max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(substr(max_ends[i], span["start"]), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            substr(F.element_at(max_ends, -1), F.length(text)),
        )

    rebuilt = with_text_slicer(
        text,
        lambda substr: let(
            running(spans["end"], F.greatest),
            lambda max_ends: rebuild(substr, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
