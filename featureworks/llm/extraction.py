"""Extract the main text of web pages by diffing each page against those with the nearest URLs on the same host.

Neighbouring pages on a site share a template, so lines that appear in both, in the same order, are boilerplate.
Diffing alone would miss rotating menus and adverts, and would remove a paragraph quoted by two articles, so
unambiguous markup takes precedence over the diff.

Only line hashes are sorted and paired. Hosts are range-partitioned by path, so a large host does not cause task skew.
"""

from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column
from featureworks.llm.alignment import longest_common_subsequence
from featureworks.llm.html_lines import extract_lines
from featureworks.llm.rows import with_text_results
from featureworks.operators.lookups import adaptive_skew_join
from featureworks.operators.ordering import number_rows
from featureworks.sources.scratch import materialize

# Ignore the scheme, user info, "www.", port and fragment, which do not identify the page template.
HOST_AND_PATH_PATTERN = r"(?i)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*([^#]*)"
LINES_SCHEMA = "lines array<string>, is_main array<boolean>"


def extract_main_text(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    *,
    n_neighbours: int = 2,
    trust_markup: bool = True,
) -> DataFrame:
    """Return each page's id, URL, main ``text`` (blocks separated by blank lines) and text length ``n_chars``.

    Each page is compared with the ``n_neighbours`` pages on its host that share the longest path prefix, skipping any
    that contain the whole page. A line is removed only if it aligns in every comparison, so one near-duplicate
    neighbour does not remove content. A page with no URL, or the only page on its host, is classified by markup alone.
    If ``trust_markup`` is false, only the diff is used. Every row is returned and duplicate rows get identical results.
    Null, empty or malformed HTML yields whatever text can be parsed, which may be empty.
    """
    url_or_empty = F.coalesce(column(url), F.lit(""))
    with_url_parts = pages.select(
        column(page_id).alias("id"),
        column(url).alias("url"),
        F.lower(F.regexp_extract(url_or_empty, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url_or_empty, HOST_AND_PATH_PATTERN, 2).alias("path"),
        column(html).alias("html"),
    )
    parsed = with_text_results(with_url_parts, _parse_pages, LINES_SCHEMA, "html").drop(
        "html"
    )
    if not trust_markup:
        parsed = parsed.withColumn(
            "is_main", F.array_repeat(F.lit(None).cast("boolean"), F.size("lines"))
        )
    summary_cols = {
        "content": F.xxhash64("lines"),
        "open": F.exists("is_main", F.isnull),
    }
    parsed = materialize(parsed.withColumns(summary_cols), compression="zstd")

    diffed = adaptive_skew_join(
        parsed.filter("open"),
        _find_shared_lines(parsed, n_neighbours),
        ["host", "content"],
        "left",
    )
    all_pages = diffed.unionByName(parsed.filter("NOT open"), allowMissingColumns=True)
    unshared = F.array_except(
        F.transform("lines", lambda _, i: i), F.coalesce("shared", F.array())
    )
    marked_main = F.array_compact(
        F.transform("is_main", lambda is_main, i: F.when(is_main, i))
    )
    main_indices = F.sort_array(
        F.concat(
            marked_main, F.filter(unshared, lambda i: F.col("is_main")[i].isNull())
        )
    )
    texts = all_pages.withColumn(
        "text",
        F.array_join(F.transform(main_indices, lambda i: F.col("lines")[i]), "\n\n"),
    )
    return texts.select("id", "url", "text", F.length("text").cast("long")).toDF(
        page_id, url, "text", "n_chars"
    )


def _parse_pages(documents: pa.Array) -> tuple[list, list]:
    pages = [extract_lines(html) for html in documents.to_pylist()]
    return [[line.text for line in lines] for lines in pages], [
        [line.is_main for line in lines] for lines in pages
    ]


def _find_shared_lines(parsed: DataFrame, n_neighbours: int) -> DataFrame:
    """For each distinct ``host`` and ``content``, return the indices of the lines ``shared`` with neighbouring pages.

    When sorted by path, a page's nearest neighbours are within ``n_neighbours`` rows before or after it.
    """
    eligible = parsed.filter("host != '' AND size(lines) > 0")
    hashed = eligible.withColumn(
        "hashes", F.transform("lines", lambda line: F.xxhash64(line))
    )
    distinct = hashed.groupBy("host", "content").agg(
        F.min("path").alias("path"), F.first("hashes").alias("hashes")
    )
    neighbourhoods = (
        number_rows(distinct.orderBy("host", "path", "content"), "place")
        .withColumn(
            "step", F.explode(F.sequence(F.lit(-n_neighbours), F.lit(n_neighbours)))
        )
        .groupBy("host", F.col("place") - F.col("step"))
        .agg(
            F.max(F.when(F.col("step") == 0, F.col("content"))).alias("content"),
            F.collect_list(F.struct("step", "path", "hashes")).alias("pages"),
        )
        .filter("content IS NOT NULL")
    )

    @F.arrow_udf("array<int>")
    def diff_pages(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_align_with_neighbours(pages.as_py(), n_neighbours) for pages in batch],
            pa.list_(pa.int32()),
        )

    return materialize(
        neighbourhoods.select("host", "content", diff_pages("pages").alias("shared"))
    )


def _align_with_neighbours(neighbourhood: list[dict], n_neighbours: int) -> list[int]:
    """Return the indices of the lines in the centre page (step 0) that align with every selected neighbour."""
    page = next(candidate for candidate in neighbourhood if candidate["step"] == 0)

    def distance(other: dict) -> tuple[int, ...]:
        return (
            -len(commonprefix([other["path"], page["path"]])),
            abs(other["step"]),
            other["step"],
        )

    alignments = (
        longest_common_subsequence(page["hashes"], other["hashes"])
        for other in sorted(neighbourhood, key=distance)
    )
    partial_matches = list(
        islice(
            (set(shared) for shared in alignments if len(shared) < len(page["hashes"])),
            n_neighbours,
        )
    )
    return sorted(set.intersection(*partial_matches)) if partial_matches else []
