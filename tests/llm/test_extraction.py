"""Tests for main content extraction and boilerplate removal. All sites and their comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm.alignment import longest_common_subsequence
from featureworks.llm.extraction import extract_main_text
from featureworks.llm.html_lines import extract_lines
from featureworks.llm.queries import page_texts
from featureworks.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    collect_sorted_by_id,
    read_table_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages, **options):
    pages_df = create_local_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    rows = collect_sorted_by_id(
        extract_main_text(with_conflicting_columns(pages_df), **options), "page_id"
    )
    assert [row["url"] for row in rows] == [url for url, _ in pages]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return [row["text"] for row in rows]


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_returns_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if item == candidate else max(prev_row[j + 1], row[j])
            )
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert (
        len(indices) == row[-1]
        and indices == sorted(set(indices))
        and all(left[i] in right_iter for i in indices)
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("<p>a &amp;lt; <b>b</b>c\n d<br>e<p>&#x1F600;", ["a &lt; bc d e", "😀"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p hidden>h</p>kept",
            ["kept"],
        ),
        ("<nav><ul><li>menu</nav><p>body<footer>legal", ["body"]),
        (
            '<div class="cookie-notice">ok?</div><p>body</p><section id="comments"><p>first!</section>',
            ["body"],
        ),
        (
            '<div class="has-sidebar"><p>body</p><aside>more</aside></div><a href="/">Home</a> | ',
            ["body"],
        ),
        (
            "intro<article><header><h1>Title</h1>by me</header><p>body<form>reply</form></article>",
            ["Title", "body"],
        ),
        ('<div class="content-sidebar"><article><p>body</article>more</div>', ["body"]),
        (
            '<article><p>body<div id="comments"><article><p>a long reply</article></div></article>',
            ["body"],
        ),
        (
            '<h2 id="related-work">Work</h2><pre>x <span class="comment"># y</span></pre>',
            ["Work", "x # y"],
        ),
        ("<form><main><p>body</p></main><p>other</p></form>", ["body"]),
        ("<![odd]>a < b</span></div>", ["a < b"]),
        (
            '<article><p>body</article><article class="comment-body"><p>a long reply</article>',
            ["body"],
        ),
        (f"a &#{'9' * 5000}; b", ["a \N{REPLACEMENT CHARACTER} b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(14),
)
def test_markup_rules_exclude_boilerplate(markup, expected):
    assert [
        line.text for line in extract_lines(markup) if line.is_main is not False
    ] == expected


def test_removes_per_section_templates_without_semantic_markup(spark):
    stories = [
        (section, f"Story {i} of {section}")
        for section in ("news", "shop")
        for i in range(30)
    ]
    schemes = "https://www.", "HTTP://"
    pages = [
        (
            f"{schemes[page_id % 2]}site.example/{section}/{page_id}",
            wrap_in_divs("Site", section, story, "Bye"),
        )
        for page_id, (section, story) in enumerate(stories)
    ]
    other_site_page = ("https://other.example/news/1", wrap_in_divs("Site", "Alone"))
    assert extract_page_texts(spark, [*pages, other_site_page]) == [
        *(story for _, story in stories),
        "Site\n\nAlone",
    ]


def test_preserves_content_of_duplicate_and_adjacent_near_duplicate_pages(spark):
    articles = [["One"], ["One"], ["One"], ["Two", "More"], ["Two", "Else"], ["Three"]]
    pages = [
        (f"//site.example/{page_id}", wrap_in_divs("Site", *lines))
        for page_id, lines in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == [
        "\n\n".join(lines) for lines in articles
    ]


def test_preserves_repeated_article_paragraphs_only_when_markup_is_trusted(spark):
    template = "<nav>Menu {0}</nav><article><p>Quoted</p><p>Own {0}</p><div>Print this</div></article>"
    pages = [
        (f"https://site.example/{page_id}", template.format(page_id))
        for page_id in range(3)
    ]
    assert extract_page_texts(spark, pages)[0] == "Quoted\n\nOwn 0"
    assert extract_page_texts(spark, pages, trust_markup=False)[0] == "Menu 0\n\nOwn 0"


def test_handles_edge_case_pages(spark):
    long_lines = [f"line {i}" for i in range(20_000)]
    pages = [
        (None, "<p>a"),
        (None, "<p>a<p>b"),
        ("", None),
        ("::\n?", ""),
        ("//x.example", wrap_in_divs(*long_lines)),
    ]
    assert extract_page_texts(spark, [*pages, pages[-1]]) == [
        "a",
        "a\n\nb",
        "",
        "",
        *["\n\n".join(long_lines)] * 2,
    ]


def test_report_matches_article_text(spark, data):
    for row, page in zip(
        collect_sorted_by_id(page_texts(spark, data), "page_id"),
        read_table_rows(data, "pages"),
        strict=True,
    ):
        blocks = re.split(
            "<p>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert row["text"] == "\n\n".join(filter(None, texts))
