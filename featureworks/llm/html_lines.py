"""Extract visible HTML text as one line per block, and use the markup to classify it as main text or boilerplate."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = set(
    "title script style noscript template svg iframe object canvas select textarea button".split()
)
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p li dt dd pre blockquote td th caption figcaption".split()
)
LAYOUT_TAGS = set(
    "html body main article section div ul ol dl table tr figure address details summary center hr".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | PROSE_TAGS | LAYOUT_TAGS

# Keywords in a class, id or ARIA role that indicate boilerplate.
BOILERPLATE_NAMES = set("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead banner footer contentinfo
    sidebar complementary widget related share social cookie cookies consent notice alert popup modal newsletter
    subscribe ad ads advert adverts advertisement sponsor sponsored promo comment comments reply replies search
    """.split())

# Main-text region markers, from least to most specific.
UNMARKED, MAIN, ARTICLE = range(3)
MIN_MARKED_SHARE = 0.25


class Line(NamedTuple):
    """A block of text. ``is_main`` is its markup-based classification, or None if the markup is inconclusive."""

    text: str
    is_main: bool | None


class _Context(NamedTuple):
    """Markup context. ``furniture`` is the boilerplate ancestor in the region; ``wrapped`` flags one outside it."""

    tag: str = ""
    block: str = ""
    region: int = UNMARKED
    furniture: str = ""
    wrapped: bool = False
    invisible: bool = False
    link: bool = False


def extract_lines(html: str | None) -> list[Line]:
    """Return the lines of a page, with character references decoded and whitespace collapsed to single spaces.

    Menus and similar elements are classified as boilerplate, as are link-only lines outside the article. If the page
    marks its article, everything outside it is boilerplate, and its paragraphs, headings, lists and tables are main text.
    """
    blocks = _BlockParser().read(html or "")
    if all(_is_boilerplate(context) for _, context in blocks):
        # Some sites wrap the whole page in a form, or in an element that is named after its sidebar.
        blocks = [(text, context._replace(wrapped=False)) for text, context in blocks]
    region = _find_main_region(
        [(text, context) for text, context in blocks if not _is_boilerplate(context)]
    )

    def is_main(context: _Context) -> bool | None:
        if (
            _is_boilerplate(context)
            or context.region < region
            or (context.link and region == UNMARKED)
        ):
            return False
        return (
            True
            if region != UNMARKED and context.block in PROSE_TAGS and not context.link
            else None
        )

    return [Line(text, is_main(context)) for text, context in blocks]


def _is_boilerplate(context: _Context) -> bool:
    is_headline = (
        context.furniture == "header"
        and context.block == "h1"
        and context.region != UNMARKED
    )
    return context.wrapped or (bool(context.furniture) and not is_headline)


def _find_main_region(blocks: list[tuple[str, _Context]]) -> int:
    """Return the most specific region with an ``h1`` or over ``MIN_MARKED_SHARE`` of the text, to exclude teasers."""
    total_chars = sum(len(text) for text, _ in blocks)
    for region in (ARTICLE, MAIN):
        in_region = [
            (len(text), context.block)
            for text, context in blocks
            if context.region >= region
        ]
        if (
            any(tag == "h1" for _, tag in in_region)
            or sum(size for size, _ in in_region) > MIN_MARKED_SHARE * total_chars
        ):
            return region
    return UNMARKED


class _BlockParser(HTMLParser):
    """Collects text between block boundaries. An end tag also closes any unclosed descendants of its element."""

    def __init__(self):
        super().__init__()
        self._blocks: list[tuple[str, _Context]] = []
        self._open = [_Context()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._only_links = True

    def read(self, html: str) -> list[tuple[str, _Context]]:
        """Parse a complete page and return the text and context of each block."""
        # Character references with thousands of digits exceed Python's integer conversion limit and are invalid anyway.
        self.feed(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", html))
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            current_block = self._open[-1].block
            if current_block == "p" or (
                current_block == tag and tag in ("li", "dt", "dd", "td", "th")
            ):
                self.handle_endtag(current_block)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(_child_context(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if not context.invisible:
            self._pieces.append(data)
            self._only_links &= context.link or not any(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            context = self._open[-1]
            self._blocks.append(
                (
                    text,
                    context._replace(
                        link=self._only_links and any(map(str.isalnum, text))
                    ),
                )
            )
        self._pieces, self._only_links = [], True


def _child_context(
    parent: _Context, tag: str, attributes: dict[str, str | None]
) -> _Context:
    """Derive an element's context from its tag, its attributes and the ``parent`` context."""
    labels = (
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        .lower()
        .split()
    )
    tokens = {
        word
        for label in labels
        if not re.match("(has|with|no)[-_]", label)
        for word in re.split("[^a-z]", label)
    }
    region = (
        ARTICLE
        if tag == "article"
        else MAIN if "main" in (tag, attributes.get("role")) else UNMARKED
    )
    # Labels on headings and on inline elements within prose describe topic or styling, not the element's purpose.
    is_content = (
        region
        or tag in ("html", "body", *HEADING_TAGS)
        or (tag not in BLOCK_TAGS and parent.block in PROSE_TAGS)
    )
    boilerplate_name = "" if is_content else min(tokens & BOILERPLATE_NAMES, default="")
    is_hidden = "hidden" in attributes or re.search(
        r"display\s*:\s*none", attributes.get("style") or ""
    )
    is_secondary_article = region == ARTICLE and (
        bool(parent.furniture) or "comment" in tokens
    )
    return _Context(
        tag=tag,
        block=tag if tag in BLOCK_TAGS else parent.block,
        region=max(parent.region, region),
        furniture=(
            ""
            if region
            else parent.furniture
            or (tag if tag in BOILERPLATE_TAGS else boilerplate_name)
        ),
        wrapped=region != MAIN and (parent.wrapped or is_secondary_article),
        invisible=parent.invisible
        or tag in INVISIBLE_TAGS
        or bool(is_hidden)
        or bool(boilerplate_name and tag not in BLOCK_TAGS),
        link=parent.link or (tag == "a" and "href" in attributes),
    )
