"""Parse an HTML page into text blocks and compute features from each block and its neighbours."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tag categories. Any non-inline element ends the current block.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINER_TAGS = {"div", "main", "td"}
_CLOSED_BY_SIBLING = {"li", "dt", "dd", "td", "th", "tr"}

# Tags, ARIA roles and class/id keywords that identify page regions.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_ARTICLE_NAMES = {"article", "content", "entry", "main", "post", "story"}
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer discussion foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class names with these words describe an element's contents or topic rather than its role.
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WHITE_SPACE = re.compile(r"[\t-\r ]{2,}|[\t-\r]")

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_paragraph",
    "in_chrome",
    "in_article",
    "beside_article",
)


class BlockAttributes(NamedTuple):
    """Block attributes from which all classifier features are derived."""

    words: int
    link_words: int
    # heading, paragraph or other
    kind: str
    # Inferred from the enclosing markup: article, chrome (boilerplate such as menus and ads) or unmarked
    region: str


class Block(NamedTuple):
    text: str
    shape: BlockAttributes


def extract_text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, in page order. Parsing of malformed HTML is best-effort."""
    parser = _TextBlockParser()
    # The standard library parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return (
        parser.blocks
        if parser.has_article
        else _mark_likely_article(parser.blocks, parser.around_title)
    )


def compute_block_features(
    block_attrs: Sequence[BlockAttributes],
) -> list[tuple[float, ...]]:
    """Compute :data:`FEATURES` for a page's blocks. Both ends are padded with an empty block of link density 1."""
    stats = [
        (0, 1.0),
        *(
            (attrs.words, attrs.link_words / max(attrs.words, 1))
            for attrs in block_attrs
        ),
        (0, 1.0),
    ]
    has_article = any(attrs.region == "article" for attrs in block_attrs)
    return [
        (
            *current_stats,
            *prev_stats,
            *next_stats,
            kind == "heading",
            kind == "paragraph",
        )
        + (region == "chrome", region == "article", has_article and region != "article")
        for (_, _, kind, region), prev_stats, current_stats, next_stats in zip(
            block_attrs, stats, stats[1:], stats[2:]
        )
    ]


def _mark_likely_article(
    blocks: list[Block], containers: Sequence[range]
) -> list[Block]:
    """Find the first of ``containers`` with most of the page's body text and mark it as the article."""
    body_word_counts = [
        (attrs.words - attrs.link_words)
        * (attrs.region != "chrome" and attrs.kind != "heading")
        for _, attrs in blocks
    ]
    prefix_sums = [0, *accumulate(body_word_counts)]
    article_span = next(
        (
            span
            for span in containers
            if 2 * (prefix_sums[span.stop] - prefix_sums[span.start]) > prefix_sums[-1]
        ),
        None,
    )
    if article_span is None or len(article_span) == len(blocks):
        return blocks
    regions = [
        "article" if block_no in article_span else "unmarked"
        for block_no in range(len(blocks))
    ]
    return [
        Block(
            text,
            (
                attributes
                if attributes.region == "chrome"
                else attributes._replace(region=region)
            ),
        )
        for (text, attributes), region in zip(blocks, regions)
    ]


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    kind: str = "other"
    region: str = "unmarked"
    is_link: bool = False
    is_unseen: bool = False
    # Stack depth of the innermost non-inline element.
    block_depth: int = 0
    first_block: int = 0


class _TextBlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.has_article = False
        # Block ranges of the containers enclosing the page's main heading, innermost first.
        self.around_title: list[range] = []
        self._title_no: int | None = None
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_words = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self._end_block()
            enclosing_tag = self._open[self._open[-1].block_depth].tag
            if (
                enclosing_tag == "p"
                or enclosing_tag == tag
                and tag in _CLOSED_BY_SIBLING
            ):
                self.handle_endtag(enclosing_tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._entered(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag] and self._leave() != tag:
            pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._parts.append(data)
            self._link_words += len(data.split()) if element.is_link else 0

    def close(self) -> None:
        super().close()
        while self._open:
            self._leave()

    def _leave(self) -> str:
        """Close the innermost element and return its tag."""
        if self._open[-1].tag not in _INLINE_TAGS:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if (
            block_range := range(element.first_block, len(self.blocks))
        ) and element.region != "chrome":
            self.has_article |= element.tag == "article"
            if element.tag == "h1" and self._title_no is None:
                self._title_no = block_range.start
            elif (
                element.tag in _CONTAINER_TAGS
                and self._title_no is not None
                and self._title_no in block_range
            ):
                self.around_title.append(block_range)
        return element.tag

    def _entered(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        region = _classify_region(tag, attributes, parent.region)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        # Inline boilerplate, such as an ad within a sentence, cannot form its own block, so drop it here.
        is_inline_boilerplate = (
            tag in _INLINE_TAGS and region == "chrome" and parent.region != "chrome"
        )
        is_excluded = (
            parent.is_unseen
            or tag in _INVISIBLE_TAGS
            or is_hidden
            or is_inline_boilerplate
        )
        is_link = parent.is_link or tag == "a" and "href" in attributes
        if tag in _INLINE_TAGS:
            return parent._replace(tag=tag, is_link=is_link, is_unseen=is_excluded)
        kind = (
            "heading"
            if tag in _HEADING_TAGS
            else "paragraph" if tag == "p" else "other"
        )
        return _Element(
            tag, kind, region, is_link, is_excluded, len(self._open), len(self.blocks)
        )

    def _end_block(self) -> None:
        if self._open[-1].is_unseen:
            return
        text = _WHITE_SPACE.sub(" ", "".join(self._parts)).strip()
        if text:
            word_count = text.count(" ") + 1
            element = self._open[-1]
            region = "chrome" if element.region == "form" else element.region
            self.blocks.append(
                Block(
                    text,
                    BlockAttributes(
                        word_count,
                        min(self._link_words, word_count),
                        element.kind,
                        region,
                    ),
                )
            )
        self._parts, self._link_words = [], 0


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: str
) -> str:
    """Classify an element's region. Forms count as boilerplate but get their own region, as some wrap the article."""
    role = attributes.get("role")
    if "main" in (tag, role):
        return "article"
    if parent_region == "chrome" or tag in ("html", "body"):
        return parent_region
    keywords = set()
    # Ignore heading ids, which are generated from the heading text.
    for (
        name
    ) in f"{attributes.get('class') or ''} {tag not in _HEADING_TAGS and attributes.get('id') or ''}".split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        keywords |= set() if words & _QUALIFIERS else words
    # A header inside an article contains its title, so it is not boilerplate.
    is_page_header = parent_region != "article" and (
        tag == "header" or "header" in keywords
    )
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_NAMES
        or is_page_header
    ):
        return "chrome"
    if tag == "form":
        return "form"
    return (
        "article"
        if "article" in (tag, role) or keywords & _ARTICLE_NAMES
        else parent_region
    )
