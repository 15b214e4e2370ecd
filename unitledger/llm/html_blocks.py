"""Parse an HTML page into blocks of visible text, each annotated with the role its markup implies."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tags grouped by their effect on text: never rendered as prose, void, inline, or boilerplate around the article.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr output picture q rb rp "
    "rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Keywords that mark an element as boilerplate when its class, id or role ends in one of them.
_BOILERPLATE_CLASSES = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies newsletter notice popup promo related replies reply share social sponsor sponsored "
    "subscribe".split()
)

# These also suggest boilerplate, but are ambiguous: some pages use them on the wrapper around the whole layout.
_LAYOUT_CLASSES = frozenset(
    "banner footer masthead menu nav navbar navigation sidebar widget".split()
)

# Generic suffixes that only describe structure or position, such as "bar" in cookie-bar.
_GENERIC_CLASS_WORDS = frozenset(
    "area bar block body bottom box buttons container content inner item items left links list outer posts right "
    "section slot text top unit wrap wrapper".split()
)
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Elements that define the page layout.
_CONTAINER_TAGS = frozenset("article div form main section td".split())


class Zone(IntEnum):
    """Page region of a block. The value never decreases with nesting, except that ``main`` resets it."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    ARTICLE_HEADER = 3
    FURNITURE = 4
    HIDDEN = 5


class Block(NamedTuple):
    """Text between two block boundaries, with character references decoded and whitespace collapsed.

    ``container`` is a hash of the tags and classes of all enclosing layout elements. The next three fields are DOM
    depths: ``frame`` of the marked-up article or else the nearest layout element, ``suspect`` of the nearest element
    that may be boilerplate or just a wrapper (0 if none), and ``common`` of the lowest common ancestor with the
    previous block.
    """

    text: str
    tag: str
    zone: Zone
    container: int
    frame: int
    suspect: int
    common: int
    mostly_links: bool


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order. Accepts any input; unclosed elements end with the page."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections, which browsers treat as comments.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(4096)
def _extract_class_keywords(labels: str) -> frozenset[str]:
    """Return the last non-generic word of each class name."""
    words = [
        re.findall("[a-z]+", label)
        for label in _LAYOUT_MODIFIER_PATTERN.sub("", labels.lower()).split()
    ]
    return frozenset(
        next((word for word in reversed(label) if word not in _GENERIC_CLASS_WORDS), "")
        for label in words
    )


def _resolve_zone(parent_zone: Zone, tag: str, keywords: frozenset[str]) -> Zone:
    if tag == "main":
        return Zone.MAIN
    if (
        tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_CLASSES
        or (keywords & _LAYOUT_CLASSES and tag not in _CONTAINER_TAGS)
    ):
        return Zone.FURNITURE
    if parent_zone is Zone.ARTICLE_HEADER and tag in _HEADING_TAGS:
        return Zone.ARTICLE
    if tag == "header" or ("header" in keywords and tag not in _HEADING_TAGS):
        return (
            Zone.ARTICLE_HEADER
            if parent_zone in (Zone.ARTICLE, Zone.ARTICLE_HEADER)
            else Zone.FURNITURE
        )
    return max(parent_zone, Zone.ARTICLE) if tag == "article" else parent_zone


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements on a stack of ``(tag, zone, container, frame, suspect)`` tuples."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.stack = [("", Zone.UNMARKED, 0, 0, 0)]
        self.open = Counter()
        self.pieces: list[str] = []
        self.block_start = self.stack[0]
        self.link_chars = self.common = self.shallowest = 0

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.end_block()
            if tag not in _VOID_TAGS and self.stack[-1][1] is not Zone.HIDDEN:
                self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self.stack[-1][0] == tag:
                self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self.stack.append(
                (
                    tag,
                    *self._place_of(tag, {name: value or "" for name, value in attrs}),
                )
            )
            self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.end_block()
        closed_tag = None
        while self.open[tag] and closed_tag != tag:
            closed_tag = self.stack.pop()[0]
            self.open[closed_tag] -= 1
            self.shallowest = min(self.shallowest, len(self.stack) - 1)

    def handle_data(self, data):
        zone = self.stack[-1][1]
        if zone is Zone.HIDDEN:
            return
        if zone is not self.block_start[1]:
            self.end_block()
        if not self.pieces:
            if data.isspace():
                return
            self.block_start, self.common, self.shallowest = (
                self.stack[-1],
                self.shallowest,
                len(self.stack) - 1,
            )
        self.pieces.append(data)
        if self.open["a"]:
            self.link_chars += len(data.strip())

    def end_block(self):
        """Flush the current block if it contains any text."""
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(
                        text,
                        *self.block_start,
                        self.common,
                        2 * self.link_chars > len(text),
                    )
                )
            self.pieces, self.link_chars = [], 0

    def _place_of(
        self, tag: str, attributes: dict[str, str]
    ) -> tuple[Zone, int, int, int]:
        """Return ``(zone, container, frame, suspect)`` for a newly opened element.

        Classes inside code samples are ignored because they are only used for syntax highlighting.
        """
        _, parent_zone, container, frame_depth, suspect_depth = self.stack[-1]
        keywords = frozenset()
        if parent_zone is Zone.HIDDEN or tag in _HIDDEN_TAGS:
            return Zone.HIDDEN, 0, 0, 0
        if attributes:
            if "hidden" in attributes or "display:none" in attributes.get(
                "style", ""
            ).replace(" ", ""):
                return Zone.HIDDEN, 0, 0, 0
            if attributes.get("role") in ("main", "article"):
                tag = attributes["role"]
            elif attributes.get("itemprop") == "articleBody":
                tag = "article"
            if not self.open["pre"] and not self.open["code"]:
                keywords = _extract_class_keywords(
                    " ".join(
                        attributes[name]
                        for name in ("class", "id", "role")
                        if name in attributes
                    )
                )
        zone = _resolve_zone(parent_zone, tag, keywords)
        if zone is Zone.FURNITURE:
            return zone, 0, 0, 0
        if tag in _CONTAINER_TAGS:
            container = xxh3_64_intdigest(
                f"{tag}.{tag != 'article' and attributes.get('class')}".encode(),
                container,
            )
            frame_depth = (
                frame_depth
                if parent_zone in (Zone.ARTICLE, Zone.ARTICLE_HEADER)
                else len(self.stack)
            )
            suspect_depth = (
                len(self.stack)
                if tag == "form" or keywords & _LAYOUT_CLASSES
                else suspect_depth
            )
        return zone, container, frame_depth, 0 if tag == "main" else suspect_depth
