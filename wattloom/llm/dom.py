"""Parse an HTML page into a tree of visible block elements with text nodes as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

TEXT = "#text"
ARTICLE = "article"
COMMENTS = "comments"
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Keywords in tag names, attribute values and headings that identify each page section.
SECTION_KEYWORDS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts anzeige promo promoted publicidad "
    "publicite sponsor sponsored werbung",
    COMMENTS: "comentario comentarios comment commentaire commentaires commentlist comments discussion disqus "
    "feedback kommentar kommentare replies reply respond responses",
    "footer": "colophon contentinfo copyright foot footer legal",
    "form": "form login newsletter search signup subscribe",
    "header": "banner header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "sidebar": "aside complementary popular rail recommended related share side sidebar social teaser trending widget",
    ARTICLE: "article body content entry main post prose story text",
}

# Ambiguous section keywords that could also be the topic of a section within an article.
TOPIC_WORDS = frozenset(
    "advertising consent cookies copyright discussion feedback form legal menu navigation popular rail recommended "
    "related responses search share side social".split()
)

# Block-level elements, void elements, and elements whose content is not body text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes. Any block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_SEMANTIC_ATTRIBUTES = ("class", "role", "itemprop")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits, and no valid code point is that large.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")
_TRUNCATED_TAG = re.compile(r"<[A-Za-z/!?]")
_IDENTIFIER_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")


@dataclass(slots=True)
class Node:
    """An element node, or a text node if ``tag`` is ``TEXT``.

    ``part`` is the page section inferred from the markup. ``claim`` is the source of that hint (``tag``, ``class``
    or ``id``) and whether it matched only a ``topic`` word. The model learns how reliable each kind of hint is.
    """

    tag: str
    parent: int
    depth: int
    part: str = ""
    text: str = ""
    block: int = 0
    link_chars: int = 0
    claim: str = ""


class Page(NamedTuple):
    """A parsed page: its nodes in document order (root first, parents before children) and its title."""

    nodes: list[Node]
    title: str


def parse_page(html: str) -> Page:
    """Parse HTML with browser-like tolerance for malformed markup, decoding character references."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF.sub("&#xFFFD;", html))
    if not _TRUNCATED_TAG.match(builder.rawdata):
        builder.close()
    builder.end_text()
    return Page(builder.nodes, normalize_whitespace("".join(builder.title)))


def normalize_whitespace(text: str) -> str:
    """Collapse consecutive whitespace into a single space and strip both ends."""
    return " ".join(text.split())


def join_blocks(leaves: Iterable[Node]) -> str:
    """Concatenate the text of the given leaves, one line per block."""
    blocks = (
        normalize_whitespace("".join(leaf.text for leaf in block))
        for _, block in groupby(leaves, attrgetter("block"))
    )
    return "\n".join(filter(None, blocks))


@lru_cache(maxsize=4096)
def part_named(names: str) -> tuple[str, bool]:
    """Return the page section that ``names`` matches, if any, and whether it matched only ``TOPIC_WORDS``."""
    tokens = {word.lower() for word in _IDENTIFIER_WORD.findall(names)}
    matches = (
        (section, tokens.intersection(keywords.split()))
        for section, keywords in SECTION_KEYWORDS.items()
    )
    return next(
        (
            (section, keywords <= TOPIC_WORDS)
            for section, keywords in matches
            if keywords
        ),
        ("", False),
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, classes: str, identifier: str) -> tuple[str, str]:
    hints = [
        (*part_named(names), source)
        for source, names in (("tag", tag), ("class", classes), ("id", identifier))
    ]
    section, is_topic, source = min(
        hints, key=lambda hint: (not hint[0], hint[0] == ARTICLE)
    )
    return section, f"{source} topic" if is_topic and source != "tag" else source


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_hidden: bool


class _TreeBuilder(HTMLParser):
    """HTML parser that builds the node tree.

    Inline elements create no node unless they are code or marked as boilerplate, so unclosed ones are harmless.
    """

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0, 0)]
        self.title: list[str] = []
        self._stack = [_OpenElement("body", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._link_depth = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while tag != "br" and self._stack[-1].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close()
            self._end_block()
        if tag in _VOID_TAGS:
            return
        attr_map = {name: value or "" for name, value in attrs}
        section, hint_source = _classify_element(
            tag,
            " ".join(attr_map.get(name, "") for name in _SEMANTIC_ATTRIBUTES),
            attr_map.get("id", ""),
        )
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        if (
            tag in _BLOCK_TAGS
            or is_hidden
            or section not in ("", ARTICLE)
            or tag == "code"
            or self._open_tags[tag]
        ):
            self._open(tag, section, hint_source, is_hidden)
        if tag == "a" and "href" in attr_map:
            self._link_depth = len(self._stack)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._stack[-1].tag == "title":
            self.title.append(data)
        elif not self._stack[-1].is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        """Flush buffered text to a leaf node. Whitespace-only text is kept only after other text in the same block."""
        text = "".join(self._pieces)
        last_node = self.nodes[-1]
        if text.strip() or (
            text and last_node.tag == TEXT and last_node.block == self._block
        ):
            parent = self._stack[-1].node
            self.nodes.append(
                Node(
                    TEXT,
                    parent,
                    self.nodes[parent].depth + 1,
                    "",
                    text,
                    self._block,
                    self._link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0

    def _end_block(self) -> None:
        if not self._stack[-1].is_hidden:
            self.end_text()
            self._block += 1

    def _open(self, tag: str, section: str, hint_source: str, is_hidden: bool) -> None:
        _, node_index, is_parent_hidden = self._stack[-1]
        if not (is_hidden or is_parent_hidden):
            self.end_text()
            self.nodes.append(
                Node(
                    tag,
                    node_index,
                    self.nodes[node_index].depth + 1,
                    section,
                    claim=hint_source,
                )
            )
            node_index = len(self.nodes) - 1
        self._stack.append(_OpenElement(tag, node_index, is_hidden or is_parent_hidden))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, _, is_hidden = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif not is_hidden:
            self.end_text()
        self._stack.pop()
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._stack):
            self._link_depth = 0
        return tag
