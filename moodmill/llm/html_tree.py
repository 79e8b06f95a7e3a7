"""Parse HTML into text blocks and the block elements that contain them.

Malformed HTML is handled as in browsers wherever it affects the text: paragraphs, list items and
cells are closed implicitly, unmatched end tags are ignored, and scripts end only at their own end
tag. Parsing is iterative and takes linear time, even for deeply nested or malformed pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# HTML tag categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_AUTO_CLOSE_RULES = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Python's int() rejects strings with thousands of digits, and no code point needs that many.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_INLINE_ADVERT = re.compile(r"\b(?:ads?|advert\w*|sponsor\w*)\b", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block element spanning the text blocks from ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = field(repr=False)
    first: int
    end: int = 0


@dataclass
class Block:
    """The text between two block boundaries, with its link count and link text length."""

    text: str
    element: Element
    links: int
    link_chars: int


def parse(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks and all block elements (body first), in document order."""
    builder = _TreeBuilder()
    html = _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html)
    position = 0
    while markup := _MARKUP.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = _RAW_TEXT_END[tag].search(html, position)
            position = end_tag.start() if end_tag else len(html)
    builder.text(html[position:])
    builder.close_from(0)
    return builder.blocks, builder.elements


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        or (
            tag not in _BLOCK_TAGS
            and bool(_INLINE_ADVERT.search(attributes.get("class", "")))
        )
    )


class _TreeBuilder:
    """Build the tree using a stack of open elements: (tag, nearest block element, is hidden)."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("body", {}, None, 0)]
        self._open = [("body", self.elements[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._in_link = False
        self._links = 0
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1][2]:
            self._pieces.append(text := unescape(raw_text))
            if self._in_link:
                self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag == "hr":
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (raw_attrs.endswith("/") and tag in _NON_PROSE_TAGS)
        ):
            return
        if tag in _BLOCK_TAGS:
            self._close_implied(["p"], [])
            self._close_implied(*_AUTO_CLOSE_RULES.get(tag, ([], [])))
        attributes = {
            name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(raw_attrs)
        }
        _, element, hidden = self._open[-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
            element = Element(tag, attributes, element, len(self.blocks))
            self.elements.append(element)
        elif tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link
        hidden = (
            hidden
            or tag in _NON_PROSE_TAGS
            or (bool(attributes) and _is_hidden(tag, attributes))
        )
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, hidden))

    def close(self, tag: str) -> None:
        depth = self._depth([tag])
        if tag == "a":
            self._in_link = False
        if depth and (
            tag in _BLOCK_TAGS or tag in _NON_PROSE_TAGS or self._holds_no_block(depth)
        ):
            self.close_from(depth)
        elif tag == "p":
            self._end_block()

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, _ = self._open[-1]
            if tag == element.tag:
                self._end_block()
                element.end = len(self.blocks)
            self._in_link &= tag != "a"
            del self._open[-1], self._depths[tag][-1:]

    def _holds_no_block(self, depth: int) -> bool:
        return self._open[depth][1] is self._open[-1][1]

    def _depth(self, tags: list[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_implied(self, tags: list[str], boundary_tags: list[str]) -> None:
        if tags and (depth := self._depth(tags)) and depth > self._depth(boundary_tags):
            self.close_from(depth)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._open[-1][1], self._links, self._link_chars)
            )
        self._pieces, self._links, self._link_chars = [], 0, 0
