"""Parse HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level tags, grouped by the kind used as a model feature. All other elements are inline.
KINDS = {
    "page": "html body",
    "box": "div section center details dialog address hgroup",
    "paragraph": "p pre",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "quote": "blockquote figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr",
    "cell": "td th",
    "article": "article main",
    "header": "header",
    "margin": "nav menu aside footer",
    "form": "form fieldset legend",
}

# Keywords in class, id, role and similar attributes, grouped by the page region they usually indicate.
HINTS = {
    "content": "article blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip tabs toc toolbar",
    "frame": "banner bottom colophon contentinfo copyright foot footer head header legal masthead top topbar",
    "side": "aside complementary more popular rail recommended related side sidebar tags teaser trending widget",
    "advert": "ad ads adv advert advertisement advertising promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr login modal newsletter notice popup search share social subscribe",
    "comments": "comment comments discussion feedback reader replies reply respond responses thread",
}

KIND_NUMBERS = {
    tag: kind_id for kind_id, tags in enumerate(KINDS.values()) for tag in tags.split()
}
HINT_BITS = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "button canvas datalist iframe noscript object script select style svg template textarea title".split()
)
_HINT_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))

# Open elements that a start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """A block element, or a text block that inherits its parent element's kind."""

    parent: int
    depth: int
    kind: int
    hints: int = 0
    text: str = ""
    link_chars: int = 0


@dataclass
class DomTrees:
    """The nodes of several pages in document order. A page's root is its own parent."""

    nodes: list[Node] = field(default_factory=list)
    offsets: list[int] = field(default_factory=lambda: [0])

    @classmethod
    def of(cls, pages: list[str | None]) -> DomTrees:
        trees = cls()
        for html in pages:
            _TreeBuilder(trees.nodes).read(html or "")
            trees.offsets.append(len(trees.nodes))
        return trees


class _OpenElement(NamedTuple):
    """An element on the parser stack. ``node`` and ``block_level`` refer to the nearest block element."""

    tag: str
    node: int
    block_level: int
    in_link: bool
    unread: bool


class _TreeBuilder(HTMLParser):
    """An HTML parser that tolerates missing or unmatched end tags and any nesting depth, and skips hidden text."""

    def __init__(self, nodes: list[Node]):
        super().__init__()
        self._nodes = nodes
        self._stack = [_OpenElement("", len(nodes), 0, False, False)]
        self._levels: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        nodes.append(Node(len(nodes), 0, KIND_NUMBERS["html"]))

    def read(self, html: str) -> None:
        self.feed(
            html.replace("<![", "<! [")
        )  # HTMLParser raises on unknown marked sections
        self.close()
        self._end_text()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in KIND_NUMBERS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._stack[self._stack[-1].block_level]
            ).tag == "p" or block.tag in tags_to_close:
                self._close_from(block.block_level)
        if tag in KIND_NUMBERS or tag in ("br", "hr"):
            self._end_text()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag("a")
        _, node, block_level, in_link, skip_text = self._stack[-1]
        if tag in KIND_NUMBERS:
            self._nodes.append(
                Node(
                    node, self._nodes[node].depth + 1, KIND_NUMBERS[tag], _hints(attrs)
                )
            )
            node = len(self._nodes) - 1
            block_level = len(self._stack)
        self._levels[tag].append(len(self._stack))
        skip_text = (
            skip_text or tag in _SKIPPED_TAGS or any(map(_is_hidden_attribute, attrs))
        )
        self._stack.append(
            _OpenElement(tag, node, block_level, in_link or tag == "a", skip_text)
        )

    def handle_endtag(self, tag: str) -> None:
        levels = self._levels.get(tag)
        if levels and (
            tag in KIND_NUMBERS
            or tag in _SKIPPED_TAGS
            or levels[-1] > self._stack[-1].block_level
        ):
            self._close_from(levels[-1])

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].in_link else 0

    def _close_from(self, level: int) -> None:
        if level <= self._stack[-1].block_level:
            self._end_text()
        while len(self._stack) > level:
            self._levels[self._stack.pop().tag].pop()

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._stack[-1].node
            _, depth, kind, *_ = self._nodes[parent]
            self._nodes.append(
                Node(parent, depth + 1, kind, 0, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _hints(attrs: list[tuple[str, str | None]]) -> int:
    hint_text = " ".join(
        value for name, value in attrs if value and name in _HINT_ATTRIBUTES
    )
    return (
        sum(
            {
                HINT_BITS.get(word.lower(), 0)
                for word in _ATTRIBUTE_WORD.findall(hint_text)
            }
        )
        if hint_text
        else 0
    )


def _is_hidden_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or (
        name == "style" and bool(_HIDDEN_STYLE.search(value or ""))
    )
