"""Parse possibly malformed HTML into a tree of container nodes and a list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Containers nested deeper than this are flattened into their ancestor.
MAX_DEPTH = 100

# HTML tags grouped by role.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p li pre dt dd address caption figcaption summary legend".split()
)
CONTAINER_TAGS = set(
    """article aside blockquote center details div dl fieldset figure footer form header hgroup
    main menu nav ol section table td th tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    """audio button canvas dialog iframe noscript object script select style svg template textarea
    title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role keywords that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = {"aside", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)

_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S*")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Node:
    """A container element. ``label`` holds the keywords from its class, id and role attributes."""

    tag: str
    label: frozenset[str] = frozenset()
    parent: Node | None = None
    children: list[Node] = field(default_factory=list)
    holds_title: bool = False

    def lineage(self) -> list[Node]:
        """Return this node and its ancestors, nearest first."""
        return [self, *self.parent.lineage()] if self.parent else [self]

    def is_furniture(self) -> bool:
        """Return whether this node is boilerplate.

        A node containing the title or main content is treated as a wrapper regardless of its
        label, unless it is a page-level boilerplate element such as the site header.
        """
        ancestor_tags = {node.tag for node in self.lineage()[1:]}
        if self.holds_title:
            return self.tag in BOILERPLATE_TAGS - {"form"} and not ancestor_tags & {
                "article",
                "main",
            }
        is_comment = self.tag == "article" and "article" in ancestor_tags
        return (
            is_comment
            or self.tag in BOILERPLATE_TAGS
            or bool(self.label & BOILERPLATE_KEYWORDS)
        )


class Block(NamedTuple):
    """A text block with its enclosing element's tag and label and its link character count."""

    node: Node
    tag: str
    label: frozenset[str]
    text: str
    linked: int


class Page(NamedTuple):
    """A parsed page. ``nodes`` starts at the root and lists parents before their children."""

    nodes: list[Node]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, dropping text in scripts, hidden elements and elements marked as boilerplate."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    boilerplate = set()
    for node in parser.nodes:
        if node.parent in boilerplate or node.is_furniture():
            boilerplate.add(node)
    return Page(
        parser.nodes,
        [block for block in parser.blocks if block.node not in boilerplate],
    )


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to its text."""

    tag: str
    node: Node
    block_tag: str = ""
    block_label: frozenset[str] = frozenset()
    silent: bool = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body")]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", self.nodes[0])]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS
        if is_block or tag == "hr":
            self._before_block(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return

        label, is_hidden = _describe(dict(attrs))
        _, node, block_tag, block_label, skip_text = self._stack[-1]
        skip_text = skip_text or is_hidden or tag in NON_TEXT_TAGS
        if is_block:
            block_tag, block_label = tag, label
        if tag in CONTAINER_TAGS and len(node.lineage()) < MAX_DEPTH:
            node = Node(tag, label, node)
            node.parent.children.append(node)
            self.nodes.append(node)
        elif tag not in HEADING_TAGS:
            skip_text = (
                skip_text
                or tag in BOILERPLATE_TAGS
                or bool(label & BOILERPLATE_KEYWORDS)
            )
        if tag in ("h1", "main") and not skip_text:
            for ancestor in node.lineage():
                ancestor.holds_title = True
        self._stack.append(_OpenElement(tag, node, block_tag, block_label, skip_text))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].silent:
            self._text.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the standard library may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            _, node, tag, label, _ = self._stack[-1]
            self.blocks.append(
                Block(node, tag, label, text, min(self._linked, len(text)))
            )
        self._text, self._linked = [], 0

    def _before_block(self, tag: str) -> None:
        self.end_block()
        while (current := self._stack[-1]).tag not in NON_TEXT_TAGS:
            ends_heading = current.block_tag in HEADING_TAGS and tag in PARAGRAPH_TAGS
            if not ends_heading and current.block_tag not in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                break
            self._close()

    def _close(self) -> str:
        tag = self._stack[-1].tag
        if tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
        self._stack.pop()
        self._open_tags[tag] -= 1
        return tag


def _describe(attributes: dict[str, str | None]) -> tuple[frozenset[str], bool]:
    """Return an element's class/id/role keywords and whether it is hidden."""
    if not attributes:
        return frozenset(), False
    identifiers = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    keywords = _IDENTIFIER_WORD_PATTERN.findall(
        _LAYOUT_MODIFIER_PATTERN.sub("", identifiers)
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return frozenset(map(str.lower, keywords)), bool(is_hidden)
