"""Leaf blocks of a web page: runs of text between block-level tags, with their ancestors."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea", "select", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
#: Open elements that a start tag ends, and the ancestors at which the search for them stops.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
P_STOPS = {"td", "th", "table", "button", "object"}


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: int


class BlockParser(HTMLParser):
    """Collects blocks; each ancestor is written as its tag with the words of its class, id and role."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = self.silent = self.links = 0

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append(Block(text, tuple(name for tag, name in self.open if tag not in INLINE), self.linked))
            self.text, self.linked = [], 0

    def pop_to(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[depth:]

    def close_open(self, tags: set[str], stops: set[str]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                return self.pop_to(depth)
            if self.open[depth][0] in stops:
                return None

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.close_open({"head"}, set())
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.close_open({"p"}, P_STOPS)
            if tag in ENDED_BY:
                self.close_open(*ENDED_BY[tag])
        if tag in VOID:
            return
        words = " ".join(str(value) for name, value in attrs if name in ("class", "id", "role", "data-main") and value) if attrs else ""
        self.open.append((tag, f"{tag} {words}" if words else tag))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self.close_open({tag}, set() if tag not in INLINE else P_STOPS | {"p", "div"})

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def blocks_of(html: str) -> list[Block]:
    """All blocks with text, in page order, white space as single spaces."""
    parser = BlockParser()
    # Sections such as <![if IE]> have no text of their own.
    parser.feed(re.sub(r"<!\[(?!CDATA\[)[^>]*>", "", html))
    parser.close()
    parser.end_block()
    return parser.blocks
