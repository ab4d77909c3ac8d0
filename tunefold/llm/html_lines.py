"""Parse HTML into lines of text with tag counts, using the standard library's event-driven parser.

Pages often have no line breaks, so lines are split wherever a block element starts or ends. No DOM
tree is built: each block element's position is recorded only as its parent and line range.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag names by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "button canvas iframe label noscript object script select style svg template textarea title".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary
    table th tr ul""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS

# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and tokens in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe teaser widget""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    """A block element spanning the lines from ``first`` (inclusive) to ``stop`` (exclusive).

    Two blocks share a ``style`` id if they and all their ancestors have matching tags and classes.
    """

    tag: str
    parent: Block | None
    style: int
    is_named: bool
    is_clutter: bool
    first: int
    stop: int = 0

    def __post_init__(self) -> None:
        self.container = self if self.tag in _CONTAINER_TAGS else self.parent.container


class Line(NamedTuple):
    """The text between two block boundaries, with the number of start tags since the previous line."""

    text: str
    n_linked: int
    n_tags: int
    block: Block


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    is_unseen: bool
    is_link: bool


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("html", None, -1, False, False, 0)]
        self._open = [_OpenElement("", self.blocks[0], False, False)]
        self._n_open, self._styles = Counter(), {}
        self._parts = []
        self._n_linked = 0
        self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while self._open[-1].block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._open[-1].block.tag)
        elif tag == "br":
            self._parts.append(" ")
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return
        attributes, (_, block, is_hidden, is_link) = dict(attrs), self._open[-1]
        names = (
            " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
            if attributes
            else ""
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
        )
        is_hidden |= (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        if tag in _BLOCK_TAGS:
            style_id = self._styles.setdefault(
                (block.style, tag, attributes.get("class")), len(self._styles)
            )
            block = Block(
                tag,
                block,
                style_id,
                tag == "section" or bool(attributes.get("class")),
                is_boilerplate,
                len(self.lines),
            )
            self.blocks.append(block)
        else:
            is_hidden |= is_boilerplate and block.tag != "pre"
        self._open.append(
            _OpenElement(
                tag, block, is_hidden, is_link or (tag == "a" and "href" in attributes)
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open[-1].block.tag in _HEADING_TAGS:
            tag = self._open[-1].block.tag
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._n_linked += (
                len(" ".join(data.split())) if self._open[-1].is_link else 0
            )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; older versions of the parser raise on unknown sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._close("")

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            closed_tag, block, *_ = self._open.pop()
            self._n_open[closed_tag] -= 1
            block.stop = len(self.lines)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._n_linked, self._n_tags, self._open[-1].block)
            )
            self._n_tags = 0
        self._parts, self._n_linked = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines and blocks in document order. Malformed markup is parsed on a best-effort basis."""
    parser = _LineParser()
    # Replace oversized numeric character references: they are invalid and can exceed Python's int parsing limit.
    parser.feed(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines, parser.blocks
