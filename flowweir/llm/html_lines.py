"""Parse HTML into lines of text, one per block, using the standard library's event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
OTHER_BLOCK_TAGS = frozenset(
    "address details dl fieldset figure hgroup hr legend ol summary table th tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | OTHER_BLOCK_TAGS
EMBEDDED_TAGS = frozenset("audio canvas iframe object svg video".split())
IGNORED_TAGS = EMBEDDED_TAGS | frozenset(
    "button noscript script select style template textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = frozenset("body head html".split())
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that identify boilerplate.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:ad|advert\w*|alert|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie|dialog|"
    r"disqus|footer|gdpr|header|masthead|menu|menubar|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|"
    r"promo|related|replies|reply|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget)"
    r"s?(?![a-z])"
)
CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects thousands of digits. Truncating to nine is safe, as that already exceeds the max code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{10})0*(\d{1,9})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines ``[start, stop)``.

    ``block`` is the parent block and ``names`` is the class attribute. ``is_furniture`` marks boilerplate, and
    ``is_unseen`` marks hidden or ignored elements.
    """

    tag: str
    names: str
    block: "Element | None"
    is_furniture: bool
    is_unseen: bool
    start: int
    stop: int = 0


class Line(NamedTuple):
    """Text between two block boundaries, with the tag count since the previous line and the link text length."""

    text: str
    tags: int
    link_chars: int
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its blocks in document order, starting with the root."""
    parser = _LineParser()
    parser.feed(LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    """Parser that tracks a stack of open elements and tolerates missing or unmatched end tags, as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.block = Element("", "", None, False, False, 0)
        self.blocks, self.open, self.open_tags = [self.block], [self.block], Counter()
        self.parts: list[str] = []
        self.tags = self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in BLOCK_TAGS:
            while self.block.tag == "p" or self.block.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_innermost()
            self._end_line()
        self.tags += 1
        if tag not in VOID_TAGS and tag not in DOCUMENT_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.open_tags[tag]:
            while self._close_innermost().tag != tag:
                pass
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_unseen:
            self.parts.append(data)
            if self.open_tags["a"]:
                self.link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Treat "<![" as the start of a comment, as browsers do. Some versions of the base class raise an error.
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self.open:
            element.stop = len(self.lines)

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "a" and "href" not in attributes:
            return
        class_names = ""
        is_boilerplate = tag in BOILERPLATE_TAGS
        is_ignored = tag in IGNORED_TAGS or self.open[-1].is_unseen
        if attributes:
            # Skip heading ids, which are usually generated from the heading text.
            name_attrs = (
                ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
            )
            words = CAMEL_CASE_BOUNDARY.sub(
                " ", " ".join(attributes.get(name) or "" for name in name_attrs)
            ).lower()
            class_names = attributes.get("class") or ""
            is_boilerplate = is_boilerplate or bool(
                BOILERPLATE_NAME_PATTERN.search(words)
            )
            is_ignored = (
                is_ignored
                or "hidden" in attributes
                or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            )
        is_ignored = is_ignored or (
            is_boilerplate and tag not in BLOCK_TAGS and not self.open_tags["pre"]
        )
        element = Element(
            tag, class_names, self.block, is_boilerplate, is_ignored, len(self.lines)
        )
        self.open.append(element)
        self.open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self.block = element
            self.blocks.append(element)

    def _close_innermost(self) -> Element:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        if element is self.block:
            self._end_line()
            element.stop, self.block = len(self.lines), element.block
        return element

    def _break_line(self) -> None:
        """Treat one ``<br>`` as whitespace, and two in a row as a paragraph break outside prose elements."""
        while self.parts and self.parts[-1].isspace() and self.parts[-1] != "\v":
            self.parts.pop()
        if self.parts[-1:] == ["\v"] and self.block.tag not in PROSE_TAGS:
            self._end_line()
        self.parts.append("\v")

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(
                Line(text, self.tags, min(self.link_chars, len(text)), self.block)
            )
            self.tags = 0
        self.parts, self.link_chars = [], 0
