"""A lenient, linear-time HTML parser that extracts block elements and their paragraphs."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape

# Tag names grouped by their role in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Truncate to eight digits: already an invalid code point, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its class, id, role and itemprop attribute values."""

    tag: str
    names: str
    parent: "Element | None"


@dataclass
class Paragraph:
    """A run of text between two block boundaries."""

    element: Element
    text: str
    link_chars: int


@dataclass
class _OpenElement:
    tag: str
    block: Element
    in_link: bool
    hidden: bool


class Page:
    """A parsed page: block ``elements``, parents first, and visible ``paragraphs`` in order.

    Inline elements contribute only their text, which is dropped if ``is_boilerplate`` returns true
    for their names.
    """

    def __init__(self, html: str, is_boilerplate: Callable[[str], bool]):
        self.elements = [Element("html", "", None)]
        self.paragraphs: list[Paragraph] = []
        self._is_noise = is_boilerplate
        self._stack = [_OpenElement("", self.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag == "br":
                self._break_line()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_paragraph()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._stack[-1].block.tag
            ) == "p" or current_tag in tags_to_close:
                self._end(current_tag)
        elif tag == self._stack[-1].tag == "a":
            self._end(tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        parent = self._stack[-1]
        block = parent.block
        if tag in _BLOCK_TAGS:
            block = Element(tag, names, block)
            self.elements.append(block)
            # Some pages hide the whole body until a script runs, so treat it as visible.
            hidden = hidden and tag not in ("html", "body")
        else:
            hidden = hidden or tag in _NON_TEXT_TAGS or self._is_noise(names)
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(_OpenElement(tag, block, in_link, parent.hidden or hidden))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._stack[-1].block.tag in HEADING_TAGS:
            tag = self._stack[-1].block.tag
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
        elif self._stack[-1].tag in _BLOCK_TAGS:
            return
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _break_line(self) -> None:
        """Treat one line break as whitespace and two consecutive breaks as a paragraph boundary."""
        if self._after_break:
            self._end_paragraph()
        self._pieces.append(" ")
        self._after_break = True

    def _add_text(self, text: str) -> None:
        if not text or self._stack[-1].hidden:
            return
        if "&" in text:
            text = unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._stack[-1].in_link:
            self._link_chars += len(text.strip())

    def _end_paragraph(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            self.paragraphs.append(Paragraph(self._stack[-1].block, text, link_chars))
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _parse_attributes(raw_attributes: str) -> tuple[str, bool]:
    """Return an element's class, id, role and itemprop values, and whether it is hidden."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return names, hidden or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
