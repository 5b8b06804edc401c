"""Linear-time parsing of HTML into elements and text blocks, tolerant of malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes, unless another block lies in between.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in UNRENDERED_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``index`` is its position in document order."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    index: int
    # This element if it is block-level, otherwise its nearest block-level ancestor.
    block: "Element | None" = None


@dataclass(slots=True)
class TextNode:
    """A decoded text node. Nodes with the same ``run`` form one text block."""

    value: str
    parent: Element
    run: int
    in_link: bool


def _decode_char_refs(raw_text: str) -> str:
    """Decode HTML character references.

    Long decimal references are truncated first: Python refuses to parse integers with thousands
    of digits, and eight significant digits already exceed the Unicode range.
    """
    if "&#" in raw_text:
        raw_text = _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text
        )
    return html.unescape(raw_text)


class PageTree:
    """A parsed page, with ``elements`` and ``texts`` in document order. Element 0 is the root."""

    def __init__(self, page: str):
        root = Element("html", {}, None, 0)
        root.block = root
        self.elements, self.texts = [root], []
        self._open = [root]
        self._open_tags = Counter()
        self._run = 0
        self._breaks = 0
        position = 0
        while match := _MARKUP_PATTERN.search(page, position):
            if match.start() > position:
                self._add_text(page[position : match.start()])
            position = match.end()
            closing_slash, tag, raw_attributes = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _END_TAG_PATTERNS:
                position = _END_TAG_PATTERNS[tag].search(page, position).end()
            elif tag:
                self._start(tag, raw_attributes)
        self._add_text(page[position:])

    def _add_text(self, raw_text: str) -> None:
        value = _decode_char_refs(raw_text)
        if not value.isspace():
            self._breaks = 0
        self.texts.append(
            TextNode(value, self._open[-1], self._run, self._open_tags["a"] > 0)
        )

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two in a row start a new paragraph.
            self._add_text(" ")
            self._breaks += 1
            self._run += self._breaks > 1
        elif tag in BLOCK_TAGS:
            self._run += 1
            while (open_tag := self._open[-1].block.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(open_tag)
        elif tag == "a":
            self._end(tag)
        if (
            tag in VOID_TAGS
            or tag in ("html", "head")
            or raw_attributes.endswith("/")
            and tag == "svg"
        ):
            return
        matches = _ATTRIBUTE_PATTERN.findall(raw_attributes) if raw_attributes else ()
        attributes = {
            name.lower(): double or single or unquoted
            for name, double, single, unquoted in matches
        }
        element = Element(tag, attributes, self._open[-1], len(self.elements))
        element.block = element if tag in BLOCK_TAGS else element.parent.block
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._run += tag in BLOCK_TAGS
        if tag in HEADING_TAGS and self._open[-1].block.tag in HEADING_TAGS:
            tag = self._open[-1].block.tag
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break
