"""Parse possibly malformed HTML into blocks of visible text linked to their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Tags grouped by HTML parsing and rendering behaviour.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark math meta "
    "mfrac mi mn mo mrow msub msup nobr picture q rp rt ruby s samp small source span strike strong sub sup time "
    "tt u var wbr".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
PARAGRAPH_TAGS = frozenset("blockquote p pre".split())

# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, declaration or tag without backtracking, even if truncated at the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?![a-z]))[^>]*+>?"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``box`` is the element itself if block-level, otherwise its nearest block-level ancestor."""

    tag: str
    parent: "Element | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    box: "Element | None" = None
    hidden: bool = False
    in_link: bool = False


@dataclass(slots=True)
class Block:
    """A text segment between block boundaries, with its link density (``link_share``)."""

    text: str
    element: Element
    link_share: float

    @property
    def plain_length(self) -> float:
        """Number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and text blocks, both in document order.

    Character references are decoded, and whitespace and line breaks collapse to single spaces.
    Each block is assigned to the innermost element that contains all of its text.
    """
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        (closing_slash, tag, raw_attributes), position = markup.groups(), markup.end()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.open(tag, raw_attributes)
        elif not raw_attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    def __init__(self):
        self.current = Element("html")
        self.current.box = self.current
        self.elements, self.blocks = [self.current], []
        self._open_tags, self._pieces = Counter(), []

    def add_text(self, text: str) -> None:
        if text and not self.current.hidden:
            # Truncate numeric references: eight digits exceed any code point, and thousands make ``int`` raise.
            decoded = (
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._pieces.append((decoded, self.current))

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag not in INLINE_TAGS and tag not in HIDDEN_TAGS
        if is_block:
            while (
                self.current.box.tag == "p"
                or self.current.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave(self.current.box)
        elif tag == "a":
            self.close("a")
        elif tag == "br":
            self.add_text(" ")
        parent = self.current
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attributes)
        }
        hidden = parent.hidden or tag in HIDDEN_TAGS or _is_hidden(tag, attributes)
        if is_block and not hidden:
            self.end_block()
        if tag in VOID or tag in HIDDEN_TAGS and raw_attributes.endswith("/"):
            return
        in_link = parent.in_link or tag == "a" and "href" in attributes
        self.current = Element(tag, parent, attributes, parent.box, hidden, in_link)
        if is_block or tag in HIDDEN_TAGS:
            self.current.box = self.current
        self.elements.append(self.current)
        self._open_tags[_tag_scope_key(tag, self.current)] += 1

    def close(self, tag: str) -> None:
        """Handle an end tag. Inline end tags only close elements within the current block."""
        if self._open_tags[_tag_scope_key(tag, self.current)] and tag not in (
            "body",
            "html",
        ):
            element = self.current
            while element.tag != tag:
                element = element.parent
            self._leave(element)
        elif tag == "a":
            self._end_link_around_block()
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        non_blank = [
            (len(text), element) for text, element in fragments if text.strip()
        ]
        if non_blank:
            first = non_blank[0][1]
            container = (
                first
                if all(element is first for _, element in non_blank)
                else first.box
            )
            link_share = sum(
                size for size, element in non_blank if element.in_link
            ) / sum(size for size, _ in non_blank)
            self.blocks.append(
                Block(
                    " ".join("".join(text for text, _ in fragments).split()),
                    container,
                    link_share,
                )
            )

    def _leave(self, element: Element) -> None:
        if element is element.box and not element.hidden:
            self.end_block()
        while self.current is not element.parent:
            self._open_tags[_tag_scope_key(self.current.tag, self.current)] -= 1
            self.current = self.current.parent

    def _end_link_around_block(self) -> None:
        element = self.current
        while element.in_link:
            element.in_link, element = False, element.parent


def _tag_scope_key(tag: str, element: Element) -> tuple[str, Element | None]:
    """Return the key for counting open tags, scoped to the box for inline tags and to the page otherwise."""
    return tag, element.box if tag in INLINE_TAGS else None


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Check if attributes hide an element, ignoring ``body`` and ``html``, which are only hidden until scripts run."""
    marked_hidden = (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
    return marked_hidden and tag not in ("body", "html")
