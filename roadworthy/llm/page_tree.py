"""Parse possibly malformed HTML into an element tree and a list of text nodes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tag names, grouped by how the HTML standard treats them.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption address summary".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | frozenset("dl fieldset figure menu ol table tbody tfoot th thead tr ul".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())

# Maps each block element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}

# Browsers parse marked sections as comments and oversized character references as U+FFFD. HTMLParser raises on both.
_MARKED_SECTION = re.compile(r"<!\[")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's text nodes from index ``first`` to ``stop`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = field(repr=False)
    first: int
    stop: int | None = None
    own_chars: int = 0
    children: list["Element"] = field(default_factory=list, repr=False)


def parse_page(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Return the elements in document order, starting with the body, and each text node with its parent element.

    Character references are decoded, and a space is inserted at every block boundary and line break.
    """
    parser = _PageParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", _MARKED_SECTION.sub("<! ", html)))
    parser.close()
    return parser.elements, parser.texts


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        body = Element("body", {}, None, 0)
        self.elements, self.texts = [body], []
        self._current = body
        self._blocks = [body]
        self._open = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr"):
            self._separate()
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
        while tag in _IMPLICITLY_CLOSED_BY.get(self._blocks[-1].tag, ()):
            self.handle_endtag(self._blocks[-1].tag)
        element = Element(tag, dict(attrs), self._current, len(self.texts))
        self._current.children.append(element)
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(element)
            self._separate()

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p"):
            self._separate()
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS:
                self._blocks.pop()
                self._separate()
            closed.stop = len(self.texts)

    def handle_data(self, data: str) -> None:
        self._current.own_chars += len(data.strip())
        self.texts.append((self._current, data))

    def close(self) -> None:
        """Finish parsing, discarding any truncated trailing tag or comment so that it is not emitted as text."""
        if re.match(r"<[A-Za-z!/?]", self.rawdata):
            self.rawdata = ""
        super().close()

    def _separate(self) -> None:
        self.texts.append((self.elements[0], " "))
