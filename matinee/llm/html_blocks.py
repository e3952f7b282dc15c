"""Parse HTML into leaf text blocks: the runs of text between block-level tags."""

from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories: block-level elements, void elements, and elements whose content is never
# rendered as text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Optional end tags, as start tag -> (tags it implicitly closes, scope boundary tags). An open
# element is not closed if a scope boundary lies between it and the start tag.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(eq=False)
class Element:
    """A DOM node. `box` is the nearest block-level element, which may be the node itself."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    depth: int
    box: "Element" = field(init=False)

    def __post_init__(self) -> None:
        self.box = (
            self if self.tag in BLOCK_TAGS or self.parent is None else self.parent.box
        )


@dataclass(frozen=True)
class TextBlock:
    """Whitespace-normalized text, its outermost direct parent element, and its link density."""

    text: str
    element: Element
    link_share: float


def parse_page(html: str | None) -> tuple[list[Element], list[TextBlock]]:
    """Return all elements (parents first) and text blocks in document order.

    Malformed markup is tolerated.
    """
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("page", {}, None, 0)]
        self.blocks: list[TextBlock] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._unshown = 0
        self._pieces: list[str] = []
        self._owner: Element | None = None
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._unshown:
            self._close_implied(tag)
            if tag == "br":
                self._pieces.append(" ")
        if tag not in VOID_TAGS and tag != "head":
            element = Element(tag, dict(attrs), self._open[-1], len(self._open))
            self._depths[tag].append(element.depth)
            self._unshown += tag in NON_CONTENT_TAGS
            self._open.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close_from(self._depths[tag][-1])
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self._unshown:
            return
        self._pieces.append(data)
        if visible_chars := len(data.strip()):
            if self._owner is None or self._open[-1].depth < self._owner.depth:
                self._owner = self._open[-1]
            if self._depths["a"]:
                self._linked += visible_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._owner is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                TextBlock(text, self._owner, min(self._linked / len(text), 1))
            )
        self._pieces, self._owner, self._linked = [], None, 0

    def _close_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and self._innermost(tags_to_close) > self._innermost(
            scope_tags
        ):
            self._close_from(self._innermost(tags_to_close))

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            self._unshown -= tag in NON_CONTENT_TAGS
            if tag in BLOCK_TAGS and not self._unshown:
                self.end_block()
