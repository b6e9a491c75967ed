"""Read HTML into the tree of its block elements, with the text of each."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head script style noscript template svg iframe object title".split())
#: A start tag ends an open element of these kinds, unless one of the fences lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
IN_HEAD = frozenset("head title meta link base script style noscript template".split())
FENCES = frozenset("ul ol dl table select article section div body html".split())
SPACE = re.compile("[\x20\x09-\x0d]+")


@dataclass
class Node:
    """A block element: its tag, attributes, parent's position and text lengths."""

    tag: str
    attributes: dict[str, str]
    parent: int
    depth: int
    n_text: int = 0
    n_linked: int = 0


@dataclass
class Page(HTMLParser):
    """``nodes`` from the root down and ``blocks`` of ``(node, text)`` in page order."""

    nodes: list[Node] = field(default_factory=lambda: [Node("#page", {}, -1, 0)])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open: list[tuple[str, int]] = [("#page", 0)]
        self._text: list[str] = []
        self._linked = self._hidden = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the base class would count here, aren't used."""
        return j

    def _end_block(self) -> None:
        if not self._text:
            return
        text = SPACE.sub(" ", "".join(self._text)).strip(" ")
        self._text.clear()
        if text:
            self.blocks.append((self._open[-1][1], text))

    def _pop(self, to: int) -> None:
        for tag, _ in self._open[to:]:
            self._linked -= tag == "a"
            self._hidden -= tag in HIDDEN
        if any(tag not in INLINE for tag, _ in self._open[to:]):
            self._end_block()
        del self._open[to:]

    def _end_before(self, tag: str) -> None:
        """Close what the start of ``tag`` ends: an open paragraph, item or cell."""
        ended = ENDS.get(tag, ())
        for at in range(len(self._open) - 1, 0, -1):
            name = self._open[at][0]
            if name == "p" or name in ended:
                return self._pop(at)
            if name in FENCES:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._pop(len(self._open) - 1)
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE:
            self._end_before(tag)
            self._end_block()
        if tag in VOID:
            return
        node = self._open[-1][1]
        if tag not in INLINE:
            self.nodes.append(Node(tag, {k: v or "" for k, v in attrs}, node,
                                   self.nodes[node].depth + 1))
            node = len(self.nodes) - 1
        self._open.append((tag, node))
        self._linked += tag == "a"
        self._hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                return self._pop(at)
            if tag in INLINE and self._open[at][0] not in INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if self._hidden:
            return
        self._text.append(data)
        n = len(data) - data.count(" ")
        node = self.nodes[self._open[-1][1]]
        node.n_text += n
        node.n_linked += n * (self._linked > 0)


def read_page(html: str | None) -> Page:
    """The tree of a page; of a null page just its root."""
    page = Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    return page
