"""Web pages as flat lists of elements and texts, in page order."""

from __future__ import annotations

import re
from html.parser import HTMLParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("audio button canvas datalist iframe math noscript object script select style svg template textarea title video".split())
# An element of the first kind ends when one of the second kind begins, unless one of the third kind lies in between.
CELLS = frozenset("table td th caption html".split())
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
ENDED_BY = {
    "li": ("li", frozenset({"ul", "ol", "menu"})), "dt": ("dt dd", frozenset({"dl"})), "dd": ("dt dd", frozenset({"dl"})),
    "td": ("td th", frozenset({"table"})), "th": ("td th", frozenset({"table"})), "tr": ("tr", frozenset({"table"})),
}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Elements(HTMLParser):
    """Elements get numbers in page order; ``end[i]`` is the first number after the subtree of element ``i``.

    Unclosed elements end where a browser would end them, or with the page. Markup inside a line, such as bold type, makes no
    element. ``texts`` holds (element, block, text, whether it is linked): texts of one block stand in one paragraph,
    heading, cell or the like. Scripts, styles, controls and hidden elements have no text.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parent, self.end = ["html"], [frozenset()], [0], [0]
        self.texts: list[tuple[int, int, str, bool]] = []
        self._open, self._count, self._unseen, self._block, self._link = [0], {"html": 1}, 0, 0, 0
        self.feed(html)
        self.close()
        while self._open:
            self._pop()

    def _pop(self) -> None:
        element = self._open.pop()
        self.end[element] = len(self.tags)
        self._count[self.tags[element]] -= 1
        self._unseen -= self.names[element] is None
        if len(self._open) < self._link:  # the element around an unclosed link has ended
            self._link = 0

    def _end_up_to(self, wanted: tuple[str, ...] | list[str], stop: frozenset[str]) -> None:
        """End the innermost open element with a tag in ``wanted``, and all in it, if no ``stop`` tag lies in between."""
        if any(self._count.get(tag) for tag in wanted):
            for depth in range(len(self._open) - 1, 0, -1):
                tag = self.tags[self._open[depth]]
                if tag in wanted:
                    while len(self._open) > depth:
                        self._pop()
                    return
                if tag in stop:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        if tag in INLINE:
            if tag == "a":
                self._link = len(self._open)
            return
        if tag not in UNSEEN:
            self._block += 1
            self._end_up_to(("p",), CELLS)
            if tag in ENDED_BY:
                others, stop = ENDED_BY[tag]
                self._end_up_to(others.split(), stop)
        if tag in VOID or tag == "html":
            return
        named, hidden = [], tag in UNSEEN
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                named += NAME.findall(value)
            elif key == "hidden" or key == "style" and value and "display:none" in value.replace(" ", "").lower():
                hidden = True
        self.parent.append(self._open[-1])
        self._open.append(len(self.tags))
        self._count[tag] = self._count.get(tag, 0) + 1
        self.tags.append(tag)
        self.end.append(0)
        self.names.append(None if hidden else frozenset(name.lower() for name in named))
        self._unseen += hidden

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = 0
        elif tag not in INLINE:
            self._block += tag not in UNSEEN
            self._end_up_to((tag,), frozenset({"table"}) if tag in TABLE_PARTS else CELLS)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self.texts.append((self._open[-1], self._block, data, self._link > 0))


def joined_blocks(texts: list[tuple[int, int, str, bool]]) -> list[str]:
    """One string per block that has any text, with every white space turned into one blank."""
    blocks: list[list[str]] = []
    last = None
    for _, block, text, _ in texts:
        if block != last:
            blocks.append([])
            last = block
        blocks[-1].append(text)
    found = (" ".join("".join(parts).split()) for parts in blocks)
    return [text for text in found if text]
