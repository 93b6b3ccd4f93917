"""Text blocks of a web page: the leaves of its element tree in page order."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset(
    "annotation annotation-xml head iframe mphantom noscript object script select style svg template textarea "
    "title".split()
)
#: Elements that may stand in a head. Any other one, and text, ends it.
_IN_HEAD = frozenset(
    "base basefont bgsound head html link meta noframes noscript script style template title".split()
)
_FORMULA = frozenset(
    "annotation annotation-xml maction math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom "
    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none "
    "semantics".split()
)
#: Parts of a formula whose own parts stand apart, as numerator and denominator do.
_APART = frozenset("mfrac mtable mtr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
) | _FORMULA
#: Elements that end when the next one of these kinds begins beside them.
_SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
_HOLDERS = frozenset("ul ol dl table annotation-xml".split())
_PHRASES = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """The elements a text lies in, with their class words, and the text."""

    path: tuple[str, ...]
    text: str


class _Leaves(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, tuple[str, ...]]] = []
        self._parts: list[str] = []
        self._path: tuple[str, ...] = ()
        self._silent = 0

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._end_head()
        if tag not in _INLINE:
            self._end_siblings(tag)
            self._end_seen_block()
        elif tag == "br" or (self._open and self._open[-1][0] in _APART):
            self._parts.append(" ")
        if tag in _VOID:
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        self._open.append((tag, (tag, *(f".{word}" for word in _PHRASES.findall(named)))))
        self._silent += tag in _SILENT

    def handle_endtag(self, tag):
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                self._close(i)
                break
            if tag in _INLINE and self._open[i][0] not in _INLINE:
                break  # an inline end tag doesn't close blocks
        if tag not in _INLINE:
            self._end_seen_block()

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if self._silent:
            return
        if data.strip() and not any(map(str.strip, self._parts)):
            self._path = tuple(word for _, words in self._open for word in words)
        self._parts.append(data)

    def close(self):
        super().close()
        self._end_block()

    def _close(self, i: int) -> None:
        self._silent -= sum(tag in _SILENT for tag, _ in self._open[i:])
        del self._open[i:]

    def _end_head(self) -> None:
        while self._open and self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def _end_siblings(self, tag: str) -> None:
        ends = _SIBLINGS.get(tag, "").split()
        for i in range(len(self._open) - 1, -1, -1):
            name = self._open[i][0]
            if name == "p" or name in ends:
                self._close(i)
                return
            if name in _HOLDERS or (not ends and name not in _INLINE):
                return

    def _end_seen_block(self) -> None:
        # Unseen notes of a formula don't divide the text around it.
        if not self._silent:
            self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(Block(self._path, text))
        self._parts = []


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page: character references decoded, white space inside
    a block made one space. Scripts, styles and other unseen parts have none."""
    leaves = _Leaves()
    leaves.feed(html)
    leaves.close()
    return leaves.blocks
