"""The blocks of text of a web page, with the way to each through its elements."""

from __future__ import annotations

import functools
import re
import zlib
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin and end a block of text; all others run within a block.
BLOCK = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav noscript ol optgroup option p pre search section select "
    "summary table tbody td template textarea tfoot th thead title tr ul".split()
)
#: Elements without an end.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where one of these others begins; a paragraph ends at any of BLOCK.
IMPLIED = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option", "optgroup"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "head": {"body"},
    "p": BLOCK,
}
HIDDEN = {"script", "style", "template"}
PATH_BITS, WORD_BITS = 12, 12


class Block(NamedTuple):
    text: str
    path: tuple[int, ...]  # hashed names on the way to the block
    linked: int  # characters within links


def bucket(name: str, bits: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) & ((1 << bits) - 1)


@functools.lru_cache(maxsize=1 << 14)
def _path(path: tuple[int, ...], parent: str, tag: str, named: str) -> tuple[int, ...]:
    """`path` with the names of one more element: its own, beside its parent's too, and the words of
    its class, id and role with their stems."""
    words = {w.lower().removesuffix("s") for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", named)}
    names = [tag, f"{parent}>{tag}", *(f".{w}" for w in words), *(f"~{w[:4]}" for w in words if len(w) > 4)]
    return tuple(sorted({*path, *(bucket(n, PATH_BITS) for n in names)}))


class _Reader(HTMLParser):
    """Collects blocks while the page is read; a path lists each name once."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.words, self.linked, self.links, self.hidden = [], [], 0, 0, 0
        self.open = [("", ())]

    def end_block(self):
        if text := " ".join("".join(self.words).split()):
            self.blocks.append(Block(text, self.open[-1][1], self.linked))
        self.words, self.linked = [], 0

    def handle_starttag(self, tag, attributes):
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.words.append(" ")
        if tag not in BLOCK:
            return
        self.end_block()
        while tag in IMPLIED.get(self.open[-1][0], ()):
            self.open.pop()
        if tag not in VOID:
            parent, path = self.open[-1]
            named = " ".join(v for k, v in attributes if v and k in ("class", "id", "role"))
            self.open.append((tag, _path(path, parent, tag, named)))

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        elif tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCK:
            self.end_block()
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data):
        if not self.hidden:
            self.words.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """All blocks of a page in order, with character references decoded, each run of white
    space turned into one space, and none at the ends. Scripts, styles and comments have no text."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
