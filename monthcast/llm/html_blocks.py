"""Web pages as a sequence of text blocks, each with the path of tags above it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

#: Tags that style text inside a block, and don't end it.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening the key ends an open element of these names, as browsers do.
_CELL, _ROW = ("td", "th"), ("td", "th", "tr")
ENDED_BY = {"li": ("li",), "td": _CELL, "th": _CELL, "tr": _ROW, "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
#: Anything else, text too, ends an open head, as its closing tag may be left out.
IN_HEAD = frozenset("base link meta".split())

#: Their content is not text of the page.
SKIPPED = frozenset("script style noscript template title textarea svg iframe".split())

#: A comment, a declaration, or a tag. A quote only opens a value right after an equals
#: sign. A tag also ends before the next one and at the end of the page, so wherever one
#: begins, one is found, and no part of the page is read twice.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/><]*+)((?:[^<>=]++|=(?:\s*+(?:"[^"]*+"|'[^']*+'))?+)*+)(?:>|(?=<)|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass(frozen=True)
class Block:
    text: str
    path: tuple[str, ...]
    linked: float  # share of its characters that are inside links


@lru_cache(maxsize=None)
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{name}\s*>", re.IGNORECASE)


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order; character references decoded, white space made single."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    links, linked = 0, 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                path = tuple(token for _, tokens in stack for token in tokens)
                found.append(Block(text, path, min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            if links:
                linked += len(text)

    def end_head() -> None:
        if stack and stack[-1][0] == "head":
            end_block()
            stack.pop()

    at = 0
    while match := _TOKEN.search(page, at):
        text = page[at : match.start()]
        if text.strip():
            end_head()
        add(text)
        at = match.end()
        if not match[2]:
            continue
        closing, name, attributes = bool(match[1]), match[2].lower(), match[3]
        if name in SKIPPED:
            if not closing and not (name == "svg" and attributes.endswith("/")):
                end = _end_of(name).search(page, at)
                at = end.end() if end else len(page)
            continue
        if not closing and name not in IN_HEAD:
            end_head()
        if name in INLINE:
            if name == "br":
                add(" ")
            elif name == "a":
                links = 0 if closing else 1
            continue
        end_block()
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if stack and (stack[-1][0] == "p" or stack[-1][0] in ENDED_BY.get(name, ())):
            stack.pop()
        if name not in EMPTY:
            names = " ".join("".join(groups) for groups in _NAMES.findall(attributes)).lower() if attributes else ""
            stack.append((name, (name, *("." + n for n in re.findall(r"[a-z]+", names)))))
    if page[at:].strip():
        end_head()
    add(page[at:])
    end_block()
    return found
