"""Leaf blocks of web pages: the pieces of text between block-level tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Comments, elements whose content is not text, and tags. Quoted attribute
# values may hold ">"; an opening "<" that starts none of these is text. A drawing
# may end at its own tag; the other elements without text can't.
_MARKUP = re.compile(
    r"(?P<note><!--).*?(?:(?P<noted>-->)|\Z)"
    r"|<svg(?![^\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)(?![^\s/>])[^>]*>.*?(?:(?P<closed></(?P=raw)\s*>)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")
# Names that tell what a page has or allows, not what the element is.
_STATE = re.compile(r"(?:has|is|no|not|with|without|show|hide)[-_].*|.*[-_](?:open|closed|enabled|disabled|on|off)")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                     "strike strong sub sup time tt u var img wbr br object param embed canvas "
                     # Formulas and their parts.
                     "math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                     "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics "
                     "annotation annotation-xml").split())
# Elements that end an open one of the same group when they start.
_CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
           "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_ENDS_PARAGRAPH = frozenset(("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                             "nav ol p pre section table ul").split())


@dataclass
class Element:
    """An element that holds text: its parent's number, its tag with the words of class, id and role, and its text's length."""

    parent: int
    names: frozenset[str]
    size: int = 0


@dataclass
class Block:
    """One piece of text, the number of the element it is in, and how much of it is linked."""

    text: str
    element: int
    linked: int = 0


@dataclass
class _Page:
    elements: list[Element] = field(default_factory=lambda: [Element(-1, frozenset())])
    blocks: list[Block] = field(default_factory=list)
    # Tag and element number of the open elements, and how often each tag is among them.
    open: list[tuple[str, int]] = field(default_factory=lambda: [("", 0)])
    tags: Counter = field(default_factory=Counter)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def start(self, tag: str, rest: str) -> None:
        words = {f".{word}" for value in _NAMED.findall(rest) for name in value.lower().strip("\"'").split()
                 if not _STATE.fullmatch(name) for word in _NAME.findall(name)}
        self.elements.append(Element(self.open[-1][1], frozenset(words | {tag})))
        self.open.append((tag, len(self.elements) - 1))
        self.tags[tag] += 1

    def flush(self) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            if text:
                self.blocks.append(Block(text, self.open[-1][1], self.linked))
            self.parts, self.linked = [], 0

    def close(self, names: tuple[str, ...]) -> None:
        """Ends the innermost open element of these names and all within it."""
        if not any(self.tags[name] for name in names):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at][0]
            if tag in names:
                self.tags.subtract(x for x, _ in self.open[at:])
                del self.open[at:]
                return
            if tag in ("table", "ul", "ol", "dl") and names[0] not in ("table", "ul", "ol", "dl", "p") and len(names) > 1:
                return


def leaf_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The blocks in page order (white space collapsed, references decoded, none empty) and all elements, parents first."""
    # Behind the last ">" nothing is markup, but for what was left open.
    state, at, last = _Page(), 0, page.rfind(">") + 1

    def text(part: str) -> None:
        if part:
            state.parts.append(part)
            state.linked += len(part) if state.tags["a"] else 0

    for match in _MARKUP.finditer(page, 0, last):
        text(page[at:match.start()])
        at = match.end()
        if match["note"] and not match["noted"] or match["raw"] and not match["closed"]:
            at = len(page)
            break
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            state.parts.append(" ")
        if tag not in _INLINE:
            state.flush()
        if match["end"]:
            state.close((tag,))
            continue
        if tag in _ENDS_PARAGRAPH and state.tags["p"]:
            state.close(("p",))
        elif tag in _CLOSES:
            state.close(_CLOSES[tag] if len(_CLOSES[tag]) > 1 else (tag,))
        if tag in _VOID or match["rest"].endswith("/") and tag in _INLINE:
            continue
        state.start(tag, match["rest"])
    text(page[at:].partition("<!--")[0])
    state.flush()
    for block in state.blocks:
        state.elements[block.element].size += len(block.text)
    for element in state.elements[:0:-1]:
        state.elements[element.parent].size += element.size
    return state.blocks, state.elements
