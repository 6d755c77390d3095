"""Web pages as trees of blocks: elements that hold blocks, and the text runs inside them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

#: Elements that don't part text; all others begin and end a block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
#: Elements without content; of these only hr parts text.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page, up to their end tag.
SKIPPED = frozenset("script style title textarea noscript template iframe svg math select object".split())
#: Elements that end where one of the named siblings begins, unless a new parent was opened.
ENDED_BY = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
CELLS = ("td", "th", "table", "button")
#: Elements nested deeper hang on the ancestor at this depth, as browsers do it.
DEEPEST = 500

_TAG = re.compile(
    r"""<(?:(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |(?P<note>!--)|[!?/][^>]*+>)""",
    re.VERBOSE,
)
_OPEN_QUOTE = re.compile(r"<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>[^>]*+)>")
_NOTE_END = re.compile(r"(?<=<!--)-?>|--!?>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)


@dataclass
class PageTree:
    """Nodes in page order, so that a parent comes before its children; node 0 is the page.

    ``signs`` are what a model sees of each node; ``texts`` has the text of those that are text
    runs.  ``marked`` are the nodes of elements with the attribute ``data-main``.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    signs: list[list[str]] = field(default_factory=lambda: [["page"]])
    texts: dict[int, str] = field(default_factory=dict)
    marked: set[int] = field(default_factory=set)

    def add(self, parent: int, signs: list[str]) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.signs.append(signs)
        return len(self.parents) - 1


def _element_signs(name: str, attributes: str) -> list[str]:
    signs = {f"<{name}>"}
    for names in _NAMES.findall(attributes):
        signs.update("." + word.lower() for word in _WORD.findall(names))
    if _HIDDEN.search(attributes):
        signs.add("hidden")
    return sorted(signs)


def _text_signs(name: str, text: str, linked: int) -> list[str]:
    """Length, share of linked characters, and whether the run ends like a sentence."""
    return [
        f"in {name}",
        f"length {len(text).bit_length()}",
        f"linked {min(4, 4 * linked // len(text))}",
        f"sentence {text[-1] in '.!?…:;。！？'}",
    ]


def parse(html: str | None) -> PageTree:
    """Read a page as browsers do, in time in proportion to its length.

    Missing and misplaced end tags are mended, character references decoded, and white space
    within a run of text becomes one space.  Unclosed comments, scripts and styles reach to the end.
    """
    html, tree = html or "", PageTree()
    stack: list[tuple[str, int]] = [("body", 0)]
    places: dict[str, list[int]] = defaultdict(list)
    pieces: list[str] = []
    in_link, linked, at = False, 0, 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            name, node = stack[-1]
            tree.texts[tree.add(node, _text_signs(name, text, min(linked, len(text))))] = text
        pieces.clear()
        linked = 0

    def close(names: tuple[str, ...], within: tuple[str, ...]) -> None:
        """End the innermost open element of these names, unless one of ``within`` is inside it."""
        last = max((places[n][-1] for n in names if places[n]), default=0)
        if last and last >= max((places[n][-1] for n in within if places[n]), default=0):
            end_run()
            while len(stack) > last:
                places[stack.pop()[0]].pop()

    while at < len(html):
        start = html.find("<", at)
        tag = None
        if start >= 0:
            tag = _TAG.match(html, start) or _OPEN_QUOTE.match(html, start)
        stop = len(html) if start < 0 else start if tag else start + 1
        if stop > at:
            piece = html[at:stop]
            pieces.append(unescape(piece) if "&" in piece else piece)
            linked += len(piece) if in_link else 0
        at = stop
        if not tag:
            continue
        at = tag.end()
        if tag.lastgroup == "note":
            end = _NOTE_END.search(html, at)
            at = end.end() if end else len(html)
            continue
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name in SKIPPED and not tag["end"]:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name == "br":
            pieces.append(" ")
        elif name in INLINE:
            in_link = not tag["end"] if name == "a" else in_link
        elif name in ("html", "head", "body") or (name in EMPTY and name != "hr"):
            continue
        elif tag["end"]:
            close((name,), () if name in CELLS or name == "tr" else CELLS)
            if name == "p":  # also parts text where none is open
                end_run()
        else:
            end_run()
            close(("p",), CELLS)
            if name in ENDED_BY:
                close(*ENDED_BY[name])
            if name != "hr":
                parent = stack[min(len(stack), DEEPEST) - 1][1]
                node = tree.add(parent, _element_signs(name, tag["attributes"]))
                places[name].append(len(stack))
                stack.append((name, node))
                if "data-main" in tag["attributes"]:
                    tree.marked.add(node)
    end_run()
    return tree
