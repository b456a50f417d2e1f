"""The main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a row of text blocks. Where a block stands in the page and what it
looks like give the cost of calling it content or boilerplate: the capacities of
its edges to the two terminals. Blocks next to each other, or in the same element,
are joined by edges that cost something to cut. The minimum cut is the labelling
with the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import text_function

#: Elements whose contents are never text.
SILENT = ("script", "style", "noscript", "template", "svg", "annotation-xml", "annotation", "iframe", "object", "title", "textarea",
          "select", "button")
#: Attributes up to a tag's end. Quotes that nothing closes are ordinary characters.
_ATTRIBUTES = r"(?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')?)*"
_PART = re.compile(
    r"<!--.*?(?:-->|(?P<comment>\Z))"
    r"|<(?P<silent>" + "|".join(SILENT) + r")\b" + _ATTRIBUTES + r">.*?(?:</(?P=silent)\s*>|(?P<rest>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>" + _ATTRIBUTES + r")>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL)
#: Elements within a line of text; all others start a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "nobr q s samp small span strike strong sub sup time tt u var wbr "
                   "math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
                   "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these kinds first.
ENDED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                 "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements and names in class, id or role that mark boilerplate or content.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
CONTENT_TAGS = frozenset(("article", "main"))
#: Names of lists whose items may be articles of their own, but not the page's.
LIST_NAMES = frozenset("comment comments commentlist complementary disqus recommended related replies reply responses "
                       "sidebar widget widgets".split())
#: Names that hold for every block in the element.
FIRM_NAMES = LIST_NAMES | frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising breadcrumb breadcrumbs consent contentinfo cookie "
    "cookies disclaimer footer gdpr masthead nav navbar navigation newsletter pagination popup promo promotion signup "
    "sponsor sponsored subscribe".split())
#: Names that may also stand for a topic or a layout: enough text that looks like content overrules them.
WEAK_NAMES = frozenset("banner header login menu modal notice search share sharing social toolbar".split())
#: Words that say nothing about an element whose name they are part of.
NEUTRAL_NAMES = frozenset("area bar block body bottom box container content form global inner item items layer left link "
                          "links list main overlay page primary reader readers right secondary section site slot text "
                          "thread top unit user users wrap wrapper".split())
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")
#: How far names speak against the blocks in an element.
NO_NAME, WEAK, FIRM, LIST = range(4)

#: Cost of a label against the evidence of elements, and of telling neighbours and siblings apart.
ELEMENT_COST, NEIGHBOUR_COST, SIBLING_COST = 8.0, 0.5, 0.5
#: Cost of text outside the article or main element of a page that has one; no block's looks outweigh it.
OUTSIDE_COST = 4.0


class Block(NamedTuple):
    """A block's text, its number of characters in links, the element around its own, and what these speak for.

    ``weak`` is the number of the element whose weak name speaks against the block, or 0.
    """

    text: str
    linked: int
    parent: int
    evidence: float
    weak: int = 0


class _Open(NamedTuple):
    tag: str
    number: int
    evidence: float
    named: int = NO_NAME
    weak: int = 0


def _named(attrs: str) -> int:
    """What the names of an element say. A name counts as a whole: ``has-sidebar`` is no sidebar, ``sidebar-left`` is one."""
    most = NO_NAME
    for _, value in _ATTRIBUTE.findall(attrs) if "=" in attrs else ():
        for name in value.strip("\"'").lower().split():
            parts = set(_NAME.findall(name)) - NEUTRAL_NAMES
            if parts and parts <= FIRM_NAMES | WEAK_NAMES:
                most = max(most, LIST if parts & LIST_NAMES else FIRM if parts & FIRM_NAMES else WEAK)
    return most


def _opened(tag: str, number: int, attrs: str, outer: _Open) -> _Open:
    """An element with what it and those around it speak for.

    Boilerplate elements hold for all inside. Names give way to an article or main
    element, except those of lists, whose items may be articles, and firm ones
    within content, such as a promotion's.
    """
    if outer.evidence < 0 or tag in BOILERPLATE_TAGS:
        return _Open(tag, number, -ELEMENT_COST)
    own = NO_NAME if tag == "body" else _named(attrs)
    if tag == "main" or (tag == "article" and own < LIST and outer.named < (FIRM if outer.evidence > 0 else LIST)):
        named = NO_NAME
    else:
        named = max(own, outer.named)
    weak = (outer.weak or number) if named == WEAK else 0
    return _Open(tag, number, ELEMENT_COST if tag in CONTENT_TAGS else outer.evidence, named, weak)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single."""
    out: list[Block] = []
    stack = [_Open("", 0, 0.0)]
    parts: list[str] = []
    number, link_start, linked, done = 0, None, 0, 0
    open_tags: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked, link_start
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            inside = linked + (sum(map(len, parts[link_start:])) if link_start is not None else 0)
            here = stack[-1]
            evidence = -ELEMENT_COST if here.named > WEAK else 0.0 if here.weak else here.evidence
            out.append(Block(text, inside, stack[max(len(stack) - 2, 0)].number, evidence, here.weak))
        parts.clear()
        linked, link_start = 0, None if link_start is None else 0

    # Without a ">" to come there is no tag to look for.
    for m in _PART.finditer(page, 0, page.rfind(">") + 1):
        if m.start() > done:
            parts.append(page[done:m.start()])
        done = m.end() if m["comment"] is m["rest"] is None else len(page)
        if not (tag := m["tag"]):
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                if link_start is not None:
                    linked += sum(map(len, parts[link_start:]))
                link_start = None if m["end"] else len(parts)
            continue
        close()
        if m["end"]:
            while open_tags[tag]:
                inner = stack.pop().tag
                open_tags[inner] -= 1
                if inner == tag:
                    break
            link_start = None
        elif tag not in EMPTY:
            if stack[-1].tag in ENDED_BY_NEXT.get(tag, ()):
                open_tags[stack.pop().tag] -= 1
            number += 1
            open_tags[tag] += 1
            stack.append(_opened(tag, number, m["attrs"], stack[-1]))
    parts.append(page[done:].partition("<!--")[0])
    close()
    return out


def content_cost(block: Block) -> float:
    """How much dearer it is to call a block boilerplate than content; negative if it looks like boilerplate."""
    share = min(block.linked / len(block.text), 1.0)
    looks = min(len(block.text), 200) / 100 - 3 * share - 0.5 + (block.text[-1] in ".!?…\"”»")
    return block.evidence + looks


def minimum_cut(costs: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of the minimum cut.

    ``costs`` are the capacities from the source (positive) or to the sink
    (negative). A node whose own capacity exceeds all its edges' together is on its
    terminal's side in every minimum cut, so only the others enter the flow network.
    """
    costs = list(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, c in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + c
    side: list[bool | None] = [None] * len(costs)
    ready = deque(range(len(costs)))
    while ready:
        i = ready.popleft()
        if side[i] is None and abs(costs[i]) > sum(near[i].values()):
            side[i] = costs[i] > 0
            for j, c in near[i].items():
                costs[j] += c if side[i] else -c
                del near[j][i]
                ready.append(j)
            near[i] = {}
    return _flow(costs, near, side) if None in side else side


def _flow(costs: list[float], near: list[dict[int, float]], side: list[bool | None]) -> list[bool]:
    """Label the open nodes by maximum flow along shortest paths."""
    room = {i: dict(near[i]) for i, s in enumerate(side) if s is None}
    supply = {i: max(costs[i], 0.0) for i in room}
    demand = {i: max(-costs[i], 0.0) for i in room}
    while True:
        came: dict[int, int] = {i: i for i in room if supply[i] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            if demand[i] > 1e-9:
                end = i
            for j, c in room[i].items():
                if c > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if end is None:
            return [i in came if s is None else s for i, s in enumerate(side)]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        amount = min(demand[end], supply[path[-1]], *(room[b][a] for a, b in zip(path, path[1:])))
        demand[end] -= amount
        supply[path[-1]] -= amount
        for a, b in zip(path, path[1:]):
            room[b][a] -= amount
            room[a][b] += amount


def main_text(page: str) -> str:
    """The content blocks of a page, one to a line."""
    found = blocks(page)
    edges = [(i - 1, i, NEIGHBOUR_COST) for i in range(1, len(found))]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING_COST))
        last[block.parent] = i
    # A weak name speaks once for its whole element, so its blocks share the cost.
    sharing = Counter(b.weak for b in found)
    outside = OUTSIDE_COST if any(b.evidence > 0 for b in found) else 0.0

    def cost(b: Block) -> float:
        return content_cost(b) - (ELEMENT_COST / sharing[b.weak] if b.weak else 0.0 if b.evidence else outside)

    keep = minimum_cut([cost(b) for b in found], edges)
    return "\n".join(b.text for b, k in zip(found, keep) if k)


_main_text = text_function(main_text, "string", pa.string())


def extract_main_text(pages: DataFrame, html_column: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of every page; empty for a page without any, or a null one."""
    return pages.withColumn(output, _main_text(F.col(html_column)))
