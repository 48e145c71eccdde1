"""The main text of web pages, found from how text is spread over their blocks.

Markup is stripped first: scripts, styles, menus, forms, adverts, notices,
comments and other elements that HTML or their class names mark as no part of
the article go with it.  What is left is a list of blocks (paragraphs,
headings, list items and so on).  Their lengths are summed over a sliding
window.  Where the sum surges, the article begins; where it dives to next to
nothing, the article ends; the text between is kept.  Link texts outside an
article element count as no text, so that lists of links don't look like prose.
What else stands in the same container as the article's text belongs to it,
links too.

Marks are hints that the distribution can overrule.  Class names that can mean
anything ("related", "notice") leave out only elements without much text.  A form
or an element with a telling name that holds all text of the page is a wrapper,
not what it is called.  Article elements are the article only if the page's main
text is in them.

Character references are decoded, white space inside a block becomes one
space, and blocks are joined by line breaks.  Null, empty and textless pages
give an empty text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Blocks in the sliding window, and the characters in it that make a surge.
WINDOW = 3
SURGE = 150
#: Fewer characters in the window are a dive, unless an article element goes on.
DIVE = 30
#: Headings among so many first blocks of a stretch begin the article.
HEADING_WITHIN = 5

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never parsed as markup or never shown.
RAW_TAGS = frozenset("script style title textarea noscript template iframe svg canvas object select".split())
LEFT_OUT_TAGS = frozenset("nav footer aside menu dialog button".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr menu nav navbar navigation replies reply".split()
)
#: Names of elements that are left out unless much of the page's text is in them.
DOUBTFUL_NAMES = frozenset(
    "banner modal newsletter notice notices popup promo promotion recommended related responses share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar".split()
)
NOT_THE_THING_ITSELF = frozenset(["has", "no", "with", "without"])

#: Elements that needn't be closed: which open ones a new one ends, and what these can't be outside of.
_ROWS, _CELLS = ("tr", "td", "th"), ("td", "th")
ENDED_BY_NEXT = {
    "li": (("li",), ("ul", "ol", "menu", "table")),
    "dt": (("dt", "dd"), ("dl", "table")),
    "dd": (("dt", "dd"), ("dl", "table")),
    "td": (_CELLS, ("tr", "table")),
    "th": (_CELLS, ("tr", "table")),
    "tr": (_ROWS, ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ((*_ROWS, "thead", "tbody", "tfoot"), ("table",))),
}
NEED_NO_END = frozenset(["html", "body", "p", *ENDED_BY_NEXT])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Block elements that are part of a text; the others are containers of texts.
TEXT_TAGS = frozenset("address blockquote dl figcaption figure h1 h2 h3 h4 h5 h6 ol pre summary table ul".split()) | NEED_NO_END

#: Quoted values hold no "<" here, so that a quote left open costs no more than the way to the next tag.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^>]*)>", re.DOTALL
)
_BROKEN_OFF = re.compile(r"<[a-zA-Z/!?]")
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\shidden(?=[\s/=]|$)", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A number of no character, and zeros that don't count.
_NO_CHARACTER = re.compile(r"&#(?:0*[1-9][0-9]{7,}|[xX]0*[1-9a-fA-F][0-9a-fA-F]{6,});?")
_ZEROS = re.compile(r"(?<=&#)0{9,}(?=[0-9])")
_IMPRINT = re.compile(r"\s*(?:©|\(c\)|copyright\b|all rights reserved)", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Part:
    """An element that is marked as no part of the article, or an article element in one."""

    tag: str
    outer: Part | None
    mark: str
    first: int  # the blocks in it
    end: int | None = None
    left_out: bool = False
    left_out_if_closed: bool = False

    @property
    def doubtful(self) -> bool:
        return self.mark == "doubtful"


@dataclass(slots=True)
class Block:
    tag: str
    in_article: bool
    container: int
    part: Part | None
    texts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def unlinked(self) -> int:
        return max(0, len(self.text) - self.linked)


class OpenElements:
    """The elements that are open at a point of a page, and where each kind was opened last."""

    def __init__(self):
        self.stack: list[tuple[str, bool, int, Part | None]] = [("", False, 0, None)]  # tag, in an article, container, part
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks = [0]
        self.never_closed: set[str] = set()

    def innermost(self, *tags: str) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def open(self, tag: str, in_article: bool, container: int, part: Part | None) -> None:
        self.places[tag].append(len(self.stack))
        if tag in BLOCK_TAGS:
            self.blocks.append(len(self.stack))
        self.stack.append((tag, in_article, container, part))

    def close(self, place: int, n_blocks: int, by_own_tag: bool = False) -> None:
        """Close the element at a place of the stack and all in it."""
        while len(self.stack) > place:
            tag, _, _, part = self.stack.pop()
            self.places[tag].pop()
            if self.blocks[-1] == len(self.stack):
                self.blocks.pop()
            if part and part.end is None and part is not self.stack[-1][3]:
                part.end = n_blocks
            if tag not in NEED_NO_END and not (by_own_tag and len(self.stack) == place):
                self.never_closed.add(tag)

    def end_before(self, tag: str, n_blocks: int) -> None:
        """Close what a new element ends without a closing tag."""
        if tag in BLOCK_TAGS and self.places["p"]:
            self.close(self.innermost("p"), n_blocks)
        if tag in ENDED_BY_NEXT:
            ended, within = ENDED_BY_NEXT[tag]
            limit = self.innermost(*within)
            if places := [self.places[t][-1] for t in ended if self.places[t] and self.places[t][-1] > limit]:
                self.close(min(places), n_blocks)

    def end(self, tag: str, n_blocks: int) -> None:
        """Follow a closing tag, unless it closes nothing."""
        place = self.innermost(tag)
        if place and (tag in BLOCK_TAGS or place > self.blocks[-1]):
            self.close(place, n_blocks, by_own_tag=True)


def mark_of(tag: str, attributes: str, in_article: bool) -> str:
    """How an element is marked as no part of the article: "sure", "named", "doubtful" or ""."""
    if tag in LEFT_OUT_TAGS or (tag == "header" and not in_article):
        return "sure"
    if not attributes and tag == "form":
        return "named"
    if not attributes or tag in ARTICLE_TAGS and "comment" not in attributes.lower() or tag in ("html", "body"):
        return ""
    if _HIDDEN.search(attributes):
        return "sure"
    mark = "named" if tag == "form" else ""
    for name, *values in _ATTRIBUTE.findall(attributes):
        for value in "".join(values).split():
            parts = [part.lower() for part in _NAME_PARTS.findall(value)]
            if name.lower() == "role":
                if value.lower() in LEFT_OUT_ROLES:
                    return "sure"
            elif NOT_THE_THING_ITSELF.isdisjoint(parts):
                if not LEFT_OUT_NAMES.isdisjoint(parts):
                    mark = "named"
                elif not mark and not DOUBTFUL_NAMES.isdisjoint(parts):
                    mark = "doubtful"
    return mark


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page, without the elements that are no part of the article."""
    blocks: list[Block] = []
    parts: list[Part] = []
    elements = OpenElements()
    current = Block("", False, 0, None)
    at, links, containers = 0, 0, 0

    def add(text: str) -> None:
        if text:
            if "&" in text:
                text = unescape(_NO_CHARACTER.sub("\ufffd", _ZEROS.sub("", text)))
            current.texts.append(text)
            current.linked += len(text) * bool(links)

    def next_block(tag: str) -> None:
        nonlocal current
        current.text = " ".join("".join(current.texts).split())
        if current.text:
            blocks.append(current)
        current = Block(tag, *elements.stack[-1][1:])

    last = html.rfind(">") + 1  # a tag that begins behind it was broken off
    while tag := _TAG.search(html, at, last):
        add(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in RAW_TAGS:
            if not closing and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        is_block = name in BLOCK_TAGS
        if is_block:
            next_block("")
            links = 0
        elif name == "br":
            add(" ")
        elif name == "a":
            links = 0 if closing else 1
        if name in VOID_TAGS:
            continue
        if closing:
            if elements.places[name]:
                next_block(current.tag)
                elements.end(name, len(blocks))
                current = Block("" if is_block else current.tag, *elements.stack[-1][1:])
            continue
        elements.end_before(name, len(blocks))
        _, in_article, container, part = elements.stack[-1]
        mark = mark_of(name, tag[3], in_article)
        if mark or part and name in ARTICLE_TAGS:
            next_block(current.tag)
            part = Part(name if mark else "", part, mark, len(blocks))
            parts.append(part)
        elif not is_block and not elements.places[name]:
            continue  # only elements that are left out need their end found
        if is_block and name not in TEXT_TAGS:
            containers += 1
            container = containers
        elements.open(name, in_article or name in ARTICLE_TAGS, container, part)
        if is_block or mark:
            current = Block(name if is_block else current.tag, *elements.stack[-1][1:])
    rest = html[at:]
    cut = _BROKEN_OFF.search(rest)
    add(rest[: cut.start()] if cut else rest)
    next_block("")
    elements.close(1, len(blocks))
    leave_out(parts, blocks, elements.never_closed)
    return [block for block in blocks if not (block.part and block.part.left_out)]


def open_wrappers(parts: list[Part], blocks: list[Block]) -> None:
    """Unmark the elements that are marked by their names only, but hold all text of the page."""
    opened = True
    while opened:
        opened, outermost = False, {}
        for part in parts:  # outer ones come first
            outermost[part] = part.outer and outermost[part.outer] or (part if part.tag and not part.doubtful else None)
        held: dict[Part | None, int] = defaultdict(int)
        for block in blocks:
            held[block.part and outermost[block.part]] += block.unlinked
        if held.pop(None, 0) < DIVE:
            for part, length in held.items():
                if part.mark == "named" and length >= SURGE:
                    part.tag, opened = "", True


def leave_out(parts: list[Part], blocks: list[Block], never_closed: set[str]) -> None:
    """Decide which of the marked elements are left out; outer ones come first."""
    if not parts:
        return
    open_wrappers(parts, blocks)
    for part in parts:
        outer = part.outer
        part.left_out = bool(outer and outer.left_out) or bool(part.tag) and not part.doubtful
    lengths = [0 if block.part and block.part.left_out else block.unlinked for block in blocks]
    sums = window_sums(lengths)
    most = max(sums, default=0)
    much = max(1, min(SURGE, most), most / WINDOW)  # one block like the article's is enough
    peaks = [i for i, total in enumerate(sums) if total >= much]

    def holds_much(first: int, end: int) -> bool:
        if end - first <= WINDOW:
            return sum(lengths[first:end]) >= much
        i = bisect_left(peaks, first)
        return i < len(peaks) and peaks[i] <= end - WINDOW

    for part in parts:
        outer = part.outer
        own = bool(part.tag) and not (part.doubtful and holds_much(part.first, part.end))
        part.left_out_if_closed = bool(outer and outer.left_out_if_closed) or own and part.tag not in never_closed
        # An article in an element that was never closed isn't part of it.
        part.left_out = own or bool(outer and (outer.left_out if part.tag else outer.left_out_if_closed))


def window_sums(lengths: list[int]) -> list[int]:
    return [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]


def stretches(lengths: list[int], dive: int = 1) -> list[tuple[int, int]]:
    """Runs of blocks from a surge of the windowed sums to their next dive, as (first, end)."""
    sums = window_sums(lengths)
    surge, found, begin = min(SURGE, max(sums, default=0)), [], None
    for i, total in enumerate([*sums, 0]):
        if total >= dive and begin is None:
            begin = i
        elif total < dive and begin is not None:
            if max(sums[begin:i]) >= surge:
                own = [k for k in range(begin, i) if lengths[k] >= dive]
                found.append((own[0], own[-1] + 1))
            begin = None
    return found


def with_surroundings(blocks: list[Block], lengths: list[int]) -> list[Block]:
    """The stretches of text, and what else stands in their containers."""
    found = stretches(lengths, min(DIVE, max(lengths, default=0)) or 1)
    for n, (first, end) in enumerate(found):
        while first and blocks[first - 1].tag in HEADINGS:
            first -= 1
        found[n] = (first, end)
    inside = {i for first, end in found for i in range(first, end)}
    containers = {blocks[i].container for i in inside if lengths[i]}
    # Outside all containers (0) there are menus, too: lists of links there stay out.
    belongs = lambda b: b.container in containers and (b.container > 0 or b.unlinked > 0 or b.tag not in ("li", ""))
    starts = {first for first, _ in found}
    kept: list[Block] = []
    run: list[int] = []
    for i in range(len(blocks) + 1):
        if i < len(blocks) and (i in inside or belongs(blocks[i])):
            run.append(i)
            continue
        if run:
            begin = next((k for k, place in enumerate(run) if place in starts), 0)
            headings = [k for k, place in enumerate(run[: begin + HEADING_WITHIN]) if blocks[place].tag == "h1"]
            own = [blocks[place] for place in run]
            if headings and all(len(block.text) < DIVE for block in own[: headings[0]]):  # where the reader is, not what is told
                own = own[headings[0] :]
            while own and len(own[-1].text) < SURGE and _IMPRINT.match(own[-1].text):
                own.pop()
            kept += own
            run = []
    return kept


def main_text(html: str | None) -> str:
    """The article of a page as text, one line for each block."""
    blocks = blocks_of(html or "")
    marked = [len(block.text) if block.in_article else 0 for block in blocks]
    others = [0 if block.in_article else block.unlinked for block in blocks]
    if any(marked) and max(window_sums(marked)) >= max(window_sums(others)):
        kept = [block for first, end in stretches(marked) for block in blocks[first:end] if block.in_article]
    else:
        kept = with_surroundings(blocks, [block.unlinked for block in blocks])
    return "\n".join(block.text for block in kept)


def main_text_of(html: Column) -> Column:
    """The main text of each page in a column of HTML."""

    @F.arrow_udf(T.StringType())
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extracted(html)
