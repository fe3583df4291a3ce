"""Main text of web pages by a minimum cut.

A page is a row of text blocks. A classifier scores each block by its elements, names and
text; the cost of calling a block content or boilerplate becomes its link to the source or the
sink. Neighbours on the page, and neighbours under the same parent, are linked to each other,
as they mostly belong together. The cheapest cut of all these links labels the page.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from evidence_graph.llm.common import read

SKIPPED = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "head", "title", "textarea",
           "select", "button", "audio", "video", "map"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end an open one of the first kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}

# Log-odds of content that an element or a word in its class, id or role adds to all it holds.
ELEMENTS = {"article": 4.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "menu": -8.0, "dialog": -8.0,
            "header": -6.0}
NAMES = {
    3.0: "article articlebody content post entry story main maincontent body text prose",
    -8.0: "ad ads advert adverts advertisement banner sponsor sponsored promo promoted nav navbar navigation menu breadcrumb "
          "breadcrumbs pagination pager sidebar aside footer masthead topbar toolbar cookie cookies consent gdpr notice "
          "notification alert popup modal overlay newsletter subscribe signup login search share sharing social related "
          "recommended recommendations widget comment comments commentlist disqus discussion replies reply respond "
          "complementary contentinfo copyright disclaimer paywall toc tags skip hidden",
    -6.0: "header",
}
NAME_SCORES = {name: score for score, names in NAMES.items() for name in names.split()}
# Inline elements so named are left out of the block around them.
INLINE_NAMES = set("ad ads advert adverts advertisement sponsor sponsored promo promoted share sharing hidden skip".split())
# Words that go with the names above in an id. An id with any other word was made from a heading.
ID_WORDS = set("site page left right top bottom primary secondary box wrapper wrap container section area list form bar block "
               "inner outer panel column col row global local user id js the for".split())
# A class that begins so tells what is around or missing ("has-sidebar", "no-comments").
ABOUT_OTHERS = re.compile(r"^(has|no|with|without|not)[-_]", re.I)
TEXT_ELEMENTS = {"p": 1.0, "h1": 1.0, "h2": 0.5, "h3": 0.5, "blockquote": 1.0, "pre": 1.0, "figcaption": 0.5, "li": -0.5}
NEIGHBOUR, SIBLING = 0.6, 0.6


def _words(name: str) -> set[str]:
    return set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - {""}


def _names(tag: str, attributes: list[tuple[str, str | None]]) -> set[str]:
    found = set()
    for key, value in attributes:
        if key in ("class", "role") and value:
            found |= set().union(*(_words(c) for c in value.split() if not ABOUT_OTHERS.match(c)))
        elif key == "id" and value and not re.fullmatch("h[1-6]", tag) and not ABOUT_OTHERS.match(value):
            words = _words(value)
            found |= words if words <= NAME_SCORES.keys() | ID_WORDS else set()
        elif key == "hidden" or (key == "aria-hidden" and value == "true") or (
                key == "style" and re.search(r"display\s*:\s*none", value or "", re.I)):
            found.add("hidden")
    return found


class _Element(NamedTuple):
    """An open element. ``score`` counts all elements around a text, ``own`` only those from ``article`` on."""

    tag: str = ""
    score: float = 0.0
    own: float = 0.0
    number: int = 0
    article: int = 0        # the outermost article or main around it, 0 if there is none
    firm: bool = False      # boilerplate by an element or hidden, not just by a name
    skipped: bool = False


class _Block(NamedTuple):
    text: str
    score: float
    own: float
    links: float
    parent: int
    article: int


def _combined(around: float, own: float) -> float:
    """What is said of inner elements counts more: boilerplate stays so, content is said once."""
    return min(around, own) if own < 0 or around < 0 else max(around, own)


class _Blocks(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.blocks: list[_Block] = []
        self.text: list[str] = []
        self.linked = self.skipped = self.links = self.count = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            holders = [e for e in self.open if e.tag not in INLINE] or [_Element()]
            e = holders[-1]
            parent = holders[-2].number if len(holders) > 1 and e.tag in TEXT_ELEMENTS else e.number
            more = TEXT_ELEMENTS.get(e.tag, 0.0)
            self.blocks.append(_Block(text, e.score + more, e.own + more, min(1.0, self.linked / len(text)), parent, e.article))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag not in INLINE:
                self.text.append(" ")
            return
        if tag == "body":
            self.close({"head"})
        names = _names(tag, attrs) if tag not in ("html", "body") else set()
        skipped = tag in SKIPPED or (tag in INLINE and bool(names & INLINE_NAMES))
        if not skipped and not self.skipped and tag not in INLINE:
            self.flush()
            self.close({"p"} | CLOSES.get(tag, set()), {"table", "ul", "ol", "dl", "div", "section", "article", "main", "aside", "nav"})
        around = self.open[-1] if self.open else _Element()
        # An article's own header holds its title.
        titled = bool(around.article)
        said = 0.0 if tag == "header" and titled else ELEMENTS.get(tag, 0.0)
        firm = around.firm or said < 0 or "hidden" in names
        named = [NAME_SCORES[n] for n in names if n in NAME_SCORES and not (n == "header" and titled)]
        said = min([said, *named]) if min([said, *named]) < 0 else max([said, *named])
        self.count += 1
        begins = tag in ("article", "main") and not around.article
        score = _combined(around.score, said)
        own = score if firm or not (begins or around.article) else said if begins else _combined(around.own, said)
        self.skipped += skipped
        self.links += tag == "a"
        self.open.append(_Element(tag, score, own, self.count, self.count if begins else around.article, firm, skipped))

    def close(self, tags: set[str] | None = None, within: set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` lies further in."""
        if tags is None:
            super().close()
            self.flush()
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag in tags:
                for gone in self.open[k:]:
                    self.skipped -= gone.skipped
                    self.links -= gone.tag == "a"
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only drawings and formulas can be closed this way; other elements stay open.
        if tag not in ("svg", "math"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped and tag not in SKIPPED:
            self.close({tag}, SKIPPED)
            return
        if tag not in INLINE and tag not in SKIPPED:
            self.flush()
        self.close({tag})

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def _scored(blocks: list[_Block]) -> list[float]:
    """Log-odds of content by the elements around each block.

    What holds the page's main article is its layout, whatever it is named. That is the longest
    article, if it has more than twice the text of the longest one with no such name around it.
    """
    size: dict[int, int] = {}
    plain: set[int] = set()
    for b in blocks:
        if b.article and b.own >= 0:
            size[b.article] = size.get(b.article, 0) + len(b.text)
            if b.score >= 0:
                plain.add(b.article)
    main = max(size, key=size.__getitem__, default=0)
    forgiven = size.get(main, 0) > 2 * max((size[a] for a in plain if a != main), default=0)
    return [b.own if forgiven and b.article == main else b.score for b in blocks]


def text_score(text: str, links: float) -> float:
    """Log-odds of content from a block's length, sentence marks and share of link text."""
    words = text.count(" ") + 1
    return min(words, 40) / 20 - 0.5 + 0.5 * (text[-1] in ".!?…。\"'»”") - 4.0 * links


def minimum_cut(scores: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the source side of a least cut, by Dinic's maximum flow.

    A positive score is a link from the source, a negative one a link to the sink, with the
    score's size as its capacity.
    """
    n = len(scores)
    source, sink = n, n + 1
    ends: list[list[int]] = [[] for _ in range(n + 2)]
    to, room = [], []

    def add(a: int, b: int, forth: float, back: float) -> None:
        ends[a].append(len(to))
        ends[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, s in enumerate(scores):
        add(source, i, s, 0.0) if s > 0 else add(i, sink, -s, 0.0)
    for a, b, weight in links:
        add(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in ends[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        next_end, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                a = to[path[full] ^ 1]
                del path[full:]
            elif next_end[a] < len(ends[a]):
                e = ends[a][next_end[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    next_end[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                next_end[a] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The article's text: its blocks in page order, joined by one space; empty if there is none."""
    parser = _Blocks()
    # A page may be cut off inside a tag.
    parser.feed(re.sub(r"<[/!?a-zA-Z][^<>]*\Z", "", html or ""))
    parser.close()
    blocks = parser.blocks
    links, last = [(i, i + 1, NEIGHBOUR) for i in range(len(blocks) - 1)], {}
    for i, b in enumerate(blocks):
        if b.parent in last:
            links.append((last[b.parent], i, SIBLING))
        last[b.parent] = i
    content = minimum_cut([score + text_score(b.text, b.links) for score, b in zip(_scored(blocks), blocks)], links)
    return " ".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; a null page has an empty text."""
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(h) for h in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": text, "n_chars": [len(t) for t in text]})

    fields = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {fields['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(read(spark, tables_dir, "pages"))
