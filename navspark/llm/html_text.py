"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text between block-level tags.  Each block has two
costs, one for calling it content and one for calling it boilerplate, from the tags and
names around it, its length and how much of it is links.  Neighbours in page order and
in the document tree pay for having different labels.  The cheapest labelling of the
whole page is a minimum cut between content and boilerplate, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_PAGES = 500
#: What a name adds to the cost of calling a block content; long text among content outweighs it.
NAME_COST = 2.0

#: Elements whose contents are never text of the page, and those that are read as raw characters.
SILENT = {"head", "script", "style", "template", "noscript", "svg", "math", "iframe", "object", "canvas", "select", "textarea", "button", "datalist", "title"}
#: All that can stand in a page's head; anything else ends it, as its end tag may be left out.
HEAD_CONTENT = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
}
#: Elements that hold boilerplate, and those that hold the article.
OUTER = {"nav", "footer", "aside", "form", "menu", "dialog", "address"}
INNER = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose ids are often made from the titles in them.
TITLED = {"section", *HEADINGS}
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PARAGRAPH_ENDS = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
    "table", "ul",
}

#: Words in class, id and role that name boilerplate or content.
_OUTER_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|recommend\w*|related|replies|reply|search|share|sharing"
    r"|sidebar|signup|skip|social|sponsor\w*|subscribe|subscription|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_INNER_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
#: Names that say what else a wrapper holds, such as "has-sidebar", and not what it is.
_BESIDE = re.compile(r"(?:^|(?<=\s))(?:has|hide|is|no|show|with|without)[_-]\S+", re.I)
#: Names of parts that may hold articles of their own, which aren't the page's.
_OTHER_ARTICLES = re.compile(r"(?:^|[\s_-])(?:comments?|promo\w*|recommend\w*|related|replies|reply|sponsor\w*)(?:$|[\s_-])", re.I)
_DISCUSSION = {"comments", "disqus_thread", "replies", "respond"}
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none", re.I)


@dataclass
class TextBlock:
    """Text between block-level tags, and what surrounds it."""

    text: str
    path: tuple[int, ...]
    outer: bool
    named: bool
    inner: bool
    heading: bool
    linked: int


@dataclass
class _Element:
    tag: str
    number: int
    outer: bool = False
    named: bool = False
    inner: bool = False
    silent: bool = False
    others: bool = False


@dataclass
class PageReader:
    """Cuts a page into text blocks; tolerates unclosed and stray tags."""

    blocks: list[TextBlock] = field(default_factory=list)
    _stack: list[_Element] = field(default_factory=lambda: [_Element("", 0)])
    _text: list[str] = field(default_factory=list)
    _linked: int = 0
    _count: int = 0

    def read(self, page: str) -> list[TextBlock]:
        at = 0
        while at < len(page):
            match = _TAG.search(page, at)
            self._add(page[at : match.start() if match else len(page)])
            if not match:
                break
            at = match.end()
            if match[2]:
                tag = match[2].lower()
                if match[1]:
                    self._close(tag)
                else:
                    self._open(tag, match[3])
                    if tag in RAW:
                        end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
                        at = end.start() if end else len(page)
        self._finish()
        return self.blocks

    def _add(self, raw: str) -> None:
        if self._stack[-1].tag == "head" and raw.strip():
            self._stack.pop()
        if raw and not self._stack[-1].silent:
            self._text.append(raw)
            if any(e.tag == "a" for e in self._stack[-4:]):
                self._linked += len(raw)

    def _finish(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        if text:
            around = [e for e in self._stack if e.tag not in INLINE]
            self.blocks.append(
                TextBlock(
                    text,
                    tuple(e.number for e in around),
                    around[-1].outer,
                    around[-1].named,
                    around[-1].inner,
                    around[-1].tag in HEADINGS,
                    self._linked,
                )
            )
        self._text, self._linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if self._stack[-1].tag == "head" and tag not in HEAD_CONTENT:
            self._stack.pop()
        if tag == "br":
            self._add(" ")
            return
        if tag not in INLINE:
            self._finish()
            ends = CLOSED_BY.get(tag, set()) | ({"p"} if tag in PARAGRAPH_ENDS else set())
            self._close_open(ends)
        if tag in VOID:
            return
        above = self._stack[-1]
        names = self._names(tag, attributes) if attributes else ""
        hidden = bool(attributes and _HIDDEN.search(attributes))
        whole = tag in {"html", "body", "main"}
        others = not whole and bool(_OTHER_ARTICLES.search(names))
        named = not whole and (others if tag == "article" else bool(_OUTER_NAME.search(names)))
        outer = tag in OUTER or (tag == "header" and not above.inner)
        article = tag == "main" or (tag == "article" and not named and not above.others)
        self._count += 1
        self._stack.append(
            _Element(
                tag,
                self._count,
                outer or (above.outer and not article),
                named or (above.named and not article),
                article or ((above.inner or bool(_INNER_NAME.search(names))) and not outer and not named),
                above.silent or tag in SILENT or (hidden and tag not in {"html", "body"}),
                others or (above.others and tag != "main"),
            )
        )

    def _names(self, tag: str, attributes: str) -> str:
        """The names that tell what an element is; ids made from titles in an article don't."""
        names = []
        for kind, *values in _NAMES.findall(attributes):
            value = "".join(values)
            titled = tag in TITLED and (self._stack[-1].inner or tag != "section")
            if kind.lower() != "id" or not titled or value.lower() in _DISCUSSION:
                names.append(value)
        return _BESIDE.sub("", " ".join(names))

    def _close_open(self, tags: set[str]) -> None:
        """Close elements that a new one ends implicitly, inline ones inside them too."""
        for depth in range(len(self._stack) - 1, 0, -1):
            tag = self._stack[depth].tag
            if tag in tags:
                del self._stack[depth:]
                return
            if tag not in INLINE:
                return

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self._finish()
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth].tag == tag:
                del self._stack[depth:]
                return
            if tag in INLINE and self._stack[depth].tag not in INLINE:
                return


def label_costs(block: TextBlock) -> tuple[float, float]:
    """What it costs to call a block content, and to call it boilerplate."""
    words = block.text.count(" ") + 1
    links = min(1.0, block.linked / max(len(block.text), 1))
    content = 0.4 + 2.0 * links
    boilerplate = 0.4 + 0.25 * log1p(words) * (1 - links) + 0.5 * block.heading
    if block.outer:
        content += 12.0
    elif block.named:
        content += NAME_COST
    elif block.inner:
        boilerplate += 8.0
    return content, boilerplate


def _smoothness(blocks: list[TextBlock]) -> Iterator[tuple[int, int, float]]:
    """Edges between neighbours on the page, and between neighbours under one parent."""
    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        if i:
            shared = sum(a == b for a, b in zip(block.path, blocks[i - 1].path))
            yield i - 1, i, 0.6 * shared / max(len(block.path), len(blocks[i - 1].path))
        parent = block.path[:-1]
        if last.get(parent, i - 1) != i - 1:
            yield last[parent], i, 0.4
        last[parent] = i


def minimum_cut(costs: list[tuple[float, float]], edges: Iterator[tuple[int, int, float]]) -> list[bool]:
    """Which nodes the cheapest labelling calls content.

    Node i pays ``costs[i][0]`` as content and ``costs[i][1]`` otherwise; an edge
    (i, j, c) costs c when its ends differ.  Shortest augmenting paths find the flow.
    """
    size = len(costs)
    source, sink = size, size + 1
    room: list[dict[int, float]] = [defaultdict(float) for _ in range(size + 2)]
    for i, (content, other) in enumerate(costs):
        through = min(content, other)
        room[source][i] = other - through
        room[i][sink] = content - through
        room[i][source] = room[sink][i] = 0.0
    for i, j, cost in edges:
        room[i][j] += cost
        room[j][i] += cost
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            node = queue.popleft()
            for other, free in room[node].items():
                if free > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if sink not in came:
            return [i in came for i in range(size)]
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str) -> str:
    """The article of an HTML page: its blocks in page order, joined by one space."""
    blocks = PageReader().read(page)
    content = minimum_cut([label_costs(b) for b in blocks], _smoothness(blocks))
    return " ".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the main text of each row's whole ``html``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, comments and
    markup are left out; character references are decoded and white space inside a
    block is one space.  NULL and empty pages, and pages without an article, have an
    empty text.  Other columns are ignored; repeated rows have a result each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_PAGES):
                part = batch.slice(start, BATCH_PAGES)
                texts = [main_text(page.as_py() or "") for page in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                    ["page_id", "url", "text"],
                )

    columns = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return columns.mapInArrow(run, "page_id bigint, url string, text string")
