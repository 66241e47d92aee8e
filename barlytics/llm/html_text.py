"""The main text of web pages, by rules on blocks of text.

A page is read into blocks: what stands between two block-level tags. Elements
that are no article by their name or class (menus, adverts, forms, comments) are
left out at once. The other blocks are judged in two passes:

1. Long blocks by the share of stop words, and all by the share of linked text.
2. Short blocks, which those shares say little about, take the judgement of the
   nearest decided neighbour.

Pages may be malformed in any way; each is read once, in linear time.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.tables import read_table

#: Blocks of fewer characters are short.
SHORT = 80
#: A block with a larger share of linked characters is a menu.
LINKED = 0.5
#: Running text has at least this share of stop words.
STOP_WORDS = 0.15

#: The most frequent words of English, German, French and Spanish.
STOP = frozenset(
    "the of and to a in is that for it was on with as be at by this are from or have not an which but has they you were "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach bei "
    "le la les de des et en un une du que qui est dans pour pas au sur ne se ce il par plus avec sont "
    "el los las y del se una por con no su para es al lo como más pero sus".split()
)

#: Elements whose content is no markup; that of the last few is no text of the page either.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
MAIN = frozenset(["article", "main"])
#: Elements that never belong to an article, and headers, which do if they stand in one.
LEFT_OUT = frozenset("nav footer aside noscript template svg object canvas audio video button select datalist dialog menu search".split())
HEADERS = frozenset(["header", "masthead"])
#: Words in the class, id or role of elements that don't belong to an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "disclaimer discussion disqus feedback footer gdpr legal login menu modal nav navbar navigation newsletter notice notices notification pagination popup privacy promo promotion related "
    "recommended replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Elements that end where the next of their group begins in the same list or table.
ITEMS = {"li": "li", "dt": "dt", "dd": "dt", "td": "td", "th": "td", "tr": "tr", "option": "option"}
SCOPES = frozenset("ul ol dl table menu dir select".split())

_TAG = re.compile(r"""</?([A-Za-z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>""")
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|style)(?![\w-])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")
_COMMENT_END = re.compile(r"--!?>")
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in RAW}


class Element(NamedTuple):
    """An open element; what holds for it holds for all it contains."""

    name: str
    left_out: bool
    form: bool
    main: bool
    linked: bool
    items: dict[str, int]


class Block(NamedTuple):
    text: str
    linked: float
    main: bool


@lru_cache(maxsize=4096)
def _marks(attributes: str) -> frozenset[str]:
    """Words in an element's class, id and role that tell what it is for."""
    found = set()
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            found.add("hidden")
        elif name != "style":
            for label in value.split():
                parts = [p.lower() for p in _NAME_PART.findall(label)]
                # Such classes say what stands beside an element's text, as in "with-sidebar".
                if not {"has", "with", "no", "without"} & set(parts):
                    found |= set(parts) & (MARKS | HEADERS)
    return frozenset(found)


class _Page:
    """Reads one page's tags and texts in order and collects its blocks."""

    def __init__(self) -> None:
        self.open = [Element("", False, False, False, False, {})]
        self.count: dict[str, int] = {}
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.size = 0

    def text(self, raw: str) -> None:
        top = self.open[-1]
        if not raw or top.left_out or top.form:
            return
        text = unescape(raw) if "&" in raw else raw
        self.parts.append(text)
        letters = len(text) - text.count(" ")
        self.size += letters
        self.linked += letters * top.linked

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked / max(self.size, 1), self.open[-1].main))
        self.parts, self.linked, self.size = [], 0, 0

    def close(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.count[element.name] -= 1
        del self.open[depth:]

    def start(self, name: str, attributes: str) -> None:
        if name == "br":
            self.parts.append(" ")
        if name in BLOCKS:
            self.end_block()
            if self.count.get("p"):
                self.end("p")
        if name in VOID:
            return
        group = "a" if name == "a" else ITEMS.get(name)
        if group and group in self.open[-1].items:
            self.close(self.open[-1].items[group])
        top = self.open[-1]
        main = top.main or name in MAIN
        remembered = _marks if len(attributes) < 200 else _marks.__wrapped__
        marks = remembered(attributes) if attributes and name not in ("html", "body") else frozenset()
        if name in HEADERS:
            marks |= {name}
        # Some pages are one large form around everything.
        form = name == "form" or top.form and name not in MAIN
        left_out = top.left_out or name in LEFT_OUT or bool(marks - HEADERS if top.main or name in MAIN else marks)
        items = {} if name in SCOPES else top.items
        if group:
            items = {**items, group: len(self.open)}
        self.count[name] = self.count.get(name, 0) + 1
        self.open.append(Element(name, left_out, form, main, top.linked or name == "a", items))

    def end(self, name: str) -> None:
        if name in BLOCKS:
            self.end_block()
        if self.count.get(name):
            depth = len(self.open) - 1
            while self.open[depth].name != name:
                depth -= 1
            self.close(depth)


def blocks(html: str) -> list[Block]:
    """Blocks of text outside elements that are no article by their name or class."""
    page, at = _Page(), 0
    while at < len(html):
        tag = html.find("<", at)
        if tag < 0:
            break
        page.text(html[at:tag])
        after = html[tag + 1 : tag + 3]
        if after[:1].isascii() and after[:1].isalpha() or after[:1] == "/" and after[1:].isascii() and after[1:].isalpha():
            m = _TAG.match(html, tag)
            if not m:  # the page ends inside this tag
                at = len(html)
                break
            at, name = m.end(), m[1].lower()
            if after[0] == "/":
                page.end(name)
            elif name in RAW:
                end = _RAW_END[name].search(html, at)
                at = end.start() if end else len(html)
            else:
                page.start(name, m[2])
        elif html.startswith("<!--", tag):
            end = _COMMENT_END.search(html, tag + 2)
            at = end.end() if end else len(html)
        elif after[:1] in ("!", "?", "/") and after[:1]:
            at = html.find(">", tag) + 1 or len(html)
        else:
            page.text("<")
            at = tag + 1
    page.text(html[at:])
    page.end_block()
    return page.blocks


def _stop_share(text: str) -> float:
    found = _WORD.findall(text.lower())
    return sum(w in STOP for w in found) / max(len(found), 1)


def _judged(found: list[Block]) -> list[bool | None]:
    """First pass: whether a block is running text; None for short ones."""
    shares = [_stop_share(b.text) if len(b.text) >= SHORT else None for b in found]
    # Without any stop words the page is in another language, and length and links decide alone.
    known = any(s is not None and s >= STOP_WORDS for s in shares)
    return [False if b.linked > LINKED else None if s is None else b.main or not known or s >= STOP_WORDS for b, s in zip(found, shares)]


def _inherited(judged: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks follow the nearest decided one, and a good one if two are as near.

    Where nothing is decided, all are kept.
    """
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, value in enumerate(judged):
        last = (i, value) if value is not None else last
        before.append(last)
    out, last = [], None
    for i in range(len(judged) - 1, -1, -1):
        last = (i, judged[i]) if judged[i] is not None else last
        near = [(abs(i - at), not good) for at, good in filter(None, (before[i], last))]
        out.append(not min(near)[1] if near else True)
    return out[::-1]


def main_text(html: str | None) -> str:
    """The page's article: its blocks in order, with an empty line between them; empty for null and for pages without any."""
    if not html:
        return ""
    found = blocks(html)
    inside = [b for b in found if b.main and b.linked <= LINKED]
    if 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in found if b.linked <= LINKED):
        found = [b for b in found if b.main]
    return "\n\n".join(b.text for b, good in zip(found, _inherited(_judged(found))) if good)


def extracted(html: str = "html") -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in column], dtype=object)

    return text(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the ``pages`` table: page_id, url, text and n_chars. Repeated rows give equal rows."""
    texts = read_table(spark, folder, "pages").select("page_id", "url", extracted().alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
