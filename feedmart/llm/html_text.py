"""Main text of web pages, found with wrappers inferred for each host.

A page is a tree of block elements.  The wrapper of a host is a union-free
expression over such trees: pages are aligned element by element, and where
they differ an element becomes optional, a row of like elements becomes a
repeated group, and differing text becomes a slot.  Wrappers of some pages
merge like pages do, so each task first folds its own pages.  The wrapper then
tells which part of a host's pages holds the article, and which text stands on
all of them and so belongs to none.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.components import keep
from feedmart.llm.words import slices
from feedmart.sources.tables import load

#: Comments, elements whose content is no markup, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|svg|iframe|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that stand within a block's text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag ends an open element of the same kind, up to one of the elements that can hold it.
CLOSES = {
    "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",),
}
ENDS_PARAGRAPH = frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 blockquote pre form hr section article aside header footer nav main figure address fieldset".split())
#: Elements, and words in class, id and role names, that hold no article text.
ASIDE = frozenset("nav header footer aside form button select menu dialog head object audio video canvas input".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies disqus footer header"
    " masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related reply replies search share sharing"
    " sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
MAIN = ("article", "main")
MAIN_NAMES = frozenset("article content entry main post story".split())
#: Text that all pages of a host share is left out from this number of pages on; fewer could be copies of one article.
LEAST_PAGES = 5


@dataclass
class Element:
    """A block element of a page, or of a wrapper where it may be optional or repeated."""

    key: str
    children: list[Element] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    #: Characters of text directly in it, and their checksum while all pages agree on it (else -1).
    size: int = 0
    text: int = 0
    #: Checksums of the texts that stand in such an element on every page, and the number of pages.
    common: frozenset[int] = frozenset()
    pages: int = 1
    order: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """The tree of block elements; ``order`` mixes child elements and raw text in page order."""
    root = Element("page")
    stack, tags, at = [root], ["page"], 0

    def close(tag: str, stops: tuple[str, ...] = ()) -> None:
        for i in range(len(tags) - 1, 0, -1):
            if tags[i] == tag:
                del stack[i:], tags[i:]
                return
            if tags[i] in stops:
                return

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            stack[-1].order.append(html[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if name == "br":
            stack[-1].order.append(" ")
        if not name or name in INLINE or name in VOID and name != "hr":
            continue
        if found[2]:
            close(name)
            continue
        if name in ENDS_PARAGRAPH:
            close("p", ("td", "th", "li", "article", "section", "div", "body", "blockquote"))
        if name in CLOSES:
            close(name, CLOSES[name])
        if name == "hr":
            continue
        words = sorted({w for v in _NAMES.findall(found[4] or "") for w in re.split(r"[^a-z]+", "".join(v).lower()) if w})
        child = Element(" ".join([name, *words]))
        stack[-1].order.append(child)
        stack[-1].children.append(child)
        stack.append(child)
        tags.append(name)
    if at < len(html):
        stack[-1].order.append(html[at:])
    return root


def own_text(e: Element) -> str:
    """The text directly in an element of a page."""
    return " ".join(" ".join(x for x in e.order if isinstance(x, str)).split())


def checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "replace")) if text else 0


def generalise(page: Element) -> Element:
    """A page as a wrapper: like neighbours become one repeated group."""
    joined = own_text(page)
    text = checksum(joined)
    out = Element(page.key, size=len(joined), text=text, common=frozenset([text] if joined else []))
    for child in map(generalise, page.children):
        if out.children and out.children[-1].key == child.key:
            out.children[-1] = align(out.children[-1], child, True)
            out.children[-1].repeated = True
        else:
            out.children.append(child)
    return out


def align(one: Element, other: Element, neighbours: bool = False) -> Element:
    """The least general expression for two elements of the same kind, from the same pages if they are neighbours."""
    a, b = one.children, other.children
    if [x.key for x in a] == [x.key for x in b]:
        children = [align(x, y, neighbours) for x, y in zip(a, b, strict=True)]
    else:
        # Longest common sequence of children; the others are optional, and like neighbours one group.
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a) - 1, -1, -1):
            for j in range(len(b) - 1, -1, -1):
                best[i][j] = 1 + best[i + 1][j + 1] if a[i].key == b[j].key else max(best[i + 1][j], best[i][j + 1])
        children, i, j = [], 0, 0
        while i < len(a) or j < len(b):
            if i < len(a) and j < len(b) and a[i].key == b[j].key:
                new, i, j = align(a[i], b[j], neighbours), i + 1, j + 1
            elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
                new, i = replace(a[i], optional=True), i + 1
            else:
                new, j = replace(b[j], optional=True), j + 1
            if children and children[-1].key == new.key:
                new = align(children[-1], new, True)
                new.repeated = True
                children[-1] = new
            else:
                children.append(new)
    return Element(
        one.key,
        children,
        one.optional or other.optional,
        one.repeated or other.repeated,
        one.size + other.size,
        one.text if one.text == other.text else -1,
        one.common | other.common if neighbours else one.common & other.common,
        max(one.pages, other.pages) if neighbours else one.pages + other.pages,
    )


def _dump(e: Element) -> list:
    return [e.key, e.optional, e.repeated, e.size, e.text, [_dump(c) for c in e.children], sorted(e.common), e.pages]


def _load(x: list) -> Element:
    return Element(x[0], [_load(c) for c in x[5]], x[1], x[2], x[3], x[4], frozenset(x[6]), x[7])


def _is_aside(e: Element) -> bool:
    return e.key.split(" ")[0] in ASIDE or bool(set(e.key.split(" ")[1:]) & ASIDE_NAMES)


def article_path(wrapper: Element) -> tuple[str, bool]:
    """Where a host's articles are, as the kinds of elements from the page down, and whether that is an article element.

    Elements that a page has once come before repeated ones, such as reader comments; then article
    elements, main elements and those named like one; then the one with the most varying text.
    Without any, it is the innermost element with most of the varying text.
    """
    found: dict[str, tuple[bool, int, int]] = {}
    sizes: dict[int, int] = {}

    def visit(e: Element, path: str, repeated: bool) -> int:
        tag, *names = e.key.split(" ")
        if tag in ASIDE:
            return 0
        repeated = repeated or e.repeated
        size = (e.size if e.text == -1 else e.size // 2) + sum(visit(c, f"{path}/{c.key}", repeated) for c in e.children)
        sizes[id(e)] = size
        rank = 2 if tag == MAIN[0] else 1 if tag == MAIN[1] or set(names) & MAIN_NAMES and not set(names) & ASIDE_NAMES else 0
        if rank and size:
            found[path] = max(found.get(path, (False, 0, 0)), (not repeated, rank, size))
        return size

    visit(wrapper, wrapper.key, False)
    if found:
        return max(found, key=found.get), True
    at, path = wrapper, wrapper.key
    while inner := [c for c in at.children if 2 * sizes.get(id(c), 0) > sizes[id(at)]]:
        at = inner[0]
        path += f"/{at.key}"
    return path, False


def shared_texts(wrapper: Element) -> list[str]:
    """Places and checksums of the texts that stand on every page of a host."""
    found: list[str] = []

    def visit(e: Element, path: str) -> None:
        if e.pages >= LEAST_PAGES and not e.optional:
            found.extend(f"{path} {text}" for text in sorted(e.common))
        for c in e.children:
            visit(c, f"{path}/{c.key}")

    visit(wrapper, wrapper.key)
    return found


def main_text(page: Element, article: str, is_element: bool, shared: frozenset[str] = frozenset()) -> str:
    """The text blocks of the page's article elements, or of the whole page if it has none.

    Names never remove the element at ``article`` or one around it.  Text that all pages share is
    left out, unless the page has no other.
    """
    kind = article.rsplit("/", 1)[-1]
    blocks: list[str] = []
    text: list[str] = []

    def end() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            blocks.append(block)

    def visit(e: Element, path: str, inside: bool, left_out: frozenset[str]) -> None:
        inside = inside or is_element and e.key == kind
        reads = inside and not (left_out and f"{path} {checksum(own_text(e))}" in left_out)
        end()
        for x in e.order:
            if isinstance(x, str):
                if reads:
                    text.append(x)
                continue
            tag, below = x.key.split(" ")[0], f"{path}/{x.key}"
            around = tag in ("html", "body") or f"{article}/".startswith(f"{below}/")
            if around or not _is_aside(x) or inside and tag == "header":  # an article's own heading
                visit(x, below, inside, left_out)
            else:
                end()
        end()

    for left_out in (shared, frozenset()) if shared else (shared,):
        for whole in (False, True) if is_element else (True,):
            visit(page, page.key, whole, left_out)
            if blocks:
                return "\n\n".join(blocks)
    return ""


def host_name(url: Column) -> Column:
    """The lower-case host of a url, or an empty string."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _fold_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of the task's pages."""
    wrappers: dict[str, Element] = {}
    for batch in batches:
        for part in slices(batch, "html"):
            for name, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist(), strict=True):
                page = generalise(parse(html or ""))
                wrappers[name] = align(wrappers[name], page) if name in wrappers else page
    n = len(wrappers)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(wrappers), pa.string()), pa.array([TaskContext.get().partitionId() % 64] * n, pa.int32()), pa.array([json.dumps(_dump(w)) for w in wrappers.values()], pa.string())],
        names=["host", "part", "wrapper"],
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows that follow each other and have the same host and part."""
    last, wrapper = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([last[0]], pa.string()), pa.array([0], pa.int32()), pa.array([json.dumps(_dump(wrapper))], pa.string())], names=["host", "part", "wrapper"]
        )

    for batch in batches:
        for name, part, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            new = _load(json.loads(text))
            if last == (name, part):
                wrapper = align(wrapper, new)
                continue
            if last:
                yield row()
            last, wrapper = (name, part), new
    if last:
        yield row()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Rows ``host``, ``wrapper`` (as JSON) from all pages; a host's pages are folded by task, then in 64 parts."""
    schema = "host string, part int, wrapper string"
    folded = pages.select(host_name(F.col("url")).alias("host"), "html").mapInArrow(_fold_pages, schema)
    for _ in range(2):
        folded = folded.repartition("host", "part").sortWithinPartitions("host", "part", "wrapper").mapInArrow(_merge, schema)
    return folded.select("host", "wrapper")


@lru_cache(256)
def _read_layout(layout: str) -> tuple[str, bool, frozenset[str]]:
    article, is_element, shared = json.loads(layout)
    return article, is_element, frozenset(shared)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            texts = [
                main_text(parse(html or ""), *_read_layout(layout)) for html, layout in zip(part.column("html").to_pylist(), part.column("layout").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each host's articles are, and the texts its pages share."""
    for batch in batches:
        wrappers = [_load(json.loads(w)) for w in batch.column("wrapper").to_pylist()]
        layouts = [json.dumps([*article_path(w), shared_texts(w)]) for w in wrappers]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(layouts, pa.string())], names=["host", "layout"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row per input row.

    Blocks stand in page order with an empty line between them; character references are
    decoded and white space within a block is one space.  Null and empty pages give an empty
    text.  Text that stands on every page of a host is left out if the host has at least five pages.
    Pages without a readable url share one wrapper.  Other columns are ignored.
    """
    layouts = keep(infer_wrappers(pages).mapInArrow(_layouts, "host string, layout string"), "page-layouts")
    named = pages.select("page_id", "url", "html", host_name(F.col("url")).alias("page_host"))
    return named.join(layouts, F.col("page_host") == F.col("host"), "left").select("page_id", "url", "html", "layout").mapInArrow(
        _extract, pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    )


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(load(spark, folder, "pages"))
