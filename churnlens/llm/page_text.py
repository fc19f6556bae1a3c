"""Main text of web pages, found by deducing the templates that pages of one host share.

Tokens of a page are its tags and its visible texts, each told apart by the elements
around it. Tokens that occur equally often on the same pages of a host form one
equivalence class. A class of several tokens, on enough pages with different
articles, is part of the host's template if a page has it in the usual order; pages
of another layout have other classes. Classes nest as elements do: the text of an
article is template text only if it comes with the article element itself, wherever
that is used, and otherwise fills its slot.

What the template leaves are the slots that the site fills. Element and class names
are a further check: they take out page furniture, such as menus with other links
on each page, and single out the article where a page marks it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PAGES = 3     # pages that a class of the template is on, at least
LEAST_SHARE = 0.05  # of the host's pages; bounds a template to the tokens of twenty pages
HOST_PARTS = 32     # parts in which the pages of a host meet its template

# Elements whose text is never part of the article.
_FURNITURE = {"aside", "button", "canvas", "footer", "head", "iframe", "menu", "nav", "noscript", "object",
              "script", "select", "style", "svg", "template", "textarea", "title"}
# Classes, ids and roles that name page furniture. Only whole names count: "has-sidebar" describes a page, it is not a sidebar.
_FURNITURE_NAMES = re.compile(
    r"(?:^|\s)(?:ads?(?:[_-](?:banner|box|container|slot|unit|wrapper))?|advert\w*|banner|breadcrumbs?|(?:(?:reader|user)[_-])?comments?(?:[_-](?:area|form|list|section))?|"
    r"cookies?(?:[_-](?:banner|bar|consent|notice))?|consent|disqus(?:_thread)?|masthead|menu|modal|"
    r"(?:(?:main|page|site)[_-])?(?:footer|menu|nav|navbar|navigation|sidebar)|newsletter(?:[_-](?:form|signup))?|notices?|popup|promo\w*|"
    r"related(?:[_-](?:articles|content|posts))?|share(?:[_-](?:bar|buttons|links))?|sharing|social(?:[_-](?:links|media|share))?|"
    r"sponsor\w*|subscribe|toolbar)(?:$|\s)", re.IGNORECASE)
_NEVER_FURNITURE = {"article", "body", "html", "main"}  # these hold the text, whatever they are called
_FRAMED = {"article", "h1", "main"}  # a form around one of these is the frame of the whole page
_BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
           "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre",
           "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "form"} | _FURNITURE
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_SKIPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>",
                      re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Element:
    """What an open element means for the text in it."""

    name: str = ""
    path: int = 0         # the names of the elements around it and its own, hashed
    hidden: bool = False  # page furniture
    form: int = 0         # number of the form it is in
    main: int = 0         # token of the main or article element it is in
    article: int = 0      # number of the outermost article it is in


@dataclass
class Block:
    text: str
    token: int
    within: Element


@dataclass
class Page:
    tokens: list[int] = field(default_factory=list)    # in page order
    blocks: list[Block] = field(default_factory=list)  # visible text


def _token(path: int, text: str) -> int:
    return xxhash.xxh64_intdigest(text, path) - (1 << 63)


def _open(name: str, names: str, outer: Element, token: int, number: int) -> Element:
    """The state inside an element that opens within outer; number tells it from the page's other elements."""
    header = name == "header" and not outer.main
    named = bool(names) and name not in _NEVER_FURNITURE and bool(_FURNITURE_NAMES.search(names))
    return Element(name, xxhash.xxh64_intdigest(name, outer.path), outer.hidden or header or named or name in _FURNITURE,
                   number if name == "form" else outer.form,
                   outer.main or (token if name in ("article", "main") else 0),
                   outer.article or (number if name == "article" else 0))


def _read_page(html: str) -> Page:
    page, text, frames = Page(), [], {0}
    opened = [Element()]

    def close_block() -> None:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined and not opened[-1].hidden:
            page.blocks.append(Block(joined, _token(opened[-1].path, joined), opened[-1]))
            page.tokens.append(page.blocks[-1].token)

    html = _SKIPPED.sub(" ", html)
    at = 0
    for number, tag in enumerate(_TAG.finditer(html), 1):
        text.append(html[at:tag.start()])
        at = tag.end()
        closing, name, rest = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        name = name.lower()
        if name == "br":
            text.append(" ")
            continue
        if name in _BLOCKS:
            close_block()
        if closing:
            if any(name == element.name for element in opened):
                while opened.pop().name != name:
                    pass
        elif name not in _VOID and not rest.rstrip().endswith("/"):
            if name in ("p", "li") and opened[-1].name == name:
                opened.pop()
            names = " ".join(filter(None, (a or b or c for a, b, c in _NAMES.findall(rest)))) if rest else ""
            page.tokens.append(_token(opened[-1].path, f"<{name} {names}>"))
            opened.append(_open(name, names, opened[-1], page.tokens[-1], number))
            if name in _FRAMED:
                frames.add(opened[-1].form)
    text.append(html[at:])
    close_block()
    page.blocks = [block for block in page.blocks if block.within.form in frames]
    return page


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct token of a page with its number of occurrences, and its first place after a hash of the page's text."""
    for batch in batches:
        hosts, pages, tokens, counts, places = [], [], [], [], []
        for host, page_id, html in zip(*(c.to_pylist() for c in batch.columns)):
            page = _read_page(html or "")
            content = [b.token for b in page.blocks if b.within.main] or [b.token for b in page.blocks]
            content_hash = (xxhash.xxh64_intdigest(repr(content)) >> 21) << 20
            found: dict[int, int] = {}
            for place, token in enumerate(page.tokens):
                if token not in found:
                    places.append(content_hash + min(place, (1 << 20) - 1))
                found[token] = found.get(token, 0) + 1
            hosts += [host] * len(found)
            pages += [page_id] * len(found)
            tokens += found.keys()
            counts += found.values()
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in (pages, tokens, counts, places))],
                                         ["host", "page", "token", "n", "place"])


def host_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per host, the classes of its template: `host`, `template`, an array of the tokens of each class in page order.

    A token's occurrence vector, its count on each page, is folded into one number,
    so classes form without gathering a host's pages. Classes found only on copies
    of one text are no template.
    """
    vectors = pages.mapInArrow(_page_tokens, "host string, page long, token long, n long, place long").groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count(F.lit(1)).alias("pages"),
        F.min("place").alias("place"), F.max("place").alias("last_place"))
    shared = vectors.filter((F.col("pages") >= least_pages) & (F.shiftright("place", 20) != F.shiftright("last_place", 20)))
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    return (shared.join(sizes, "host").filter(F.col("pages") >= least_share * F.col("host_pages"))
            .groupBy("host", "vector", "pages").agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("members"))
            .filter(F.size("members") > 1)
            .groupBy("host").agg(F.collect_list("members.token").alias("template")))


def _in_order(places: list[int]) -> list[int]:
    """Indexes of the longest rising part of places."""
    ends: list[int] = []   # the lowest last place of a rising part of each length
    lengths = []
    for place in places:
        lengths.append(bisect_left(ends, place))
        ends[lengths[-1]:lengths[-1] + 1] = [place]
    kept, length = [], len(ends) - 1
    for i in range(len(places) - 1, -1, -1):
        if lengths[i] == length and (not kept or places[i] < places[kept[-1]]):
            kept.append(i)
            length -= 1
    return kept[::-1]


def _template_classes(page: Page, template: list[list[int]]) -> dict[int, int]:
    """The page's tokens that belong to the template, with the number of their class."""
    first: dict[int, int] = {}
    for place, token in enumerate(page.tokens):
        first.setdefault(token, place)
    classes = {}
    for number, members in enumerate(template):
        if members[0] in first and all(token in first for token in members):
            classes.update((members[i], number) for i in _in_order([first[token] for token in members]))
    return classes


def _size(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _main_blocks(page: Page, template: list[list[int]]) -> list[Block]:
    """The blocks in the template's slots; of a page that marks its article, those in the article's slots."""
    classes = _template_classes(page, template)
    marked = [b for b in page.blocks if b.within.main]
    if not marked:
        return [b for b in page.blocks if b.token not in classes]
    articles: dict[int, list[Block]] = {}
    for block in marked:
        articles.setdefault(block.within.article, []).append(block)
    longest = max((n for n in articles if n), key=lambda n: _size(articles[n]), default=0)
    if 2 * _size(articles.get(longest, [])) > sum(_size(blocks) for n, blocks in articles.items() if n):
        marked = [b for b in marked if b.within.article in (0, longest)]  # the others are teasers
    slots = [b for b in marked if b.token not in classes or classes[b.token] != classes.get(b.within.main)]
    return slots if 2 * _size(slots) > _size(marked) else marked  # mostly repeated: a copy, not a template


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the text in the slots that hold the article."""
    for batch in batches:
        texts, templates = [], {}
        for i, (host, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
            if host not in templates:
                templates[host] = batch.column("template")[i].as_py() or []
            texts.append("\n\n".join(b.text for b in _main_blocks(_read_page(html or ""), templates[host])))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article text of every page (`page_id`, `url`, `html`), its blocks joined by blank lines.

    Returns `page_id`, `url` and `text`, one row per row of pages. A null or
    empty page has empty text; a page without a host, or of a host with fewer than
    LEAST_PAGES pages, has no template. Pages of a busy host are spread over HOST_PARTS tasks.
    """
    own = pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host"))
    templates = host_templates(own.filter("host <> ''").select("host", F.col("page_id").cast("long"), "html"))
    parts = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return (own.withColumn("part", F.pmod(F.xxhash64("url", "page_id"), F.lit(HOST_PARTS)).cast("int"))
            .join(parts, ["host", "part"], "left").select("page_id", "url", "host", "html", "template")
            .mapInArrow(_slots, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string"))
