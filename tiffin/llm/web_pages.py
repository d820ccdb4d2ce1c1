"""Main text of web pages by comparing each page with its nearest page on the same host.

Pages are sorted by host and URL path, so that neighbours come from one template.  The text
lines of a page are aligned with its neighbour's by a longest common subsequence; what both have
is the site's, not the page's, and goes.  Furniture whose wording changes from page to page
(menus, adverts, comments) is known by its markup.  Lines of an ``<article>`` or ``<main>``
element are the author's own: of those, only shared lines made of links go, because copies of an
article and quoted passages must survive.  Pages whose other lines are alike too are copies of each
other, and nothing is deleted from them.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.tables import read_table

#: Two pages are copies if their other lines share more of their words than this.
COPY_SHARE = 0.8

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>",
    re.S,
)
_CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)

RAW = frozenset("script style textarea title noscript template iframe svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary "
    "table tr ul".split()
)
FURNITURE = frozenset("aside button dialog footer form head menu nav select".split())
#: Words in a class, id or role that mark an element as furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice "
    "popup promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: Words that may stand beside these in the label of furniture inside an article.
PART_NAMES = frozenset(
    "area bar block box button buttons container form icons inner item items link links list panel post posts "
    "section slot thread top unit wrap wrapper".split()
)


@dataclass
class Line:
    """A block of text; ``own`` if inside an article, ``linked`` characters stand in links.  ``doubtful``
    if the article itself stands in an element that is named like furniture."""

    text: str
    own: bool
    linked: int
    doubtful: bool = False


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "article", "main") and not in_article:
        return False
    for value in _NAMES.findall(attributes):
        for label in value.strip("\"'").lower().split():
            words = re.split(r"[-_]+", label)
            if words[0] in ("with", "has", "no") or FURNITURE_NAMES.isdisjoint(words):
                continue
            if not in_article or (FURNITURE_NAMES | PART_NAMES).issuperset(words):
                return True
    return False


def page_lines(source: str) -> list[Line]:
    """The text blocks of a page in order, without furniture and markup.

    Character references are decoded and white space within a block becomes one space.
    Unclosed elements end with their parent, a paragraph also at the next block.
    """
    lines: list[Line] = []
    parts: list[str] = []
    linked = 0
    stack: list[str] = []
    open_tags: dict[str, int] = {}
    hidden = 0  # depth of the stack at which furniture begins, 0 if outside
    doubtful = 0  # the same for furniture known by its name only, once an article begins in it
    end = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                own = bool(open_tags.get("article") or open_tags.get("main"))
                lines.append(Line(text, own, linked, doubtful > 0))
            parts.clear()
        linked = 0

    def close(name: str) -> None:
        nonlocal hidden, doubtful
        while stack:
            top = stack.pop()
            open_tags[top] -= 1
            if top == name:
                break
        if len(stack) < hidden:
            hidden = 0
        if doubtful and not (open_tags.get("article") or open_tags.get("main")):
            hidden, doubtful = (doubtful if len(stack) >= doubtful else 0), 0

    source = _CUT_TAG.sub("", source)
    scan = _TAG.scanner(source)
    while tag := scan.search():
        if not hidden and tag.start() > end:
            parts.append(source[end : tag.start()])
            if open_tags.get("a"):
                linked += tag.start() - end
        end = tag.end()
        if not (name := tag[2]):
            continue
        name = name.lower()
        if name in RAW:
            if not tag[1]:
                closing = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(source, end)
                end = closing.end() if closing else len(source)
                scan = _TAG.scanner(source, end)
            continue
        if name in BLOCKS:
            if not hidden:
                flush()
            if not tag[1] and open_tags.get("p"):
                close("p")
        elif name in ("br", "td", "th") and not hidden:
            parts.append(" ")
        if name in VOID:
            continue
        if tag[1]:
            if open_tags.get(name):
                close(name)
            continue
        if name == "li" and open_tags.get("li") and stack[-1] not in ("ul", "ol", "menu"):
            close("li")
        in_article = bool(open_tags.get("article") or open_tags.get("main"))
        if hidden and name in ("article", "main") and not in_article and stack[hidden - 1] not in FURNITURE:
            hidden, doubtful = 0, hidden
        stack.append(name)
        open_tags[name] = open_tags.get(name, 0) + 1
        if not hidden and _is_furniture(name, tag[3], in_article):
            hidden = len(stack)
    if not hidden and end < len(source):
        parts.append(source[end:])
    flush()
    if any(x.doubtful for x in lines):
        sure = [x for x in lines if not x.doubtful]
        # An article in a doubtful place is the page's own only if nothing else could be.
        if any(x.own for x in sure) or 2 * sum(len(x.text) for x in sure) > sum(len(x.text) for x in lines):
            return sure
    return lines


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    The table of the usual dynamic programme is kept as one integer of bits per line of ``a``:
    a zero bit marks a line of ``b`` at which the common length grows.
    """
    both = set(a) & set(b)
    at = [i for i, x in enumerate(a) if x in both]
    b = [x for x in b if x in both]
    where: dict[str, int] = {}
    for j, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for i in at:
        grown = rows[-1] & where[a[i]]
        rows.append(((rows[-1] + grown) | (rows[-1] - grown)) & full)
    found, i, j = [], len(at), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append(at[i])
    return found[::-1]


def _are_copies(a: list[str], b: list[str]) -> bool:
    """Whether the lines that only one of two pages has are missing or alike."""
    both = set(a) & set(b)
    a, b = ({word for line in page if line not in both for word in line.split()} for page in (a, b))
    return not a or not b or len(a & b) > COPY_SHARE * len(a | b)


def main_text(lines: list[Line], neighbour: list[Line] | None) -> tuple[str, int]:
    """The page's text without lines that its neighbour has, and the number of lines deleted."""
    shared: set[int] = set()
    if neighbour:
        shared = set(common_lines([x.text for x in lines], [x.text for x in neighbour]))
        if _are_copies([x.text for x in lines], [x.text for x in neighbour]):
            shared = set()
    kept = [
        x for i, x in enumerate(lines)
        if i not in shared or (x.own and x.linked <= len(x.text) / 2)
    ]
    if any(x.own for x in lines):
        kept = [x for x in kept if x.own]
    return "\n".join(x.text for x in kept), len(shared)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): ``text``, ``n_chars``, ``n_shared``.

    Sorting by range splits a large host over many tasks; a page is compared with the page next
    to it in its task that has the same host and the longer common path.  A page alone on its
    host, or without a URL, is cleaned by its markup only.  NULL or empty html gives an empty
    text.  Repeated rows are copies of each other and keep their text.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    ordered = (
        pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
        .repartitionByRange("host", "path", "page_id")
        .sortWithinPartitions("host", "path", "page_id")
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = now = None
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            done = []
            for page_id, url, source, host, path in zip(*(c.to_pylist() for c in batch.columns)):
                after = (page_id, url, host, path, page_lines(source or ""))
                if now:
                    done.append(_compare(before, now, after))
                before, now = now, after
            yield _as_batch(done, batch.schema)
            schema = batch.schema
        if now:
            yield _as_batch([_compare(before, now, None)], schema)

    kind = pages.schema["page_id"].dataType.simpleString()
    return ordered.mapInArrow(
        clean, f"page_id {kind}, url string, text string, n_chars long, n_shared long"
    )


def _compare(before: tuple | None, page: tuple, after: tuple | None) -> tuple:
    page_id, url, host, path, lines = page
    near = [x for x in (before, after) if x and host and x[2] == host]
    best = max(near, key=lambda x: len(os.path.commonprefix([x[3], path])), default=None)
    text, shared = main_text(lines, best and best[4])
    return page_id, url, text, len(text), shared


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    kinds = [schema.field("page_id").type, pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)],
        ["page_id", "url", "text", "n_chars", "n_shared"],
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page in the ``pages`` table."""
    return extract_main_text(read_table(spark, root, "pages"))
