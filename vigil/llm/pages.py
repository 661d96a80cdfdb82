"""Main text of web pages, with the template of each site removed.

Elements that recur with equal content across many pages of a host are template.
Workers hash element subtrees, Spark counts them per host, and a second pass over
the pages deletes those above the limits along with menus, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Inside of a tag.  An unclosed tag ends before the next one, so no text is searched twice.
INSIDE = r"(?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+"
#: Comments, elements without readable text, declarations, and tags with quoted attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|iframe|textarea|select|head)\b{INSIDE}>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({INSIDE})>"
    r"|<[a-z/!?][^<>]*+>",
    re.S | re.I,
)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav header footer aside form button dialog menu".split())
ASIDE_NAME = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|"
    r"menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", re.I)
MAIN = {"article", "main"}
SHINGLE = 8
#: Rank of text outside any article or main element, after all text inside.
OUTSIDE = 1 << 30


def least_shingle(text: str) -> int:
    """The smallest hash of the text's word runs; a text with few changed words mostly has the same."""
    words = text.split()
    return min(xxhash.xxh64_intdigest(" ".join(words[i : i + SHINGLE])) for i in range(max(1, len(words) - SHINGLE + 1))) >> 1


def read_page(page: str | None, host: str, template: Container[int] = ()) -> tuple[str, set[tuple[int, int, bool]]]:
    """The main text without ``template`` elements, and the elements that may be template.

    Those come with their hash, what tells the page from others, and whether they are prose in an
    article.  Prose is told by the rest of the article, so that copies of one article count once, and
    other elements by the whole page.

    An article or main element is text even in an element named like a sidebar or menu, as
    layouts are.  Of several articles, those inside the fewest such elements are the page's.
    """
    seed, blocks, words, found = xxhash.xxh32_intdigest(host), [], [], []
    # Open elements: tag, where it starts, and blocks, characters, link characters, hidden and asides before it.
    stack: list[tuple[str, int, int, int, int, bool, int]] = []
    main = links = length = linked = at = asides = 0
    hidden = False
    page = page or ""

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append((asides if main else OUTSIDE, text))

    def close(end: int) -> None:
        nonlocal main, hidden, links, asides
        shown = not hidden
        tag, start, before, chars, link_chars, hidden, asides = stack.pop()
        main -= tag in MAIN
        links -= tag == "a"
        if shown and tag not in INLINE and tag not in MAIN and tag not in ("body", "html"):
            key = xxhash.xxh64_intdigest(page[start:end], seed) - (1 << 63)
            if template:
                if key in template:
                    del blocks[before:]
            else:
                is_prose = main and 2 * (linked - link_chars) <= length - chars
                found.append((key, before, len(blocks)) if is_prose else (key, 0, 0))

    for mark in MARKUP.finditer(page):
        if not hidden and at < mark.start():
            words.append(page[at : mark.start()])
            length += mark.start() - at
            linked += (mark.start() - at) * (links > 0)
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag or tag in INLINE and tag != "a":
            words.append(" " if tag == "br" else "")
            continue
        if tag not in INLINE:
            end_block()
        if mark[2]:
            if any(tag == x[0] for x in stack):
                while stack[-1][0] != tag:
                    close(mark.start())
                close(mark.end())
        elif tag not in EMPTY and not mark[4].endswith("/"):
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                close(mark.start())
            stack.append((tag, mark.start(), len(blocks), length, linked, hidden, asides))
            main += tag in MAIN
            links += tag == "a"
            if tag in MAIN:
                hidden, asides = False, 0 if tag == "main" else asides
            elif tag in ASIDE or tag != "body" and tag != "html" and ASIDE_NAME.search(mark[4]):
                hidden, asides = True, asides + 1
    if not hidden:
        words.append(page[at:])
    end_block()
    while stack:
        close(len(page))
    nearest = min((x for x, _ in blocks), default=OUTSIDE)
    text = "\n".join(text for x, text in blocks if x == nearest)
    return text, set() if template else told_apart(found, blocks, xxhash.xxh64_intdigest(page) >> 1)


def told_apart(found: list[tuple[int, int, int]], blocks: list[tuple[int, str]], page: int) -> set[tuple[int, int, bool]]:
    """Elements with the least shingle of the text outside their blocks, or with the page if they have none."""
    most = (1 << 63) - 1
    least = [least_shingle(text) if rank != OUTSIDE else most for rank, text in blocks] if any(b for _, _, b in found) else []
    before, after = list(accumulate(least, min, initial=most)), list(accumulate(reversed(least), min, initial=most))[::-1]
    return {(key, min(before[a], after[b]) if b > a else page, b > a) for key, a, b in found}


ELEMENT = pa.struct([("element", pa.int64()), ("told_by", pa.int64()), ("prose", pa.bool_())])


def _elements(pages: pa.Array, hosts: pa.Array) -> pa.Array:
    found = (read_page(p.as_py(), h.as_py())[1] for p, h in zip(pages, hosts, strict=True))
    return pa.array([[dict(zip(ELEMENT.names, e, strict=True)) for e in x] for x in found], pa.list_(ELEMENT))


def page_elements(page: str, host: str) -> Column:
    return F.arrow_udf(_elements, "array<struct<element: bigint, told_by: bigint, prose: boolean>>")(page, host)


def template_elements(pages: DataFrame, min_pages: int, min_share: float, min_prose_share: float) -> DataFrame:
    """Hashes of elements found on at least ``min_pages`` different pages and ``min_share`` of the pages of their host.

    Of prose in articles, ``min_prose_share`` is asked.
    """
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    elements = pages.select("host", F.inline(page_elements("html", "host"))).distinct()
    counts = elements.groupBy("host", "element").agg(F.count(F.lit(1)).alias("count"), F.bool_or("prose").alias("prose"))
    share = F.when(F.col("prose"), min_prose_share).otherwise(min_share)
    return counts.where(F.col("count") >= min_pages).join(sizes, "host").where(F.col("count") >= share * F.col("pages")).select("element")


def main_text(pages: DataFrame, *, url_col: str = "url", html_col: str = "html", result_col: str = "text",
              min_pages: int = 10, min_share: float = 0.1, min_prose_share: float = 0.3, max_shared: int = 1_000_000) -> DataFrame:
    """The pages with a column ``result_col`` of their main text, one line for each block.

    The text is that of the article or main element, or else of the whole body, without
    menus, headers, footers, sidebars, notices, adverts, forms, reader comments and
    elements that recur across the host (``min_pages``, ``min_share``; prose inside articles only if it is on
    ``min_prose_share`` of the pages, as letters and notices are).  Character references are decoded and white
    space becomes single spaces.  A null or empty page has an empty text; pages without
    address form one host; repeated rows get equal texts.

    Up to ``max_shared`` template elements go to every worker.  With more, each page is
    joined with its own.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    plain = pages.select(host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    template = template_elements(plain, min_pages, min_share, min_prose_share)
    few = template.limit(max_shared + 1).toArrow().column(0).to_pylist() if max_shared else [0]
    if len(few) <= max_shared:
        shared = pages.sparkSession.sparkContext.broadcast(frozenset(few))

        @F.arrow_udf("string")
        def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for page, hosts in batches:
                yield pa.array([read_page(p.as_py(), h.as_py(), shared.value)[0] for p, h in zip(page, hosts, strict=True)], pa.string())

        return pages.withColumn(result_col, text(F.col(html_col), host))

    @F.arrow_udf("string")
    def text_without(page: pa.Array, hosts: pa.Array, own: pa.Array) -> pa.Array:
        rows = zip(page, hosts, own, strict=True)
        return pa.array([read_page(p.as_py(), h.as_py(), set(t.as_py() or ()))[0] for p, h, t in rows], pa.string())

    key = F.md5(F.concat(host, F.lit("\n"), F.coalesce(F.col(html_col), F.lit(""))))
    elements = plain.select(F.md5(F.concat("host", F.lit("\n"), "html")).alias("__page"), F.inline(page_elements("html", "host")))
    own = elements.join(template, "element").groupBy("__page").agg(F.collect_set("element").alias("__template"))
    joined = pages.withColumn("__page", key).join(own, "__page", "left")
    return joined.withColumn(result_col, text_without(F.col(html_col), host, F.col("__template"))).drop("__page", "__template")
