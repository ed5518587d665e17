"""Main text of web pages, with the site's own template removed.

A page is read once into text blocks. Menus, headers, footers, sidebars, notices,
adverts, forms, scripts and reader comments are known by their elements, roles and class
names. What a site repeats without such names is found by counting: the subtree of every
other container is hashed, Spark counts on how many different pages of the host each subtree
stands, and subtrees that recur on many of them are deleted. Paragraphs are never deleted
for recurring, and copies of one page count once, so a popular article is no template.
Copies share the title element, all headings and the longest block, though a date or a
counter may differ; pages without headings are copies if their whole text is equal. A
template may supply some of these, such as a site name above the article. Pages that have
all three from it count as one.

If a page's articles hold most of the text of its ``main`` element, only they count, and in
the same way ``main`` stands for the whole page. A short article beside a longer text is a
teaser and replaces nothing. White space in a block becomes one space; blocks are joined by line feeds in page order.

Defined results: a null or empty page, or one without text, has an empty text; markup that
is cut off or never closed ends with the page; a null address counts as a host of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.llm.frames import stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*+)(?P<more2>[^>]*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)
    |(?P<text>[^<]++|<)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(class|id|role|style|itemprop|aria-hidden|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

CONTAINERS = frozenset("article main section div table ul ol dl figure details blockquote fieldset center".split())
BLOCKS = CONTAINERS | frozenset(
    "html body head p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption thead tbody tfoot pre hr address figcaption summary header hgroup".split()
)
SKIPPED = frozenset("nav footer aside form button dialog menu head canvas audio video map label".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar toolbar".split())
#: Words in class names and ids that mark what surrounds an article.
SKIPPED_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notices disclaimer nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments
    disqus replies reply respond share sharing social related recommended recommendations newsletter subscribe subscription
    signup login search popup modal overlay toolbar pagination pager paywall""".split()
)
#: Words that may stand beside these. With any other word a name says something else: ``related-work``, ``has-sidebar``.
BESIDE_WORDS = frozenset(
    """area articles bar block bottom box button buttons card cards col column form global group header icon icons inner inline item
    items left link links list main message outer panel popular post posts primary right secondary section site slot small
    sticky thread top unit widget widgets""".split()
)
#: The least part of the surrounding text that an ``article`` or ``main`` element must hold to stand for it.
LEAST_SHARE = 0.5
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
WORD = re.compile(r"[a-z]+")


def unwanted(tag: str, attributes: str) -> str | None:
    """Why an element holds no main text (``skip`` or ``comments``), or None."""
    if tag in SKIPPED:
        return "skip"
    if not attributes or tag in ("html", "body", "main"):
        return None
    for name, *values in NAMES.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and HIDDEN.search(value)):
            return "skip"
        if name == "role" and value in SKIPPED_ROLES:
            return "skip"
        if name in ("class", "id"):
            for label in value.split():
                words = set(WORD.findall(label))
                if tag == "article":
                    words = {label} & COMMENTS
                if words & SKIPPED_WORDS and words <= SKIPPED_WORDS | BESIDE_WORDS:
                    return "comments" if words & COMMENTS else "skip"
    return None


def digest_of(texts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(texts)) - (1 << 63)


def main_level(blocks: list[str], levels: list[int]) -> int:
    """The innermost level (0 the page, 1 ``main``, 2 ``article``) that holds most of the text around it."""
    sizes = [sum(len(text) for text, at in zip(blocks, levels) if at >= level) for level in range(3)]
    chosen = 0
    for level in (1, 2):
        if sizes[level] and sizes[level] >= LEAST_SHARE * sizes[chosen]:
            chosen = level
    return chosen


def read_page(html: str) -> tuple[list[str], list[tuple[int, int, int]], int]:
    """The text blocks of a page's main part, (hash, first block, block after the last) of its containers, and a hash that its copies share."""
    blocks: list[str] = []
    levels: list[int] = []
    headings: list[int] = []
    title = ""
    spans: list[tuple[str, int, int]] = []
    parts: list[str] = []
    opened: list[tuple[str, int, int]] = []
    level = 0
    skipped, why, depth = "", "", 0
    in_header = heading = False

    def flush() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text and (not in_header or heading):
                if heading:
                    headings.append(len(blocks))
                blocks.append(text)
                levels.append(level)

    for token in TOKEN.finditer(html):
        text = token["text"]
        if text is not None:
            if not skipped:
                parts.append(unescape(text))
            continue
        tag = token["tag"] or token["tag2"]
        if not title and (token["raw"] or "").lower() == "title":
            title = token[0]
        if not tag:
            continue
        tag = tag.lower()
        ends = bool(token["end"] or token["end2"])
        if skipped:
            if tag == skipped:
                depth += -1 if ends else 1
            # An article within an advert or menu shows that the latter was never closed.
            if depth == 0 or (not ends and tag in ("article", "main", "body") and why != "comments"):
                skipped = ""
            if skipped or ends:
                continue
        if ends:
            if tag in BLOCKS:
                flush()
            if tag == "header":
                in_header = False
            elif tag[0] == "h" and tag[1:].isdigit():
                heading = False
            elif tag in CONTAINERS and any(name == tag for name, _, _ in opened):
                while opened:
                    name, first, before = opened.pop()
                    spans.append((name, first, len(blocks)))
                    level = before
                    if name == tag:
                        break
            continue
        attributes = token["more"] or token["more2"] or ""
        reason = unwanted(tag, attributes)
        if reason or (tag == "header" and level < 2):
            if tag in BLOCKS or tag in SKIPPED:
                flush()
            skipped, why, depth = tag, reason or "skip", 1
            continue
        if tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            if tag == "header":
                in_header = True
            elif tag[0] == "h" and tag[1:].isdigit():
                heading = True
            elif tag in CONTAINERS:
                opened.append((tag, len(blocks), level))
                level = max(level, {"article": 2, "main": 1}.get(tag, 0))
    flush()
    spans += [(name, first, len(blocks)) for name, first, _ in opened]

    top = main_level(blocks, levels)
    kept = [k for k, at in enumerate(levels) if at >= top]
    place = {k: n for n, k in enumerate(kept)}
    containers = []
    for name, first, last in spans:
        if name not in ("article", "main") and first in place and last - 1 in place and first < last:
            containers.append((digest_of([name, *blocks[first:last]]), place[first], place[last - 1] + 1))
    texts = [blocks[k] for k in kept]
    named = [blocks[k] for k in headings if k in place]
    return texts, containers, digest_of([title, *named, max(texts, key=len)] if named else texts)


PARSED = "blocks array<string>, containers array<struct<subtree:bigint,first:int,last:int>>, original bigint"


def parse_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the blocks and containers of every page, and the hash ``original`` that its copies share."""
    kinds = pa.list_(pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [read_page(html or "") for html in part.column(2).to_pylist()]
                containers = [[dict(zip(("subtree", "first", "last"), c)) for c in held] for _, held, _ in found]
                blocks = pa.array([b for b, _, _ in found], pa.list_(pa.string()))
                originals = pa.array([original for _, _, original in found], pa.int64())
                columns = [part.column(0), part.column(1), blocks, pa.array(containers, kinds), originals]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "blocks", "containers", "original"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(parse, f"page_id {kind}, url string, {PARSED}")


def host_of(url: Column) -> Column:
    """The host of an address, or an empty string."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)), F.lit(""))


def template_subtrees(parsed: DataFrame, min_pages: int = 10, min_share: float = 0.05) -> DataFrame:
    """``page_id`` and the ``subtrees`` of it that belong to its site's template.

    A subtree belongs to it if it stands on ``min_pages`` different pages of the
    host and on ``min_share`` of them.
    """
    pages = parsed.select("page_id", host_of(F.col("url")).alias("host"), "original", "containers")
    held = pages.select("page_id", "host", "original", F.explode("containers.subtree").alias("subtree"))
    counts = held.select("host", "subtree", "original").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n_pages"))
    hosts = pages.select("host", "original").distinct().groupBy("host").agg(F.count("*").alias("n_all"))
    often = counts.where(F.col("n_pages") >= min_pages).join(hosts, "host").where(F.col("n_pages") >= min_share * F.col("n_all"))
    return held.join(often.select("host", "subtree"), ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("subtrees"))


def extract_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, with its length ``n_chars``."""
    parsed = stored(spark, parse_pages(pages), "page-blocks")
    templates = stored(spark, template_subtrees(parsed), "page-templates")
    joined = parsed.join(templates, "page_id", "left")
    cut = F.filter("containers", lambda c: F.coalesce(F.array_contains("subtrees", c["subtree"]), F.lit(False)))
    inside = lambda i: F.exists("cut", lambda c: (c["first"] <= i) & (i < c["last"]))
    left = F.when(F.size("cut") == 0, F.col("blocks")).otherwise(F.filter("blocks", lambda _, i: ~inside(i)))
    text = joined.withColumn("cut", cut).select("page_id", "url", F.array_join(left, "\n").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_text(spark, spark.read.parquet(f"{root}/pages.parquet"))
