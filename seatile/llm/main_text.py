"""The main text of web pages: what is left when markup, page furniture and site templates are gone.

Menus, adverts, notices and footers repeat across the pages of a site. Every element subtree is hashed
and counted in Spark, and subtrees that recur on many pages of their host, or of their section of it (the
first part of the path), are deleted. Parts
that HTML itself declares as furniture (``nav``, ``footer``, ``aside``, forms, scripts ...) or that their
class, id or role names as such go as well. Where a page marks its article (``article``, else ``main``),
the text comes from there, unless another part of the page holds more than twice as much of what is left:
then the marked ones are teasers. Recurring boxes in an article are deleted too, but single paragraphs,
headings, quotes and list items are kept, because articles may quote each other.

Odd rows: null and empty pages have an empty text. A url without a host counts with the others of that
kind. Repeated rows and repeated ids are each extracted; pages with the same url or the same text count once
when subtrees are counted, so that copies of a page do not pass for a template. Broken markup is read as
browsers do in the common cases: unclosed paragraphs and list items end with the next one, stray end tags are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.session import materialize

# A subtree is part of the template from so many pages and such a share of the pages of its host or section on.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.05
# From so many pages of a host on, a box is part of the template whatever its share.
BOX_PAGES = 1_000

_TAG = re.compile(
    # Quotes enclose a value only where they follow its equals sign; elsewhere they are plain characters.
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S
)
_OPEN_TAG = re.compile("<[!?/a-zA-Z]")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[a-z]+")
# Names that say what an element has beside it or lacks, and what an article is about, not what it is.
_HAS = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*")
_ABOUT = re.compile(r"(?<!\S)(?:category|tag|topic|section)[-_]\S*")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements and names of page furniture. Those of the second kind may head an article.
FURNITURE = frozenset("head nav footer aside form button select dialog menu svg canvas object".split())
HEADERS = frozenset({"header"})
NAMES = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent notice notices nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar footer comment comments disqus related share sharing social "
    "newsletter subscribe popup modal login search pagination pager complementary contentinfo".split()
)
# Elements that hold one passage, which an article may share with others.
PASSAGES = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd tr td th caption figcaption address".split())
# A start tag on the left ends an open element on the right.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Element:
    __slots__ = ("tag", "dropped", "article", "part", "parent", "hashed", "digest")

    def __init__(self, tag: str, dropped: bool, article: int, part: int, parent: _Element | None) -> None:
        self.tag, self.dropped, self.article, self.part, self.parent = tag, dropped, article, part, parent
        self.hashed, self.digest = [tag], 0


def _is_furniture(tag: str, attributes: str, article: int) -> bool:
    if tag in FURNITURE or (tag in HEADERS and not article):
        return True
    if "=" not in attributes or tag in ("html", "body", "main"):
        return False
    names = _HAS.sub("", " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower())
    if tag == "article":
        return not NAMES.isdisjoint(_PART.findall(_ABOUT.sub("", names)))
    parts = _PART.findall(names)
    return not NAMES.isdisjoint(parts) or (not article and "header" in parts)


def read_blocks(html: str | None) -> list[tuple[str, int, list[int]]]:
    """Blocks of text outside page furniture: (text, part, subtree digests).

    The part is 0 outside marked elements, 1 in main, and from 2 on the number of the outermost article.
    """
    top = _Element("", False, 0, 0, None)
    open_, blocks, text, articles = top, [], [], 0

    def close_block() -> None:
        if text:
            joined = "".join(text)
            words = " ".join((unescape(joined) if "&" in joined else joined).split())
            if words:
                open_.hashed.append(words)
                if not open_.dropped:
                    blocks.append((words, open_))
            text.clear()

    def close(element: _Element) -> None:
        nonlocal open_
        close_block()
        while True:
            last, open_ = open_, open_.parent
            # The lowest bit tells boxes from single passages.
            last.digest = xxhash.xxh3_64_intdigest("\0".join(last.hashed)) >> 2 << 1 | (last.tag not in PASSAGES)
            open_.hashed.append(str(last.digest))
            if last is element:
                return

    def enclosing(tags: set[str], stop: frozenset[str]) -> _Element | None:
        element = open_
        while element.parent is not None and element.tag not in stop:
            if element.tag in tags:
                return element
            element = element.parent
        return None

    html, at = html or "", 0
    # Behind the last bracket no tag ends, so none is looked for there.
    end_of_tags = html.rfind(">") + 1
    if html.find("<!--", end_of_tags) < 0 and (cut := _OPEN_TAG.search(html, end_of_tags)):
        html = html[: cut.start()]
    while at < end_of_tags and (found := _TAG.search(html, at)):
        if found.start() > at:
            text.append(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or tag in INLINE:
            continue
        if found[1]:
            if element := enclosing({tag}, frozenset()):
                close(element)
            else:
                close_block()
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        close_block()
        if tag in VOID:
            continue
        ended = enclosing(_ENDS[tag], frozenset({"ul", "ol", "dl", "table"})) if tag in _ENDS else None
        if ended := ended or enclosing({"p"}, frozenset({"td", "th", "li", "div", "article", "section"})):
            close(ended)
        dropped = open_.dropped or _is_furniture(tag, found[3], open_.article)
        article = max(open_.article, {"article": 2, "main": 1}.get(tag, 0))
        part = open_.part
        if article > open_.article:
            articles += article == 2
            part = 1 + articles if article == 2 else 1
        open_ = _Element(tag, dropped, article, part, open_)
    text.append(html[at:])
    close_block()
    while open_ is not top:
        close(open_)

    read = []
    for words, element in blocks:
        digests, above = [], element
        while above.parent is not None:
            if above.tag not in ("html", "body") and not (above.article and above.tag in PASSAGES):
                digests.append(above.digest)
            above = above.parent
        read.append((words, element.part, digests))
    return read


def _site(url: str | None) -> tuple[str, str]:
    """Host and section of a url; pages at the top of a host are a section of their own."""
    try:
        split = urlsplit(url or "")
        section, below, _ = split.path.lstrip("/").partition("/")
        return split.hostname or "", section if below else ""
    except ValueError:
        return "", ""


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            pages = [read_blocks(html.as_py()) for html in part.column("html")]
            sites = [_site(url.as_py()) for url in part.column("url")]
            digests = [xxhash.xxh3_64_intdigest("\0".join(b[0] for b in blocks)) >> 1 for blocks in pages]
            keys = [
                xxhash.xxh3_64_intdigest(f"{url.as_py()}\0{html.as_py()}".encode("utf-8", "replace")) >> 1
                for url, html in zip(part.column("url"), part.column("html"))
            ]
            yield pa.record_batch({
                "key": pa.array(keys, pa.int64()),
                "page_id": part.column("page_id"),
                "url": part.column("url"),
                "host": pa.array([host for host, _ in sites], pa.string()),
                "section": pa.array([section for _, section in sites], pa.string()),
                "digest": pa.array(digests, pa.int64()),
                "texts": pa.array([[b[0] for b in blocks] for blocks in pages], pa.list_(pa.string())),
                "parts": pa.array([[b[1] for b in blocks] for blocks in pages], pa.list_(pa.int32())),
                "within": pa.array([[b[2] for b in blocks] for blocks in pages], pa.list_(pa.list_(pa.int64()))),
            })


def _main_part(blocks: list[tuple[str, int]]) -> str:
    """The text of all articles, of main or of the rest: the first whose largest part is half the page's largest."""
    sizes = Counter()
    for text, part in blocks:
        sizes[part] += len(text)
    largest = Counter()
    for part, size in sizes.items():
        largest[min(part, 2)] = max(largest[min(part, 2)], size)
    best = max((kind for kind, size in largest.items() if 2 * size >= max(largest.values())), default=0)
    return " ".join(text for text, part in blocks if min(part, 2) == best)


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for i in range(len(batch)):
            blocks = list(zip(batch["texts"][i].as_py(), batch["parts"][i].as_py()))
            if deleted := set(batch["deleted"][i].as_py() or ()):
                within = batch["within"][i].as_py()
                blocks = [b for b, digests in zip(blocks, within) if deleted.isdisjoint(digests)]
            texts.append(_main_part(blocks))
        yield pa.record_batch({
            "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
        })


def _distinct_pages(held: DataFrame) -> DataFrame:
    """One of all pages of a host that share their url or their text: rows (host, section, subtrees)."""
    page = F.min(F.struct("key", "digest", "section", "subtrees")).alias("page")
    address = F.when(F.col("host") == "", F.col("key")).otherwise(F.col("address")).alias("address")
    of_url = held.groupBy("host", address).agg(page).select("host", "page.*")
    return of_url.groupBy("host", "digest").agg(page).select("host", "page.section", "page.subtrees")


def _templates(counted: DataFrame, least_pages: int, share: float, box_pages: int) -> DataFrame:
    """Recurring subtrees (host, section, subtree) of the pages ``counted`` (host, section, subtrees)."""
    # Pages are summed per section before they move, so a busy host costs one row per section and subtree.
    sections = counted.groupBy("host", "section").agg(F.count("*").alias("section_pages"))
    hosts = sections.groupBy("host").agg(F.sum("section_pages").alias("host_pages"))
    in_section = (
        counted.select("host", "section", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "section", "subtree").agg(F.count("*").alias("in_section"))
    )
    in_host = in_section.groupBy("host", "subtree").agg(F.sum("in_section").alias("in_host")).where(F.col("in_host") >= least_pages)
    of_host = F.col("in_host") >= share * F.col("host_pages")
    of_section = (F.col("in_section") >= least_pages) & (F.col("in_section") >= share * F.col("section_pages"))
    frequent_box = (F.col("in_host") >= box_pages) & (F.col("subtree") % 2 == 1)
    return (
        in_section.join(in_host, ["host", "subtree"]).join(sections, ["host", "section"]).join(hosts, "host")
        .where(of_host | of_section | frequent_box).select("host", "section", "subtree")
    )


def main_text(
    pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE, box_pages: int = BOX_PAGES
) -> DataFrame:
    """Per page (page_id, url, html): its main text, blocks in page order joined by one space."""
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        _read_pages,
        "key bigint, page_id bigint, url string, host string, section string, digest bigint, texts array<string>, "
        "parts array<int>, within array<array<bigint>>",
    )
    # Pages are read twice, first for their subtrees only, because storing all texts in between takes more disk.
    held = materialize(read.select(
        "key", "host", "section", "digest", F.xxhash64("url").alias("address"),
        F.array_distinct(F.flatten("within")).alias("subtrees"),
    ))
    templates = _templates(materialize(_distinct_pages(held)), template_pages, template_share, box_pages)
    subtrees = held.select("key", "host", "section", F.explode("subtrees").alias("subtree"))
    # Written first, so that a short list is broadcast and the texts stay where they are.
    deleted = materialize(
        subtrees.join(templates, ["host", "section", "subtree"]).groupBy("key").agg(F.collect_set("subtree").alias("deleted"))
    )
    return (
        read.join(deleted, "key", "left").select("page_id", "url", "texts", "parts", "within", "deleted")
        .mapInArrow(_join_blocks, "page_id bigint, url string, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
