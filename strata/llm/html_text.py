"""Main text of web pages, with the template of their site removed.

Every element of a page that has text is hashed with all it contains.  Spark counts the hashes
over the pages of each host; a container (``div``, list, whole table) that is the same on at least 3 pages
of its host (menu, footer, notice) belongs to the template and is deleted, however many pages the host has.
Headings, paragraphs, items and cells recur by chance ("Summary", "Yes") and are never deleted by themselves.
Copies of a page count once.  Elements that hold no article text by their name (scripts, forms,
``nav``, a ``div`` of class ``ad``, reader comments) are deleted as well, since their text may differ
from page to page, but never one around the page's article.  What stands in an ``article`` element is kept even if other pages repeat it; ``main``
often holds the whole page, so repeated elements in it are deleted.

The text of each block has single spaces, blocks are joined by line ends, and character
references are decoded.  A null page gives an empty text; a null or odd url counts as a host of
its own kind.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

LEAST_PAGES = 3

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<!?[?]?(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.I | re.S)
# Elements whose content is not markup, and where each ends.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I)
        for tag in "script style noscript template iframe textarea svg title".split()}
_CONTAINERS = frozenset("div section ul ol dl table aside nav header footer form figure fieldset details center".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr img br".split())
_CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ARTICLE = frozenset(("article", "main"))
_BOILERPLATE_TAGS = frozenset("nav footer aside form button select menu dialog head".split())
# Whole classes, ids and roles: "has-sidebar" and "related-work" name other things than "sidebar" and "related".
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer menu nav "
    "navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe "
    "ad-banner ad-container ad-slot ad-wrapper comment-list comments-area comments-section cookie-banner cookie-consent "
    "cookie-notice main-menu main-nav nav-menu newsletter-signup page-footer related-articles related-posts share-buttons "
    "site-footer site-nav site-navigation social-links social-share".split())
_NEVER_BY_NAME = frozenset(("html", "body", *_ARTICLE, "h1", "h2", "h3", "h4", "h5", "h6"))  # ids of headings say what follows
_PAGE_PARTS = frozenset("nav header footer h1".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Element:
    """An element with its text and child elements in page order."""

    __slots__ = ("tag", "label", "parts")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.parts = tag, []
        self.label = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""

    def is_boilerplate(self, in_article: bool) -> bool:
        return (self.tag in _BOILERPLATE_TAGS or self.tag == "header" and not in_article
                or bool(self.label and self.tag not in _NEVER_BY_NAME and not _BOILERPLATE_NAMES.isdisjoint(self.label.lower().split())))


def parse(html: str) -> list[Element]:
    """All elements of the page, each after the one it stands in; end tags may be missing or misplaced."""
    stack, at = [Element("html")], 0
    elements = stack[:]
    while token := _TOKEN.search(html, at):
        if token.start() > at:
            stack[-1].parts.append(unescape(html[at:token.start()]))
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if tag in _RAW and not token[1]:
            if tag != "svg" or not token[3].endswith("/"):  # only elements of drawings may close themselves
                end = _RAW[tag].search(html, at)
                at = end.end() if end else len(html)
            continue
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag not in _INLINE:  # a new block ends an open paragraph or item, with what is open inside it
            ends = _CLOSES_ITSELF.get(tag, set()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    del stack[depth:]
                    break
                if stack[depth].tag not in _INLINE:
                    break
        element = Element(tag, token[3])
        stack[-1].parts.append(element)
        elements.append(element)
        if tag not in _VOID:
            stack.append(element)
    if at < len(html):
        stack[-1].parts.append(unescape(html[at:]))
    return elements


def element_hashes(elements: list[Element]) -> dict[int, int]:
    """A 64-bit hash of all an element contains, by its identity.

    Left out are elements without text, all but containers, articles with all they contain and stand in,
    ``main`` elements, and the page as a whole.
    """
    digests: dict[int, bytes] = {}
    kept: set[int] = set()
    inside: set[int] = set()
    for element in elements:
        if element.tag == "article" or id(element) in inside:
            inside.update(id(part) for part in element.parts if isinstance(part, Element))
    for element in reversed(elements):  # inner elements come first
        digest, has_text = hashlib.blake2b(f"{element.tag} {element.label}".encode("utf-8", "replace"), digest_size=8), False
        for part in element.parts:
            text = " ".join(part.split()).encode("utf-8", "replace") if isinstance(part, str) else digests.get(id(part), b"")
            has_text |= bool(text)
            digest.update(text)
            if id(part) in kept:
                kept.add(id(element))
        if element.tag in ("html", "body", *_ARTICLE):
            kept.add(id(element))
        if element.tag not in _CONTAINERS:
            inside.add(id(element))
        if has_text:
            digests[id(element)] = digest.digest()
    return {key: int.from_bytes(digest, "big", signed=True) for key, digest in digests.items()
            if key not in kept and key not in inside}


def kept_by_name(elements: list[Element]) -> set[int]:
    """Identities of the elements that neither are boilerplate by name nor stand in such an element.

    Elements around the page's article and forms around a whole page stay, whatever their names.  Comments and teasers
    are often articles too.  The page's own are those in the fewest elements that look like boilerplate.
    """
    places = {id(elements[0]): (0, 0, False)}  # the element around it, how many around it look like boilerplate, if in an article
    for element in elements:
        _, depth, in_article = places[id(element)]
        in_article |= element.tag in _ARTICLE
        for part in element.parts:
            if isinstance(part, Element):
                places[id(part)] = id(element), depth + part.is_boilerplate(in_article), in_article

    def add_with_all_around(keys: list[int], found: set[int]) -> None:
        for key in keys:
            while key and key not in found:
                found.add(key)
                key = places[key][0]

    holders: set[int] = set()
    for tag in ("body", *_ARTICLE):
        keys = [id(element) for element in elements if element.tag == tag]
        least = min((places[key][1] for key in keys), default=0)
        add_with_all_around([key for key in keys if places[key][1] == least], holders)
    around_parts: set[int] = set()
    add_with_all_around([id(element) for element in elements if element.tag in _PAGE_PARTS], around_parts)
    holders |= {id(element) for element in elements if element.tag == "form" and id(element) in around_parts}
    kept = {id(elements[0])}
    for element in elements[1:]:
        around, depth, _ = places[id(element)]
        if around in kept and (depth == places[around][1] or id(element) in holders):
            kept.add(id(element))
    return kept


def main_text(elements: list[Element], template: frozenset[int]) -> str:
    """The text of all blocks that are neither in the template nor boilerplate by name."""
    hashes = element_hashes(elements) if template else {}
    kept = kept_by_name(elements)
    blocks: list[list[str]] = [[]]
    # Elements still to be left are on the stack as None; an explicit stack bears any depth.
    todo: list[Element | str | None] = [elements[0]]
    while todo:
        part = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif id(part) in kept and hashes.get(id(part)) not in template:
            if part.tag not in _INLINE:
                blocks.append([])
                todo.append(None)
            todo += reversed(part.parts)
    texts = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(text for text in texts if text)


def _list_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, hashes, kept = [], [], []
        for row, html in enumerate(batch["html"]):
            elements = parse(html.as_py() or "")
            by_name, own = kept_by_name(elements), {}
            for key, value in element_hashes(elements).items():
                own[value] = own.get(value, False) or key in by_name
            rows += [row] * len(own)
            hashes += own
            kept += own.values()
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch["host"].take(rows), batch["page"].take(rows), pa.array(hashes, pa.int64()),
                                          pa.array(kept, pa.bool_())], names=["host", "page", "hash", "kept"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(parse(html.as_py() or ""), frozenset(template or ()))
                 for html, template in zip(batch["html"], batch["template"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], names=["id", "url", "text"])


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))


def page_templates(pages: DataFrame) -> DataFrame:
    """(host, page, template): hashes of the elements of a page that are on at least 3 pages of its host.

    Equal pages of a host count as one, since a page that was fetched several times is no template.
    """
    own = stored(pages.select("host", "page", "html").mapInArrow(
        _list_elements, "host string, page long, hash long, kept boolean"), "page-elements")
    common = (own.groupBy("host", "hash").agg(F.count_distinct("page").alias("pages"), F.max("kept").alias("kept"))
              .where((F.col("pages") >= LEAST_PAGES) & F.col("kept")).select("host", "hash"))
    # What goes by its name anyway counts as a repeat, but needs no place in a template.
    return (own.where("kept").join(common, ["host", "hash"], "left_semi")
            .groupBy("host", "page").agg(F.collect_set("hash").alias("template")))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``."""
    kind = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
                        host_of(F.col(url_column)).alias("host"), F.xxhash64(html_column).alias("page"))
    # Written first, so that Spark knows its size and sends small templates to the pages instead of shuffling them.
    templates = stored(page_templates(rows), "page-templates")
    texts = rows.join(templates, ["host", "page"], "left").select("id", "url", "html", "template")
    return (texts.mapInArrow(_extract, f"id {kind}, url string, text string")
            .withColumnRenamed("id", id_column).withColumnRenamed("url", url_column))
