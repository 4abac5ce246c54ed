"""Main text of web pages, without the template that a site repeats.

Pages are read as trees of block elements. Every subtree outside running text is hashed, and Spark
counts on how many different pages of the same host, and of the same section of it, each hash
occurs. Subtrees that recur on many of them are the site's template and are deleted; single headings
and paragraphs are not, as recipes all have "Ingredients". What a page marks itself as menu, header,
footer, sidebar, advert, notice, form or reader comment goes as well, even when its text changes on
every page; of pages with an `article` or `main` element, only that is read. Class names such as
`content-sidebar-wrap` also stand on wrappers of whole pages. So they never take an article along,
those of headers leave headings, and a page that would be left without any text is read without them.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from ..sources.tables import read_table

#: A subtree is template on a host or in a section where this share of the different pages have it, and so many.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.3, 5
#: Elements whose text is never read, and those that are boilerplate outside an article.
HIDDEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas",
          "select", "textarea", "button"}
BOILERPLATE = {"nav", "menu", "footer", "aside", "dialog"}
#: Words in a class, id or role that mark boilerplate, but not in `has-sidebar` or `no-sidebar`.
MARKS = (r"(?:^|\s|(?<!\bhas)(?<!\bwith)(?<!\bno)[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|"
         r"consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|footer|sidebar|widget|comments?|respond|disqus|"
         r"related|share|social|newsletter|subscribe|login|search)(?:$|[\s_-])")
MARKED = re.compile(MARKS, re.I)
#: Names of headers, whose headings may be a page's title, and the tags of headings.
HEADER, HEADINGS = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I), {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Hashes of all templates that are sent to every executor at most, and the keys that more of them are dealt over.
BROADCAST_HASHES, SALTS = 1_000_000, 16
#: Names of an `article` that is a reader's comment.
COMMENT = re.compile(r"(?:^|\s)comment(?:[_-](?:body|item|content|text|\d+))?(?:$|\s)", re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MAIN = {"article", "main"}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "td",
               "th", "figcaption", "caption", "summary"}
BLOCKS = TEXT_BLOCKS | MAIN | BOILERPLATE | {
    "form", "html", "body", "div", "section", "header", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot",
    "tr", "figure", "details", "fieldset", "address", "center", "hgroup"}
#: Start tags that end an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|object|svg|canvas|select|textarea|button|head)"
    r"(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)


class Element:
    """An open block element; once closed, its subtree's hash and text blocks."""

    __slots__ = ("tag", "skipped", "marked", "header", "main", "alone", "parts", "hash", "blocks")

    def __init__(self, tag: str = "", parent: Element | None = None, names: str = ""):
        self.tag, main, marked, alone = tag, 0, False, False
        if parent:
            main, marked, alone = parent.main, parent.marked, parent.alone
        #: How many articles and mains the element is in, itself included.
        self.main = main + (tag in MAIN)
        #: Skipped elements lose all their text, marked ones all but that of articles in them.
        self.skipped = (tag in BOILERPLATE or tag == "header" and not main
                        or tag == "article" and bool(main or marked) and bool(COMMENT.search(names)))
        named = bool(names) and tag not in MAIN | {"html", "body", "header"}
        self.marked = tag not in MAIN and (marked or tag == "form" or named and bool(MARKED.search(names)))
        #: Headers by name lose all but their headings; in an article, they hold its title and date.
        self.header = named and not main and bool(HEADER.search(names))
        #: If text outside articles goes unread; an article in a marked element may be a mere teaser.
        self.alone = alone or tag == "main" or tag == "article" and not main and not marked
        self.parts: list[str | Element] = []
        self.blocks: list[tuple[int, bool, str, str]] = []

    @property
    def can_be_template(self) -> bool:
        """A single heading or paragraph is content, however often it is used or quoted."""
        return self.tag not in MAIN | TEXT_BLOCKS | {"", "html", "body"}

    def close(self, template: frozenset[int] | set[int]) -> None:
        line, content = "", [self.tag]
        for part in [*self.parts, None]:
            if isinstance(part, str):
                line += part
                continue
            if line := " ".join(line.split()):
                self.blocks.append((self.main, self.alone, line, self.tag))
                content.append(line)
            if part:
                if self.blocks:
                    self.blocks += part.blocks
                else:
                    self.blocks = part.blocks
                content.append(str(part.hash))
            line = ""
        self.parts = [part for part in self.parts if isinstance(part, Element)]
        self.hash = xxhash.xxh64_intdigest("\0".join(content)) - (1 << 63)
        if self.skipped or self.can_be_template and self.hash in template:
            self.blocks = []
        elif self.marked:
            self.blocks = [block for block in self.blocks if block[0] > self.main]
        elif self.header:
            self.blocks = [block for block in self.blocks if block[0] > self.main or block[3] in HEADINGS]


def parse_page(page: str | None, template: frozenset[int] | set[int] = frozenset(), named: bool = True) -> Element:
    """The tree of a page's block elements, its text blocks without those of the template.

    Without `named`, class names, ids and roles tell nothing.
    """
    stack, at, page = [Element()], 0, page or ""

    def close_last() -> None:
        element = stack.pop()
        element.close(template)
        stack[-1].parts.append(element)

    for match in MARKUP.finditer(page):
        stack[-1].parts.append(html.unescape(page[at:match.start()]))
        at, tag = match.end(), (match["tag"] or "").lower()
        if tag == "br":
            stack[-1].parts.append(" ")
        if tag not in BLOCKS:
            continue
        if match["close"]:
            if any(element.tag == tag for element in reversed(stack)):
                while stack[-1].tag != tag:
                    close_last()
                close_last()
            continue
        while stack[-1].tag in ENDS.get(tag, {"p"}) or stack[-1].tag == "p":
            close_last()
        names = " ".join(name for found in ATTRIBUTE.findall(match["rest"]) for name in found if name) if named and match["rest"] else ""
        stack.append(Element(tag, stack[-1], names))
    stack[-1].parts.append(html.unescape(page[at:]))
    while len(stack) > 1:
        close_last()
    stack[0].close(template)
    return stack[0]


def main_text(page: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """Text blocks of a page in order, joined by two line breaks."""
    blocks = parse_page(page, template).blocks or parse_page(page, template, named=False).blocks
    only_main = any(alone for _, alone, *_ in blocks)
    return "\n\n".join(text for main, _, text, _ in blocks if main or not only_main)


def _page_hashes(batches):
    """`(host, section, page, subtree)` hashes of each page; the page itself counts as subtree 0."""
    for batch in batches:
        hosts, sections, pages, subtrees = [], [], [], []
        for host, section, page in zip(batch.column("host").to_pylist(), batch.column("section").to_pylist(),
                                       batch.column("html")):
            root = parse_page(page.as_py())
            found, rest = {0}, [root]
            while rest:
                element = rest.pop()
                rest += element.parts
                if element.can_be_template:
                    found.add(element.hash)
            hosts += [host] * len(found)
            sections += [section] * len(found)
            pages += [root.hash] * len(found)
            subtrees += found
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(sections, pa.int64()),
                                          pa.array(pages, pa.int64()), pa.array(subtrees, pa.int64())],
                                         ["host", "section", "page", "subtree"])


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """`(host, section, template)`: hashes of the subtrees that recur on a host's or a section's pages.

    Copies of a page count once, in one section. A list has at most twice the subtrees of one page
    over `share` entries.
    """
    hashes = pages.select("host", "section", "html").mapInArrow(
        _page_hashes, "host string, section long, page long, subtree long")
    counts = materialize(hashes.groupBy("host", "page", "subtree").agg(F.min("section").alias("section"))
                         .groupBy("host", "section", "subtree").agg(F.count("*").alias("n")), "subtree_counts")

    def recurring(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        totals = counts.where("subtree = 0").select(*keys, F.col("n").alias("pages"))
        return (counts.where((F.col("subtree") != 0) & (F.col("n") >= least)).join(totals, keys)
                .where(F.col("n") >= F.col("pages") * share).groupBy(*keys).agg(F.collect_list("subtree").alias(name)))

    whole = recurring(counts.groupBy("host", "subtree").agg(F.sum("n").alias("n")), ["host"], "of_host")
    parts = recurring(counts, ["host", "section"], "of_section")
    none = F.array().cast("array<long>")
    return (pages.select("host", "section").distinct().join(whole, "host", "left").join(parts, ["host", "section"], "left")
            .select("host", "section", F.array_union(F.coalesce("of_host", none), F.coalesce("of_section", none)).alias("template"))
            .where(F.size("template") > 0))


def extract_main_text(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """`(page_id, url, text)` of each page `(page_id, url, html)`.

    Null html and pages without main text give an empty string. Pages without a host in their url
    lose only what their own markup calls boilerplate. A host's sections are the folders that its
    paths begin with. Repeated rows are extracted each.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    section = F.xxhash64(F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*/([^/?#]*)/", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"), section.alias("section"))
    templates = materialize(site_templates(rows.where("host is not null"), share, least), "site_templates")
    keys = ["host", "section"]
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_HASHES:
        templates = F.broadcast(templates)
    else:
        # One section may hold most pages: deal them over several keys, each with a copy of the template.
        keys.append("salt")
        rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)))
        templates = templates.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))

    def extracted(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), set(template.as_py() or ()))
                     for page, template in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (rows.join(templates, keys, "left").select("page_id", "url", "html", "template")
            .mapInArrow(extracted, f"page_id {kind}, url string, text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
