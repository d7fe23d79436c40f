"""Main text of web pages by wrapper induction over the pages of one host.

A page is a small tree of its sections (``nav``, ``div``, ``article``, ...), each
with the text blocks that stand directly in it. Pages of one host and layout are
aligned with the tree of the first of them by simple tree matching. Sections that
say the same on different pages are the template, also within an article; those
whose text varies are slots for content. What a section is by name (a menu, an advert, comments)
decides where varying slots are not the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import stored
from eventide.sources.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[/!?]?[a-zA-Z](?:[^<>\"']|\"[^\"]*\"|'[^']*')*>", re.S)
NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9]*)")
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

SECTIONS = {"body", "header", "footer", "nav", "aside", "main", "article", "section", "div", "form", "dialog", "template"}
# Text in these is never shown, or is no text; their content is skipped up to the end tag.
RAW = {"script", "style", "noscript", "title", "textarea", "svg", "select", "button", "iframe", "object"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
}
NOT_CONTENT = {"header", "footer", "nav", "aside", "form", "dialog", "template"}
# Names in class, id or role that say that a section is not part of the article, unless it holds the article.
NOT_CONTENT_MARKS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "replies", "respond", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "ad-banner", "ad-container", "ad-slot", "comment-list", "comments-area", "cookie-banner", "cookie-notice", "main-menu", "nav-menu",
    "related-posts", "share-buttons", "site-footer", "site-header", "site-navigation", "social-links",
}
# Sections of these names hold articles of their own, such as readers' comments, below the page's article.
REPLY_PARTS = {"comment", "comments", "disqus", "replies"}  # the same as parts of names, such as user-comments
REPLIES = {"comment", "comments", "comment-list", "comments-area", "disqus", "related", "related-posts", "replies", "respond"}
ARTICLE = {"article", "main"}

BLOCKS = "array<struct<section: int, content: boolean, article: boolean, named: boolean, text: string>>"
_BLOCKS = pa.list_(pa.struct([("section", pa.int32()), *((flag, pa.bool_()) for flag in ("content", "article", "named")), ("text", pa.string())]))

LEAST_PAGES = 3
DEEPEST = 300  # sections nested deeper than this, as in pages full of unclosed tags, stand side by side in the tree
CONSTANT_SHARE = 0.9


@dataclass
class Section:
    """A section of a page: its kind, text blocks, inner sections, and the order of both."""

    kind: str
    content: bool
    article: bool
    blocks: list[tuple[int, str]] = field(default_factory=list)
    inner: list[Section] = field(default_factory=list)

    def walk(self) -> Iterator[Section]:
        yield self
        for section in self.inner:
            yield from section.walk()


def _kind(tag: str, token: str) -> tuple[str, set[str]]:
    """A section's tag and marks, and those of its names that speak against content."""
    marks = " ".join(filter(None, (x for m in MARKS.findall(token) for x in m))).lower() if "=" in token else ""
    names = NOT_CONTENT_MARKS.intersection(marks.split())
    for name in marks.split():
        first, *more = re.split("[-_]+", name)
        # has-comments and the like say something about a wrapper.
        if first not in ("has", "no", "with") and REPLY_PARTS.intersection([first, *more]):
            names.add("comments")
    return f"{tag}.{marks}" if marks else tag, names


def parse(html: str) -> Section:
    """The tree of sections; unclosed and stray tags are put up with.

    What holds the body or an article can be content, whatever its names say,
    and so can a form around most of the page's text.
    """
    lowered = html.lower() if "<button" in html or "<BUTTON" in html else ""
    root = Section("page", True, False)
    stack, tags, number, run, at = [root], ["page"], 0, [], 0
    skip = ""
    opened: list[tuple[Section, Section]] = []  # with the section around each
    named: list[tuple[int, Section]] = []  # open sections, with their depth, that only an article inside makes content
    found = False

    def close() -> None:
        nonlocal number
        text = " ".join(unescape("".join(run)).split())
        if text:
            stack[-1].blocks.append((number, text))
            number += 1
        run.clear()

    for token in TOKEN.finditer(html):
        if not skip:
            run.append(html[at : token.start()])
        at = token.end()
        name = NAME.match(token[0])
        if not name:
            continue
        tag, ends = name[1].lower(), token[0][1] == "/"
        if skip:
            if ends and tag == skip:
                skip = ""
        elif tag == "button" and not ends and lowered.find("</button", at) < 0:
            close()  # it never ends, so what follows isn't its label
        elif tag in RAW:
            skip = "" if ends or token[0].endswith("/>") else tag
        elif tag == "br":
            run.append(" ")
        elif tag in INLINE:
            pass
        elif tag not in SECTIONS:
            if tag == "head" and ends:
                run.clear()
            close()
        elif not ends:
            close()
            kind, names = _kind(tag, token[0])
            outer = stack[-1]
            section = Section(kind, tag not in NOT_CONTENT, outer.article or tag in ARTICLE)
            opened.append((section, outer))
            if tag == "body" or tag in ARTICLE:
                for _, holder in named:
                    holder.content = holder.kind.split(".")[0] not in NOT_CONTENT - {"form"}
                named.clear()
                found = found or tag in ARTICLE
            elif names or tag == "form":
                section.content = False
                if not (found and names & REPLIES):
                    named.append((len(stack), section))
            stack[min(len(stack), DEEPEST) - 1].inner.append(section)
            stack.append(section)
            tags.append(tag)
        else:
            close()
            if tag in tags:
                while tags.pop() != tag:
                    stack.pop()
                stack.pop()
                while named and named[-1][0] >= len(stack):
                    named.pop()
    if not skip:
        run.append(html[at:])
    close()
    forms = [s for s, _ in opened if not s.content and s.kind.split(".")[0] == "form"]
    if forms:
        whole = _text_size(root)
        for form in forms:
            form.content = 2 * _text_size(form) > whole
    for section, outer in opened:
        section.content = section.content and outer.content
    return root


def _text_size(section: Section) -> int:
    return sum(len(text) for s in section.walk() for _, text in s.blocks)


def match_trees(one: Section, two: Section) -> tuple[int, list[tuple[Section, Section]]]:
    """Simple tree matching: the most pairs of equal sections that keep order and nesting."""
    if one.kind != two.kind:
        return 0, []
    rows = [[(0, [])] * (len(two.inner) + 1)]
    for left in one.inner:
        row = [(0, [])]
        for k, right in enumerate(two.inner):
            size, pairs = match_trees(left, right)
            both = rows[-1][k]
            options = [rows[-1][k + 1], row[k]]
            if size:
                options.append((both[0] + size, both[1] + pairs))
            row.append(max(options, key=lambda o: o[0]))
        rows.append(row)
    size, pairs = rows[-1][-1]
    return size + 1, [(one, two), *pairs]


def _outline(section: Section) -> str:
    """A tree without its texts, in one string: kinds in brackets."""
    return f"{section.kind.translate(BRACKETS)}({''.join(map(_outline, section.inner))})"


def _layout(section: Section) -> str:
    """An outline in which neighbours of one layout count once, so that the lengths of lists don't matter."""
    inner = [name for name, _ in groupby(map(_layout, section.inner))]
    return f"{section.kind.translate(BRACKETS)}({''.join(inner)})"


BRACKETS = str.maketrans("()", "[]")


def _from_outline(outline: str) -> Section:
    root = Section("", True, False)
    stack = [root]
    for kind, bracket in re.findall(r"([^()]*)([()])", outline):
        if bracket == "(":
            stack[-1].inner.append(Section(kind, True, False))
            stack.append(stack[-1].inner[-1])
        else:
            stack.pop()
    return root.inner[0]


def aligned(outline: str, wrapper: str) -> dict[int, int]:
    """Which section of the wrapper each section of a page is aligned with; both are numbered from the root down."""
    if outline == wrapper:
        return {k: k for k in range(outline.count("("))}
    ours, theirs = _from_outline(outline), _from_outline(wrapper)
    number = {id(s): k for tree in (ours, theirs) for k, s in enumerate(tree.walk())}
    return {number[id(s)]: number[id(w)] for w, s in match_trees(theirs, ours)[1]}


def page_blocks(page: Section) -> list[dict]:
    """Text blocks in page order, each with the number of its section and what is known of that."""
    found = [(order, {"section": k, "content": s.content, "article": s.article, "named": s.kind.split(".")[0] in ARTICLE, "text": text})
             for k, s in enumerate(page.walk()) for order, text in s.blocks]
    return [block for _, block in sorted(found, key=lambda f: f[0])]


def main_text(blocks: list[dict], constant: set[int] = frozenset()) -> str:
    """Blocks of the article, in page order, joined by line breaks.

    An ``article`` or ``main`` section is content even where its own text repeats
    on other pages, but not the boxes in it that do, unless nothing else is in
    it. Without one, content is all that is neither template (the sections that
    are ``constant``) nor, by name, something else.
    """
    content = [b for b in blocks if b["content"]]
    article = [b for b in content if b["article"]]
    own = [b for b in article if b["named"] or b["section"] not in constant]
    return "\n".join(b["text"] for b in own or article or (b for b in content if b["section"] not in constant))


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every page's ``host``, ``layout``, ``outline`` and ``blocks`` instead of its ``html``; written, so that pages are parsed once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [parse(h or "") for h in batch.column(3).to_pylist()]
            blocks = [page_blocks(t) for t in trees]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], pa.array([crc32(_layout(t).encode()) for t in trees], pa.int64()),
                pa.array(map(_outline, trees), pa.string()), pa.array(blocks, _BLOCKS)],
                ["page_id", "url", "host", "layout", "outline", "blocks"])

    schema = "page_id long, url string, host string, layout long, outline string, blocks " + BLOCKS
    return stored(pages.select("page_id", "url", "host", "html").mapInArrow(read, schema), "pages")


def with_wrappers(parsed: DataFrame) -> DataFrame:
    """Add ``wrapper`` (an outline) and ``template`` (numbers of its constant sections) to parsed pages.

    Pages of a host and a layout share a wrapper, the tree of the first of
    them. Whether a section varies is decided by aggregation over all pages, so
    a host may have any number of them.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, layout, outline, wrapper, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                place = aligned(outline, wrapper)
                for section, held in groupby(sorted(blocks, key=itemgetter("section")), itemgetter("section")):
                    if section in place:
                        found.append((host, layout, place[section], crc32("\n".join(b["text"] for b in held).encode())))
            columns = list(zip(*found)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.int64()))],
                ["host", "layout", "section", "text"])

    key = ["host", "layout"]
    first = F.min(F.struct("page_id", "outline")).alias("first")
    wrappers = stored(parsed.groupBy(*key).agg(first).select(*key, F.col("first.outline").alias("wrapper")), "wrappers")
    joined = parsed.join(wrappers, key)
    sections = joined.select(*key, "outline", "wrapper", "blocks").mapInArrow(texts, "host string, layout long, section int, text long")
    same = sections.groupBy(*key, "section", "text").agg(F.count(F.lit(1)).alias("n"))
    shares = same.groupBy(*key, "section").agg(F.sum("n").alias("pages"), F.max("n").alias("same"))
    constant = shares.where((F.col("pages") >= LEAST_PAGES) & (F.col("same") >= CONSTANT_SHARE * F.col("pages")))
    return joined.join(stored(constant.groupBy(*key).agg(F.collect_set("section").alias("template")), "wrappers"), key, "left")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    A null or empty page has an empty text. Pages without a host in their
    address form one group. Repeated and null ids make no difference but for
    the choice of a layout's first page. Other columns are ignored, and an
    empty table gives no rows.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").alias("html"), _host(url_col).alias("host"),
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for outline, wrapper, template, blocks in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4, 5))):
                held = set(template or ())
                texts.append(main_text(blocks, {k for k, w in aligned(outline, wrapper).items() if w in held} if held else frozenset()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return with_wrappers(parsed_pages(rows)).select("page_id", "url", "outline", "wrapper", "template", "blocks").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, with its length."""
    out = extract_main_text(read_table(spark, tables_dir, "pages"))
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
