"""Main text of web pages, found with a style tree per site.

Pages of one host share their template.  Merging their DOMs by element path
gives a tree in which every node knows how many pages have it and how its
content varies between them.  Content that is spread evenly over the pages
has an entropy near 1 and makes its node unimportant; content of one page
only makes it important.  Branches of low importance are cut from each page.

Elements that say what they are (navigation, adverts, forms, comments ...)
are cut without looking at other pages, unless the article is inside them:
then the word that marks them describes the page's layout.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.llm.words import slices
from monsoon.sources.tables import read_table

LEAST_PAGES = 5  # fewer pages of a host say nothing about a node
LEAST_IMPORTANCE = 0.3

# Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no main text, whatever their class.
SET_ASIDE = frozenset("aside audio button canvas dialog footer head iframe menu nav object select video".split())
# Words in class, id or role that mark an element as no main text.
MARKS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer form login menu modal nav navbar navigation newsletter notice notification popup promo promotion related search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# These mark a site's header; inside an article they belong to it.
HEADS = frozenset("header masthead".split())
ARTICLES = frozenset("article main".split())
# Words in the class or id of the whole page describe its layout, those of a paragraph its subject.
UNMARKED = frozenset("html body p".split())
# An element that starts while one of these is open ends that one first.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|math|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*)>"""
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# The attribute itself, not the word in a class or style.
_HIDDEN = re.compile(r"""^(?:[^"']|"[^"]*"|'[^']*')*?(?:(?<![^\s"'])hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|(?<![^\s"'])style\s*=\s*(?:"[^"]*|'[^']*)\bdisplay\s*:\s*none)""", re.I)
_IN_ARTICLE = re.compile(r"/(?:article|main)(?=[/.]|$)")
_CAPTION = re.compile(r"/h[1-6](?=[/.]|$)|\.(?:author|byline|date|headline|meta|published|subtitle|time|title|updated)(?=[/.]|$)")
# A longer element path is kept as a hash: unclosed elements can nest without end.
LONGEST_PATH = 2_000
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """Blocks of a page that may be main text, in order: element path and text."""
    page = page or ""
    blocks: list[tuple[str, str]] = []
    # Of each block, the marked elements around it and the article it is in (0 for none).
    places: list[tuple[frozenset[int], int]] = []
    articles: list[frozenset[int]] = [frozenset()]
    # Open elements: tag, path, whether set aside, whether inside an article, and their places.
    stack: list[tuple[str, str, bool, bool, frozenset[int], int]] = [("", "", False, False, frozenset(), 0)]
    pending: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            path = next(path for tag, path, *_ in reversed(stack) if tag not in INLINE)
            blocks.append((path, text))
            places.append(stack[-1][4:])

    for found in _MARKUP.finditer(page):
        if found.start() > at and not stack[-1][2]:
            pending.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE and tag in VOID:
            pending.append(" " if tag == "br" else "")
            continue
        if tag not in INLINE:
            flush()
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph, and items and cells end each other.
            ended = ENDED_BY.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ended:
                    del stack[i:]
                elif stack[i][0] not in INLINE:
                    break
        _, path, aside, article, marks, number = stack[-1]
        attributes = found["attributes"]
        names = sorted({part.lower() for groups in _NAMES.findall(attributes) for part in _PART.findall("".join(groups))}) if attributes.strip() else []
        aside = aside or tag in SET_ASIDE or bool(attributes and _HIDDEN.search(attributes)) or not article and tag in HEADS
        if tag == "form" or tag not in UNMARKED and (not MARKS.isdisjoint(names) or not article and not HEADS.isdisjoint(names)):
            marks |= {found.start()}
        if tag in ARTICLES and not number and not aside:
            number = len(articles)
            articles.append(marks)
        if len(path) > LONGEST_PATH:
            path = f"/{blake2b(path.encode('utf-8', 'surrogatepass'), digest_size=16).hexdigest()}{'/article' if _IN_ARTICLE.search(path) else ''}"
        stack.append((tag, f"{path}/{'.'.join([tag, *(n for n in names if not n.isdigit())])}", aside, article or tag in ARTICLES or "main" in names, marks, number))
    if not stack[-1][2]:
        pending.append(page[at:])
    flush()
    if not any(marks for marks, _ in places):
        return blocks
    around = _around_article(blocks, places, articles)
    return [block for block, (marks, _) in zip(blocks, places) if marks <= around]


def _around_article(blocks: list[tuple[str, str]], places: list[tuple[frozenset[int], int]], articles: list[frozenset[int]]) -> frozenset[int]:
    """The marked elements that contain a page's article.

    The article is the ``article`` or ``main`` element with most text, but not
    one in more marked elements than another (a comment), or with less text than
    the paragraphs outside of marked elements (a teaser).  In a page without one
    it is what has paragraphs and the main heading, or the longest paragraph if
    all text is in marked elements.
    """
    tags = [path.rpartition("/")[2].partition(".")[0] for path, _ in blocks]
    paragraphs = [(len(text), marks) for tag, (_, text), (marks, _) in zip(tags, blocks, places) if tag == "p"]
    sizes = [0] * len(articles)
    for (_, text), (marks, number) in zip(blocks, places):
        if number and marks <= articles[number]:
            sizes[number] += len(text)
    filled = {marks for marks, size in zip(articles, sizes) if size}
    size, number = max((size, -i) for i, size in enumerate(sizes) if not any(marks < articles[i] for marks in filled))
    if size > sum(length for length, marks in paragraphs if not marks):
        return articles[-number]
    heading = next((marks for tag, (marks, _) in zip(tags, places) if tag == "h1"), frozenset())
    around = heading & frozenset().union(*(marks for _, marks in paragraphs))
    if paragraphs and not any(marks <= around for marks, _ in places):
        return max(paragraphs, key=lambda p: p[0])[1]
    return around


def _body(blocks: list[tuple[str, str]]) -> int:
    """A hash of a page's texts without its headings, dates and names, which differ between copies of an article."""
    texts = "\n".join(text for path, text in blocks if not _CAPTION.search(path))
    return int.from_bytes(blake2b((texts or repr(blocks)).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per page and node without text, and one per page, node and distinct text; nodes inside an article have none."""
    for part in slices(batches, "html"):
        keys, sites, nodes, texts, bodies = [], [], [], [], []
        for key, site, page in zip(*(part.column(c).to_pylist() for c in ("key", "site", "html"))):
            found = page_blocks(page)
            blocks = {block for block in found if not _IN_ARTICLE.search(block[0])}
            rows = [(path, None) for path in {path for path, _ in blocks}] + list(blocks)
            keys += [key] * len(rows)
            sites += [site] * len(rows)
            nodes += [path for path, _ in rows]
            texts += [text for _, text in rows]
            bodies += [_body(found)] * len(rows) if rows else []
        columns = [pa.array(keys, pa.int64()), pa.array(sites, pa.string()), pa.array(nodes, pa.string()), pa.array(texts, pa.string()), pa.array(bodies, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "site", "path", "text", "body"])


def unimportant_nodes(content: DataFrame) -> DataFrame:
    """``content(node, text, body)``, a row per page, with a null text for the node itself -> nodes of low importance.

    Pages with the same body are copies of one article and count as one page.  A text on k of a node's m pages has the entropy log k / log m; a node's
    importance is 1 less the mean entropy of its texts.
    """
    spread = content.select("node", "text", "body").distinct().groupBy("node", "text").agg(F.count("*").alias("pages"))
    tree = spread.groupBy("node").agg(
        F.max(F.when(F.col("text").isNull(), F.col("pages"))).alias("pages"), F.avg(F.when(F.col("text").isNotNull(), F.log("pages"))).alias("entropy")
    )
    return tree.filter((F.col("pages") >= LEAST_PAGES) & (1 - F.col("entropy") / F.log("pages") < LEAST_IMPORTANCE)).select("node")


def extract_page_text(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` -> ``page_id``, ``url``, ``text`` (blocks in page order, one per line).

    A null or empty page has an empty text.  Pages without a host are not
    merged with others.  What is inside an ``article`` or ``main`` element is
    never cut for being repeated.  A page of which every branch is unimportant, such as
    one of many copies, keeps them all.  Repeated rows stay.
    """
    host = F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]+)", 1))
    keyed = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("key"))
    sited = keyed.select("key", "html", F.when(F.length(host) > 0, host).otherwise(F.col("key").cast("string")).alias("site"))
    found = sited.mapInArrow(_nodes, "key long, site string, path string, text string, body long").select(
        "key", "path", "body", F.xxhash64("site", "path").alias("node"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text")
    )
    cut = unimportant_nodes(found)
    per_page = found.filter("text is null").join(cut, "node").groupBy("key").agg(F.collect_set("path").alias("cut"))
    joined = keyed.join(per_page, "key", "left").select("page_id", "url", "html", "cut")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = []
            for page, paths in zip(part.column("html").to_pylist(), part.column("cut").to_pylist()):
                blocks = page_blocks(page)
                kept = [text for path, text in blocks if path not in paths] if paths else []
                texts.append("\n".join(kept or [text for _, text in blocks]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.mapInArrow(run, T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    return extract_page_text(read_table(spark, tables_dir, "pages", "page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
